"""Looking up what earlier requests left behind, for keys with very long histories.

A window over all of a key's rows puts the whole history of a busy key into one task,
and a join by key and range pairs all of its rows. Both are cut up here, so a key's
work spreads over many tasks and grows with its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A stretch holds 2 ** STRETCH_BITS consecutive seqs. A seq is there once, so a stretch has no more rows.
STRETCH_BITS = 17


def with_latest(rows: DataFrame, keys: Sequence[str], values: dict[str, Column], stretch_bits: int = STRETCH_BITS) -> DataFrame:
    """Add, under its name, the latest non-NULL value of each column among the key's rows with a smaller ``seq``.

    The log is cut into stretches of seqs. The last values of each stretch are passed on
    from stretch to stretch, one small row each; the rows then look no further back than
    the start of their own stretch. ``seq`` must not repeat within a key.
    """
    own = {f"_own_{name}": value for name, value in values.items()}
    rows = rows.withColumns(own | {"_stretch": F.shiftright("seq", stretch_bits)})
    place = [*keys, "_stretch"]
    left = rows.groupBy(*place).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_left{c}") for c in own])
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    found = left.select(*place, *[F.last(f"_left{c}", ignorenulls=True).over(earlier).alias(f"_found{c}") for c in own])
    before = Window.partitionBy(*place).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = {name: F.coalesce(F.last(c, ignorenulls=True).over(before), F.col(f"_found{c}")) for name, c in zip(values, own)}
    return rows.join(found, place).withColumns(latest).drop("_stretch", *own, *[f"_found{c}" for c in own])


def points_in_spans(points: DataFrame, spans: DataFrame, keys: Sequence[str], end: int) -> DataFrame:
    """Join points (``at``) to the spans of the same key that hold them (``start`` <= at < ``stop``).

    A span is made up of blocks whose sizes are powers of two and whose starts are multiples
    of their sizes, at most two of each size. A point lies in one block of each size. Equal
    blocks meet in a plain join, so no point meets a span that doesn't hold it.
    All positions lie in 0 to ``end``.
    """
    sizes = F.sequence(F.lit(0), F.lit(max(0, end.bit_length() - 1)))
    shift = lambda direction, value, size: F.call_function(f"shift{direction}", value, size)

    def odd_blocks(size: Column) -> Column:
        # Blocks ``first`` to ``last`` - 1 of this size lie in the span. Larger ones cover them all but for an odd one at each side.
        first = shift("right", F.col("start") + shift("left", F.lit(1).cast("bigint"), size) - 1, size)
        last = shift("right", F.col("stop"), size)
        odd = first % 2
        block = lambda number: F.struct(size.alias("size"), number.alias("block"))
        return F.array(F.when((first < last) & (odd == 1), block(first)), F.when((first + odd < last) & (last % 2 == 1), block(last - 1)))

    blocks = F.array_compact(F.flatten(F.transform(sizes, odd_blocks)))
    spans = spans.select("*", F.inline(blocks).alias("_size", "_block"))
    points = points.withColumn("_size", F.explode(sizes)).withColumn("_block", shift("right", F.col("at"), F.col("_size")))
    return points.join(spans, [*keys, "_size", "_block"]).drop("_size", "_block")
