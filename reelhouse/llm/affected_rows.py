"""Singles out the few rows of a table that a list of keys may concern.

A join that drops some documents would shuffle the texts of all. A bitmap of the
keys, of fixed size, goes to every executor instead. Rows outside it are surely not
concerned and stay where they are; only the others need the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 26  # 8 MB; more keys than that let more rows through to the exact join


def split_rows(rows: DataFrame, row_hash: Column, hashes: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``row_hash`` is not among the ``hashes`` of ``keys``, and the rows that may be concerned.

    Each row is one struct, ``doc``, so its columns can't clash with others. Every row is in one of the two.
    """
    place = lambda x: F.pmod(x, F.lit(BITMAP_BITS)) + 1
    bit = place(hashes)
    bitmap = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    placed = rows.select(F.struct("*").alias("doc"), place(row_hash).alias("place"))
    looked_up = placed.join(F.broadcast(bitmap), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    position = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substr("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    concerned = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(~concerned).select("doc"), looked_up.where(concerned).select("doc")
