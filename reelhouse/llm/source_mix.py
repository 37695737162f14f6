"""Mixes the sources of a corpus to target weights, as one ordered token schedule.

The mix is a sequence of slots of ``block_words`` words each. Every source owns a
run of slot numbers as long as its target; slots are played in the order of their
van der Corput points (the bits of the slot number reversed), so each stretch of
the mix, however short, holds every source in close to its target share. The r-th
slot a source gets plays the r-th block of that source's documents, which are laid
end to end in a shuffled order and repeated when the target exceeds their size.

Every step is a join, an aggregate or a window over a bounded stretch of one
source, so a source that holds most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import Outputs

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 1 << 14  # documents or slots that one window step orders at a time


def count_words(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Words each source should give to the mix.

    sizes: one row per source with ``source`` and ``source_size``. Sources take the
    weights in turn, in code-point order with null last. Together they share
    ``share`` times all words; no target exceeds ``max_repeats`` times its source,
    and what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sized = sizes.select("*", weight.cast("double").alias("weight"), (F.col("source_size") * float(max_repeats)).alias("most"))
    # In order of most/weight, the sources held at their most come first. `level` is the words per
    # unit of weight that are left for a source and those after it; it peaks at the first one not held.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = sized.withColumn("level", left / weight_left)
    held = F.col("most") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~held, F.col("level"))).over(everyone)
    return level.select("source", "source_size", F.when(held, F.col("most")).otherwise(shared * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 2,
             block_words: int = 2048, seed: int = 42) -> DataFrame:
    """One row per stretch of a document that the mix plays, and one for each document it does not play.

    Returns ``doc_id``, ``text_hash``, ``size`` (words), ``source``, ``source_size``,
    ``target``, ``place`` (tells rows with equal ids apart), ``position`` (order in
    the mix; numbers may be skipped), ``first_word`` and ``n_words``. Documents that
    are not played have null ``position`` and 0 words. Null, empty and blank texts
    have size 0 and are never played; repeated rows are separate documents; the
    same input gives the same mix.
    """
    spark = docs.sparkSession
    out = Outputs(spark, "mix")
    sized = out.write("sizes", docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(per_source.select("source", "source_size"), share, weights, max_repeats)
    slots = F.ceil(F.col("target") / block_words)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = out.write("sources", (
        targets.join(per_source.select(F.col("source").alias("of"), "documents"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .select("*", F.row_number().over(in_order).alias("source_no"), slots.alias("slots"), F.round("target").cast("long").alias("words"))
        .select("*", (F.sum("slots").over(in_order) - F.col("slots")).alias("first_slot"), F.sum("slots").over(Window.partitionBy()).alias("all_slots"))
    ))

    laid = _lay_end_to_end(sized, sources, seed)
    starts = F.col("start") + F.col("repeat") * F.col("source_size")
    ends = F.least(starts + F.col("size"), F.col("words"))
    repeats = F.when((F.col("size") > 0) & (F.col("start") < F.col("words")), F.sequence(F.lit(0), F.floor((F.col("words") - F.col("start") - 1) / F.col("source_size")).cast("int")))
    blocks = F.when(F.col("end") > F.col("begin"), F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
    begin, end = F.greatest("begin", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    pieces = (
        laid.withColumn("repeat", F.explode_outer(repeats))
        .withColumns({"begin": starts, "end": ends})
        .withColumn("block", F.explode_outer(blocks))
        .withColumns({"first_word": begin - F.col("begin"), "n_words": F.coalesce(end - begin, F.lit(0))})
    )
    return pieces.join(_slot_order(sources, out), ["source_no", "block"], "left").select(
        "doc_id", "text_hash", "size", "source", "source_size", "target", F.struct("source_no", "stretch", "row").alias("place"), "position", "first_word", "n_words")


def _lay_end_to_end(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each document with ``start``, the words of its source that come before it in shuffled order."""
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    rows = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("order", order)
    rows = rows.withColumn("stretch", F.pmod("order", F.ceil(F.col("documents") / STRETCH)))
    totals = rows.groupBy("source_no", "stretch").agg(F.sum("size").alias("stretch_size"))
    so_far = Window.partitionBy("source_no").orderBy("stretch")
    offsets = totals.select("source_no", "stretch", (F.sum("stretch_size").over(so_far) - F.col("stretch_size")).alias("offset"))
    within = Window.partitionBy("source_no", "stretch").orderBy("order", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumns({"row": F.count("*").over(within), "running": F.sum("size").over(within)})
        .join(offsets, ["source_no", "stretch"])
        .withColumn("start", F.col("offset") + F.col("running") - F.col("size"))
    )


def _slot_order(sources: DataFrame, out: Outputs) -> DataFrame:
    """``position`` of every (``source_no``, ``block``): the source's slots ranked by their van der Corput points."""
    own = (
        sources.where("slots > 0")
        .select("source_no", "first_slot", "slots", "all_slots", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(STRETCH))).alias("from"))
        .repartition("source_no", "from")
        .select("source_no", "all_slots", F.explode(F.sequence(F.col("first_slot") + F.col("from"), F.col("first_slot") + F.least(F.col("from") + STRETCH, "slots") - 1)).alias("slot"))
    )
    point = F.expr("cast(conv(reverse(lpad(bin(slot), length(bin(all_slots - 1)), '0')), 2, 10) as bigint)")
    slots = own.select("source_no", point.alias("position")).withColumn("stretch", F.floor(F.col("position") / STRETCH))
    slots = out.write("slots", slots)
    so_far = Window.partitionBy("source_no").orderBy("stretch")
    counts = slots.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
    counts = counts.select("source_no", "stretch", (F.sum("n").over(so_far) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("position"))
    return (
        slots.withColumn("rank", rank).join(counts, ["source_no", "stretch"])
        .select("source_no", "position", (F.col("before") + F.col("rank") - 1).alias("block"))
    )


def words_taken(plan: DataFrame) -> DataFrame:
    """Per document of a plan: its size, its source's size and target, and the words the mix takes, repeats counted."""
    return plan.groupBy("place", "doc_id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken")).drop("place")


def mixed_text(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: one row per played stretch, with ``position``, the document's columns and the stretch as ``text``.

    White space after each word is kept. A document's text is split once, however
    many stretches it gives.
    """
    piece = F.when(F.col("position").isNotNull(), F.struct("position", "first_word", "n_words"))
    played = (
        plan.groupBy(F.col("doc_id").alias("played_id"), F.col("text_hash").alias("played_hash"))
        .agg(F.collect_list(piece).alias("pieces"), F.size(F.collect_set("place")).alias("rows")).where(F.size("pieces") > 0)
    )
    rows = docs.select(F.struct("*").alias("doc")).join(
        played, F.col("doc.doc_id").eqNullSafe(F.col("played_id")) & (F.xxhash64("doc.text") == F.col("played_hash")))
    # Of rows that repeat id and text, one plays what the plan gives to all of them.
    rows = rows.where("rows = 1").unionByName(rows.where("rows > 1").dropDuplicates(["played_id", "played_hash"]))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = rows.select("doc", "pieces", words.alias("words")).select("doc", F.explode(F.transform(
        "pieces", lambda p: F.struct(p["position"].alias("position"), F.array_join(F.slice("words", (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))).alias("piece"))
    keep = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("text", "position")]
    return cut.select("piece.position", *keep, "piece.text")
