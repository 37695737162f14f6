"""Quality rules whose cut-offs follow each language and source.

A document is measured once, in built-in expressions only. The measures of every
language and source are summed up in quantile sketches: counts of values per
logarithmic bucket, which merge by addition and tell any quantile to about one
percent. A document fails when a measure lies far outside the middle half of its
own group, so a source with long words or many tables is judged by its own habits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.affected_rows import split_rows
from reelhouse.session import Outputs

BLANK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Per measure, the least spread that counts as normal: without it, a group whose
#: documents nearly all share one value would reject whatever differs at all.
LEAST_SPREAD = {"word_length": 0.25, "symbols_per_word": 0.02, "repeated_lines_per_word": 0.005, "repeated_share": 0.1}
PRECISION = 1.01  # ratio of neighbouring sketch buckets


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = F.when(F.size(hashes) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(hashes, 1, F.size(hashes) - 2), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
        _let(F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc`` (its columns as a struct) and the five counts of ``BASE``.

    Words are runs of anything but ASCII white space. Null, empty and blank texts
    count 0 throughout. A line that holds a word and equals an earlier line is a
    repeated line.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    drop = lambda chars: F.length(F.translate(text, chars, ""))
    counts = _let(hashes, lambda h: F.struct(F.size(h).alias("words"), _repeated_words(h).alias("repeated")))
    return docs.select(F.struct("*").alias("doc")).select("doc", counts.alias("counts"), _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                                                         drop(BLANKS).cast("long").alias("word_chars"), (F.length(text) - drop(SYMBOLS)).cast("long").alias("n_symbols")).select(
        "doc", F.col("counts.words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("counts.repeated").cast("long").alias("n_repeat_words"))


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


def adaptive_limits(measured: DataFrame, reach: float = 5.0, min_documents: int = 100) -> DataFrame:
    """The highest normal value of every measure, per ``lang`` and ``source``.

    The limit is the third quartile plus ``reach`` times the distance between the
    quartiles. A group with fewer than ``min_documents`` documents takes the merged
    sketch of its language, or of the whole corpus if that is small too. Empty
    documents are left out of the sketches.
    """
    bucket = lambda ratio: F.when(ratio > 0, F.ceil(F.log(ratio) / F.log(F.lit(PRECISION))))
    stacked = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), bucket(ratio).alias("bucket")) for name, ratio in _ratios().items()))).alias("m")
    sketch = (
        measured.where("n_words > 0").select(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), stacked)
        .groupBy("lang", "source", "m.measure", "m.bucket").agg(F.count("*").alias("n"))
    )

    def limits(*group: str) -> DataFrame:
        merged = sketch.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n"))
        all_of = Window.partitionBy(*group, "measure")
        upto = all_of.orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        ranked = merged.select("*", (F.sum("n").over(upto) / F.sum("n").over(all_of)).alias("rank"), F.coalesce(F.pow(F.lit(PRECISION), "bucket"), F.lit(0.0)).alias("value"))
        quartile = lambda q: F.min(F.when(F.col("rank") >= q, F.col("value")))
        found = ranked.groupBy(*group, "measure").agg(F.sum("n").alias("documents"), quartile(0.25).alias("low"), quartile(0.75).alias("high"))
        spread = F.element_at(F.create_map(*(F.lit(x) for pair in LEAST_SPREAD.items() for x in pair)), F.col("measure"))
        limit = F.col("high") + reach * F.greatest(F.col("high") - F.col("low"), spread)
        return found.groupBy(*group).agg(F.max("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias("limits"))

    own, by_lang = limits("lang", "source"), limits("lang").select(F.col("lang").alias("of"), F.col("documents").alias("lang_documents"), F.col("limits").alias("lang_limits"))
    overall = limits().select(F.col("limits").alias("all_limits"))
    chosen = F.when(F.col("documents") >= min_documents, F.col("limits")).when(F.col("lang_documents") >= min_documents, F.col("lang_limits")).otherwise(F.col("all_limits"))
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).join(overall).select("lang", "source", chosen.alias("limits"))


def judge(docs: DataFrame, reach: float = 5.0, min_documents: int = 100, text_needed: bool = True) -> DataFrame:
    """``doc``, its counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: not failed, and no measure above its group's
    limit. Null languages and sources are groups of their own; repeated rows are
    judged alike; further columns stay inside ``doc``. text_needed: whether ``doc``
    keeps the text; without it, far less is written between the steps.
    """
    out = Outputs(docs.sparkSession, "quality")
    measured = measure(docs)
    measured = out.write("measured", measured if text_needed else measured.withColumn("doc", F.col("doc").dropFields("text")))
    limits = out.write("limits", adaptive_limits(measured, reach, min_documents).withColumnsRenamed({"lang": "of_lang", "source": "of_source"}))
    same_group = F.col("doc.lang").eqNullSafe(F.col("of_lang")) & F.col("doc.source").eqNullSafe(F.col("of_source"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    normal = F.lit(True)
    for name, ratio in _ratios().items():
        normal = normal & (ratio <= F.col("limits")[name])
    return measured.join(limits, same_group, "left").select("doc", *BASE, failed.alias("base_failed"), (~failed & F.coalesce(normal, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are not written between the steps; only those of documents that may have failed are shuffled.
    """
    out = Outputs(docs.sparkSession, "quality")
    text_hash = F.xxhash64("text")
    judged = judge(docs.select("doc_id", "lang", "source", "text", text_hash.alias("text_hash")), text_needed=False)
    key = ("doc_id", "lang", "source", "text_hash")
    failed = out.write("failed", judged.where("not kept").select(*(F.col("doc")[c].alias(f"failed_{c}") for c in key)).distinct())
    passed, doubtful = split_rows(docs, F.xxhash64("doc_id", text_hash), F.xxhash64("failed_doc_id", "failed_text_hash"), failed)
    same = F.xxhash64("doc.text") == F.col("failed_text_hash")
    for c in key[:3]:
        same = same & F.col("doc")[c].eqNullSafe(F.col(f"failed_{c}"))
    return passed.unionByName(doubtful.join(failed, same, "left_anti")).select("doc.*")
