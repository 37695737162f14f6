"""Drops lines that recur across documents, fields that vary included.

Lines are parsed as log messages are: by a tree of fixed depth whose levels are
the number of tokens and the leading tokens. Tokens with digits count as fields.
In a leaf with several lines, every position votes for its token. The tokens with
a majority form one template, and lines that agree with it share it. Besides, each
line has templates of its own, in which its rarest tokens are fields; lines of one
family have one in common, however many families the leaf holds. All of it is counting, so a line that a third of the documents hold is
summed up where it is read, and no leaf has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import near_duplicates
from reelhouse.llm import words as w
from reelhouse.llm.decontamination import BITMAP_BITS, bitmap_of
from reelhouse.session import Outputs

FIELD = "<*>"
LEADING = 3  # tokens that lead to a leaf
BLANKS = " \t\n\x0b\x0c\r"


def _masked(line: Column) -> Column:
    """The line with every token that holds a digit as a field."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)


def _trimmed(line: Column) -> Column:
    """The line without blanks at its ends. Trimming looks at every character, so only lines that need it are trimmed."""
    blank_end = reduce(or_, (test(line, F.lit(x)) for test in (F.startswith, F.endswith) for x in BLANKS))
    return F.when(blank_end, F.btrim(line, F.lit(BLANKS))).otherwise(line)


def _n_tokens(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _masked_lines(docs: DataFrame, out: Outputs) -> DataFrame:
    """Every line of every document, masked once for all later steps.

    Columns: ``holder`` (a number for each row of ``docs``), ``doc``, ``at``, ``line``
    (empty for blank ones), ``line_hash``, ``tokens``, and ``leaf``, the line's place in the tree.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    numbered = docs.select(F.monotonically_increasing_id().alias("holder"), doc, F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    lines = numbered.select("holder", "doc", F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("line", _masked(F.col("line"))).withColumn("line", _trimmed(F.col("line")))
    tokens = F.when(F.col("line") == "", 0).otherwise(_n_tokens(F.col("line")))
    lines = lines.select("*", F.xxhash64("line").alias("line_hash"), tokens.alias("tokens"))
    return out.write("lines", lines.select("*", F.xxhash64("tokens", F.substring_index("line", " ", LEADING)).alias("leaf")))


def _own_templates(variants: DataFrame, votes: DataFrame, min_documents: int, agreement: float) -> DataFrame:
    """``line_hash`` and ``template``: each line with its rarest tokens as fields, for every number of them that ``agreement`` allows."""
    tokens = variants.select("leaf", "line_hash", F.posexplode(F.split("line", " ")).alias("at", "token"))
    known = tokens.join(votes.where(F.col("votes") >= min_documents).select("leaf", "at", "token", "votes"), ["leaf", "at", "token"], "left")
    lines = known.groupBy("line_hash").agg(F.sort_array(F.collect_list(F.struct("at", "token", F.coalesce("votes", F.lit(0)).alias("votes")))).alias("tokens"))
    highest = F.get(F.sort_array("tokens.votes"), F.floor(F.size("tokens") * (1 - agreement)).cast("int"))
    least = F.explode(F.array_distinct(F.filter("tokens.votes", lambda n: (n > 0) & (n <= F.col("highest"))))).alias("least")
    cut = lines.withColumn("highest", highest).select("line_hash", "tokens", least)
    template = F.transform("tokens", lambda x: F.when(x["votes"] >= F.col("least"), x["token"]).otherwise(FIELD))
    cut = cut.select("line_hash", template.alias("template")).where(F.size(F.filter("template", lambda t: t != FIELD)) >= agreement * F.size("template"))
    return cut.select("line_hash", F.array_join("template", " ").alias("template"))


def recurring_lines(docs: DataFrame, min_documents: int = 4, agreement: float = 0.75) -> DataFrame:
    """Masked lines that recur, alone or by their template.

    Returns ``line_hash``, ``template`` (null when the line recurs as it is) and
    ``documents``, the number of documents that hold the line or another one of its
    template. agreement: share of tokens a line must have in common with the
    template, and of the template that must not be fields.
    """
    out = Outputs(docs.sparkSession, "lines")
    return _recurring(_masked_lines(docs, out), out, min_documents, agreement)


def _recurring(lines: DataFrame, out: Outputs, min_documents: int, agreement: float) -> DataFrame:
    lines = lines.where("tokens > 0")
    held_once = lines.select("holder", "line_hash", "leaf").distinct()
    counted = out.write("counted", held_once.groupBy("line_hash", "leaf").agg(F.count("*").alias("documents")))
    busy = counted.groupBy("leaf").agg(F.sum("documents").alias("leaf_documents"), F.count("*").alias("variants")).where((F.col("leaf_documents") >= min_documents) & (F.col("variants") > 1))
    busy = out.write("leaves", busy.select("leaf", "leaf_documents"))

    held = out.write("held", lines.select("holder", "line", "line_hash", "leaf").join(busy, "leaf").dropDuplicates(["holder", "line_hash"]))
    variants = out.write("variants", held.groupBy("leaf", "leaf_documents", "line_hash", "line").agg(F.count("*").alias("documents")))
    votes = variants.select("leaf", "leaf_documents", "documents", F.posexplode(F.split("line", " ")).alias("at", "token")).groupBy("leaf", "leaf_documents", "at", "token").agg(F.sum("documents").alias("votes"))
    votes = out.write("votes", votes)
    winners = votes.groupBy("leaf", "leaf_documents", "at").agg(F.max(F.struct("votes", "token")).alias("top"))
    token = F.when(F.col("top.votes") * 2 > F.col("leaf_documents"), F.col("top.token")).otherwise(FIELD)
    templates = winners.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("at", token.alias("token")))).alias("tokens")).select("leaf", F.col("tokens.token").alias("template"))
    templates = templates.where(F.size(F.filter("template", lambda t: t != FIELD)) >= agreement * F.size("template"))
    templates = out.write("templates", templates)

    common = F.size(F.filter(F.arrays_zip(F.split("line", " ").alias("a"), F.col("template").alias("b")), lambda x: x["a"] == x["b"]))
    alike = variants.join(templates, "leaf").where(common >= agreement * F.size("template")).select("line_hash", F.array_join("template", " ").alias("template"))
    alike = out.write("alike", alike.unionByName(_own_templates(variants, votes, min_documents, agreement)).distinct())
    spread = held.select("line_hash", "holder").join(alike, "line_hash").select("template", "holder").distinct().groupBy("template").agg(F.count("*").alias("documents"))
    spread = out.write("spread", spread.where(F.col("documents") >= min_documents))
    by_template = alike.join(spread, "template").select("line_hash", "template", "documents")
    alone = counted.where(F.col("documents") >= min_documents).select("line_hash", F.lit(None).cast("string").alias("template"), "documents")
    found = by_template.unionByName(alone).groupBy("line_hash").agg(F.max("template").alias("template"), F.max("documents").alias("documents"))
    found = out.write("recurring", found)
    for name in ("counted", "leaves", "held", "variants", "votes", "templates", "alike", "spread"):
        out.remove(name)
    return found


def _near_duplicates_of(docs: DataFrame, suspects: DataFrame, out: Outputs) -> DataFrame:
    """``text_hash`` of the suspects' texts that are near-duplicates of another document's.

    Whole texts are compared. A bitmap of the suspects' shingles first rules out
    documents that have too few of them to be anyone's partner.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text").where("text is not null")
    suspects = out.write("suspects", suspects.select(F.col("text_hash").alias("doc_id")).distinct())

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.in_parts(batches):
            found = np.unique(np.concatenate([np.empty(0, np.uint64), *near_duplicates.shingle_sets(batch.column("text"))]))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["seed"])

    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(texts.join(suspects, "doc_id", "left_semi").select("text").mapInArrow(shingles, "seed bigint")))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in w.in_parts(batches):
            places = [x & np.uint64(BITMAP_BITS - 1) for x in near_duplicates.shingle_sets(batch.column("text"))]
            held = [int((bits[(x >> np.uint64(3)).astype(np.int64)] >> (x & np.uint64(7)).astype(np.uint8) & 1).sum()) for x in places]
            yield batch.filter(pa.array([len(x) > 0 and 100 * n >= 75 * len(x) for x, n in zip(places, held)], pa.bool_()))

    linked = out.write("linked", near_duplicates.link_documents(out.write("partners", texts.mapInArrow(partners, "doc_id bigint, text string"))))
    out.remove("partners")
    groups = linked.groupBy("component_id").count().where("count > 1")
    return linked.join(groups, "component_id").join(suspects, "doc_id", "left_semi").select(F.col("doc_id").alias("text_hash")).distinct()


def drop_recurring(docs: DataFrame, min_documents: int = 4, copy_share: float = 0.75) -> DataFrame:
    """Every document without its recurring lines, and ``n_lines`` and ``n_dropped``.

    A document with at least ``copy_share`` of its words in recurring lines stays
    whole if it is a near-duplicate of another document, for the removal of
    near-duplicates to decide; else it loses them like all others. Null texts stay null; blank lines stay.
    Columns named like the two counts are replaced.
    """
    out = Outputs(docs.sparkSession, "lines")
    placed = _masked_lines(docs, out)
    recurring = _recurring(placed, out, min_documents, agreement=0.75).select("line_hash", F.lit(True).alias("recurs"))
    flagged = placed.select("doc", "at", "line_hash", "tokens").join(recurring, "line_hash", "left").withColumn("recurs", F.coalesce("recurs", F.lit(False)))
    per_doc = flagged.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("at", "recurs"))).alias("lines"), F.sum("tokens").alias("tokens"), F.sum(F.when(F.col("recurs"), F.col("tokens")).otherwise(0)).alias("recurring_tokens"))
    hosts = per_doc.where("recurring_tokens > 0").select(
        F.col("doc.doc_id").alias("host_id"), F.col("doc.text_hash").alias("text_hash"), F.col("lines.recurs").alias("drop"), (F.col("recurring_tokens") >= copy_share * F.col("tokens")).alias("suspect"))
    hosts = out.write("hosts", hosts)
    out.remove("lines")
    copies = out.write("copies", _near_duplicates_of(docs, hosts.where("suspect"), out))
    hosts = hosts.join(copies, "text_hash", "left_anti").withColumnRenamed("text_hash", "host_hash")
    rows = docs.select(F.struct("*").alias("doc")).join(hosts, F.col("doc.doc_id").eqNullSafe(F.col("host_id")) & (F.xxhash64("doc.text") == F.col("host_hash")), "left")
    lines = F.split("doc.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.get("drop", i)), "\n")
    own = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(kept).alias("text")
    return rows.select(*own, text, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(F.filter("drop", lambda x: x)), F.lit(0)).alias("n_dropped"))
