"""Finds passages of benchmark items in training documents, edited copies included.

Word n-grams of the benchmark are seeds. One pass over the documents keeps the
passages that may hold a seed, by a bitmap of fixed size; a join on the seeds then
pairs every passage with the items it shares one with, and Smith-Waterman alignment
of their words scores each pair. A copy keeps its score when words were changed,
added or left out here and there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as w
from reelhouse.session import Outputs

SEED_WORDS = 4
BITMAP_BITS = 1 << 26  # 8 MB; a larger benchmark lets more passages through, which the join sorts out
MARGIN = 24  # words kept on both sides of a passage's seeds
MATCH, MISMATCH, GAP = 1, -1, -1
PAIRS = 512  # alignments worked out side by side, at most
CELLS = 1 << 19  # words that their passages take side by side, each as wide as the longest; a longer passage is aligned alone


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    """Items with a ``row`` of their own, their word hashes and distinct seeds; shorter items are one seed as a whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = w.hash_words(batch.column("text"), w.PUNCTUATION)
            words = [found.of(i) for i in range(len(found))]
            seeds = [np.unique(w.n_grams(x, SEED_WORDS)) for x in words]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("row"), pa.array([x.view(np.int64) for x in words], pa.list_(pa.int64())), pa.array([x.view(np.int64) for x in seeds], pa.list_(pa.int64()))], ["item_id", "row", "words", "seeds"])

    return benchmark.select("item_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(cut, "item_id bigint, row bigint, words array<bigint>, seeds array<bigint>")


def bitmap_of(seeds: DataFrame) -> np.ndarray:
    """One bit per possible remainder of a seed, packed; at most BITMAP_BITS / 8 bytes reach the driver."""
    bit = F.pmod("seed", F.lit(BITMAP_BITS)) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    packed = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        packed[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return packed


def possible_passages(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of texts around words that may be a seed, by the packed bitmap ``bits``. Word arrays take many times the memory of their text, so they are made part by part."""
    for batch in w.in_parts(batches):
        texts = w.hash_words(batch.column("text"), w.PUNCTUATION)
        grams = w.n_grams(texts.words, SEED_WORDS)
        place = grams & np.uint64(BITMAP_BITS - 1)
        at = np.flatnonzero(bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
        text = np.searchsorted(texts.starts, at, "right") - 1
        inside = at + SEED_WORDS <= texts.starts[text + 1]
        at, text = at[inside], text[inside]
        new = np.flatnonzero((np.diff(at, prepend=-10 * MARGIN) > 2 * MARGIN) | (np.diff(text, prepend=-1) != 0))
        rows = []
        for first, last in zip(new, np.append(new[1:], len(at))):
            i = text[first]
            begin, end = max(texts.starts[i], at[first] - MARGIN), min(texts.starts[i + 1], at[last - 1] + SEED_WORDS + MARGIN)
            rows.append((batch.column("doc_id")[i].as_py(), begin - texts.starts[i], texts.words[begin:end].view(np.int64), np.unique(grams[at[first:last]]).view(np.int64)))
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "first_word", "words", "seeds"])


def _passages(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Stretches of documents around possible seeds, as word hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    scan = lambda batches: possible_passages(batches, shared.value)
    found = docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, first_word bigint, words array<bigint>, seeds array<bigint>")
    return found.withColumn("passage", F.monotonically_increasing_id())


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and the passage word at which it ends.

    Works on all pairs at once, one item word after the other. A gap along the
    passage is a running maximum, as every skipped word costs the same.
    """
    height, width = max(map(len, items)), max(map(len, passages))
    text = np.zeros((len(passages), width), np.uint64)
    real = np.zeros((len(passages), width), bool)
    for k, p in enumerate(passages):
        text[k, :len(p)], real[k, :len(p)] = p, True
    steps = np.arange(width, dtype=np.int32) * -GAP
    row = np.zeros((len(passages), width + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for j in range(height):
        word = np.array([x[j] if j < len(x) else 0 for x in items], np.uint64)
        live = np.array([j < len(x) for x in items])
        same = (text == word[:, None]) & real & live[:, None]
        new = np.maximum(np.maximum(row[:, :-1] + np.where(same, MATCH, MISMATCH), row[:, 1:] + GAP), 0)
        new = np.maximum.accumulate(new + steps, axis=1) - steps
        row[:, 1:] = np.where(live[:, None], new, 0)
        top = row[:, 1:].argmax(axis=1)
        score = row[np.arange(len(row)), top + 1]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def side_by_side(lengths: np.ndarray) -> Iterator[slice]:
    """Cuts passages of these lengths into runs to align at once, of at most PAIRS passages and CELLS words."""
    start = 0
    while start < len(lengths):
        widest = np.maximum.accumulate(lengths[start:start + PAIRS])
        fit = np.count_nonzero(widest * np.arange(1, len(widest) + 1) <= CELLS)
        yield slice(start, start := start + max(1, fit))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Benchmark items found in documents.

    Returns ``doc_id``, ``item_id``, ``score`` (alignment score over the item's
    length; 1.0 is a whole copy) and ``last_word`` (the document's word at which the
    best alignment ends), one row per document and item that reach ``min_score``.
    Case and punctuation at the ends of words don't count. A document is
    compared with every item that it shares a run of four words with.
    Texts and items that are null or have fewer than four words match nothing.
    """
    out = Outputs(docs.sparkSession, "leaks")
    items = out.write("items", _item_seeds(benchmark))
    seeds = items.select("row", F.explode("seeds").alias("seed"))
    passages = out.write("passages", _passages(docs, bitmap_of(seeds)))
    held = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = out.write("pairs", held.join(seeds, "seed").select("passage", "row").distinct())
    both = pairs.join(passages.select("passage", "doc_id", "first_word", "words"), "passage").join(items.select("row", "item_id", F.col("words").alias("item_words")), "row")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for run in side_by_side(pc.list_value_length(whole.column("words")).to_numpy()):
                batch = whole.slice(run.start, run.stop - run.start)
                arrays = {c: [np.asarray(x.values).view(np.uint64) for x in batch.column(c)] for c in ("words", "item_words")}
                best, end = align(arrays["words"], arrays["item_words"])
                share = best / np.array([len(x) * MATCH for x in arrays["item_words"]])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(share), pa.array(batch.column("first_word").to_numpy() + end)], ["doc_id", "item_id", "score", "last_word"])

    scored = both.select("doc_id", "item_id", "first_word", "words", "item_words").mapInArrow(score, "doc_id bigint, item_id bigint, score double, last_word bigint").where(F.col("score") >= min_score)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("last_word")).alias("last"))).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.last")).alias("last_word"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns. Documents that share a doc_id go or stay together."""
    leaking = find_leaks(docs, benchmark, min_score).select(F.col("doc_id").alias("leaking_id")).distinct()
    leaking = Outputs(docs.sparkSession, "leaks").write("documents", leaking)
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(leaking, F.col("doc.doc_id").eqNullSafe(F.col("leaking_id")), "left_anti").select("doc.*")
