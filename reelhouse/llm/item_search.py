"""Finds the best-matching documents for each item of a set of search items.

The search runs the other way round: the items are indexed, not the documents. The
inverted index over the items' terms goes to every task, each document's term counts
pass through it once, and every item keeps its best documents in a bounded heap. Only
the heaps are shuffled and merged. Scores are BM25-like and made of whole numbers, so
they don't depend on the order in which documents are met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import words

INDEX_CHARS = 4 << 20  # text of the items indexed at once; more items are searched for in several blocks
CELLS = 2 << 20  # scores worked out at once in a task
MERGED_FIRST = 64  # heaps of one item are merged in so many groups before the last merge

#: Letters of a term are 0-9, A-Z (taken as a-z), a-z and all characters beyond ASCII.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def cut_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's terms start, and all terms, dictionary-encoded. Null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    letters = bytes(memoryview(data)[starts[0]:starts[-1]]).translate(_LETTERS) if data else b""
    return words.cut(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer((starts - starts[0]).tobytes()), pa.py_buffer(letters)]))


class ItemIndex:
    """Inverted index over the items' terms: term t is in items[starts[t]:starts[t + 1]], so many times each."""

    def __init__(self, texts: list[str | None]):
        self.n_items = len(texts)
        starts, terms = cut_terms(pa.array(texts, pa.string()))
        self.terms = terms.dictionary
        item = np.repeat(np.arange(len(texts)), np.diff(starts))
        places, times = np.unique(terms.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(texts) + item, return_counts=True)
        self.items, self.times = places % max(1, len(texts)), times
        self.starts = np.searchsorted(places, np.arange(len(self.terms) + 1) * len(texts))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text; then, for each text and item term in it: text, term and occurrences, by text."""
        starts, found = cut_terms(texts)
        known = pc.fill_null(pc.index_in(found.dictionary, value_set=self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        term = known[found.indices.to_numpy(zero_copy_only=False)]
        sizes = np.diff(starts)
        text = np.repeat(np.arange(len(sizes)), sizes)[term >= 0]
        places, times = np.unique(text * len(self.terms) + term[term >= 0], return_counts=True)
        return sizes, places // max(1, len(self.terms)), places % max(1, len(self.terms)), times


def corpus_counts(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each of the index's terms the documents that hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, n_docs, n_terms = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in words.in_parts(batches):
            sizes, _, term, _ = index.count(batch.column("text"))
            holders += np.bincount(term, minlength=len(holders))
            n_docs, n_terms = n_docs + int((sizes > 0).sum()), n_terms + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held], pa.int64()), pa.array([n_docs, n_terms, *holders[held]], pa.int64())], ["term", "n"])

    totals = docs.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    found = dict(map(tuple, totals))  # no more rows than the index has terms, and two
    holders = np.zeros(len(index.terms), np.int64)
    for term, n in found.items():
        if term >= 0:
            holders[term] = n
    return found.get(-2, 0), found.get(-1, 0), holders


class Heaps:
    """The best documents of every item so far, at most ``most`` each. Documents without id come last among equals."""

    def __init__(self, n_items: int, most: int):
        self.most, self.heaps = most, [[] for _ in range(n_items)]
        self.lowest = np.ones(n_items, np.int64)  # what a document must score to get in

    def add(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """scores: one row per document, one column per item."""
        enough = self.lowest
        if len(scores) > self.most:  # at most ``most`` documents can get in, and those that equal the last of them
            enough = np.maximum(enough, np.partition(scores, -self.most, axis=0)[-self.most])
        for doc, item in np.argwhere(scores >= enough).tolist():
            heap, doc_id = self.heaps[item], doc_ids[doc]
            entry = (int(scores[doc, item]), -math.inf if doc_id is None else -doc_id)
            if len(heap) < self.most:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.most:
                self.lowest[item] = heap[0][0]

    def rows(self) -> list[tuple[int, int | None, int]]:
        return [(item, None if order == -math.inf else -order, score) for item, heap in enumerate(self.heaps) for score, order in heap]


def _best_of_tasks(docs: DataFrame, index: ItemIndex, most: int) -> DataFrame:
    """Every task's heaps: ``item`` (its place in the index), ``doc_id`` and ``score``."""
    n_docs, n_terms, holders = corpus_counts(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    n_items = index.n_items

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(n_items, most)
        postings = np.diff(index.starts)
        for batch in words.in_parts(batches):
            doc_ids = batch.column("doc_id").to_pylist()
            sizes, doc, term, times = index.count(batch.column("text"))
            length = 75 + 25 * sizes * n_docs // max(1, n_terms)
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
            reach = np.concatenate([[0], np.cumsum(postings[term])])  # postings met before each term of a document
            first = np.searchsorted(doc, np.arange(len(sizes) + 1))
            step = max(1, CELLS // max(1, n_items))
            low = 0
            while low < len(sizes):
                # As many documents as fit into the cells, by their scores and by the postings they meet.
                high = int(np.searchsorted(reach[first], reach[first[low]] + CELLS, side="right")) - 1
                high = min(max(high, low + 1), low + step, len(sizes))
                part = slice(first[low], first[high])
                n = postings[term[part]]
                at = np.arange(n.sum()) + np.repeat(index.starts[term[part]] - (np.cumsum(n) - n), n)
                scores = np.zeros((high - low) * n_items, np.int64)
                np.add.at(scores, np.repeat(doc[part] - low, n) * n_items + index.items[at], np.repeat(gain[part], n) * index.times[at])
                heaps.add(doc_ids[low:high], scores.reshape(high - low, n_items))
                low = high
        rows = heaps.rows()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(searched, "item bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, most: int = 20, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``most`` best documents of every item.

    Equal scores rank by ascending doc_id, nulls last. Documents without a term of the item are no match, so
    an item may have fewer rows, and null or empty ones have none. Repeated rows of items count once;
    repeated documents take a rank each. Items are indexed in blocks of about ``index_chars`` characters,
    so the index that tasks receive stays small however many items there are.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / index_chars))
    ranked = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        best = _best_of_tasks(docs, ItemIndex([r.text for r in rows]), most).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGED_FIRST)))
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], "item bigint, item_id bigint")
        ranked.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, ranked)
