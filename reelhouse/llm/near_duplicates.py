"""Links documents whose sets of word shingles overlap, and names their groups.

An exact join on Jaccard similarity that treats small and large sets apart. All
shingles have one global order, the common ones last. Two similar sets then share
their early shingles: at least one among the first quarter or so (an inverted list
per shingle finds them), and at least two a little further on (a list per pair of
shingles finds them, hardly any other set, and is worth its price for small sets
alone). The size that divides the two follows from how often shingles repeat.

Where in its order a set holds a list's shingle says how much it can still share
with others that it first meets there. Sets that differ too much before that place
are never compared, however many of them a list holds.

Lists are never expanded into all pairs. Each set is compared with the one that has
the most left to share, and what they link becomes one component. Only lists that
still hold several components are joined with themselves, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as w
from reelhouse.llm.affected_rows import split_rows
from reelhouse.session import Outputs

WIDTH = 5
COMMON = 1 << 17  # most repeated shingles, whose counts set the order; the order affects speed, never results
SENT_IDS = 1 << 20  # most document ids, 8 MB, that are sent to every executor
COMPARISON = 20  # cost of comparing two sets, in list entries


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each text. Fewer than WIDTH words are one shingle; no words, none."""
    cut = w.hash_words(texts)
    grams = w.n_grams(cut.words, WIDTH)
    sets = []
    for i in range(len(cut)):
        start, end = cut.starts[i], cut.starts[i + 1]
        if end - start >= WIDTH:
            found = np.sort(grams[start:end - WIDTH + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(w.n_grams(np.append(cut.words[start:end], np.uint64(end - start)), int(end - start) + 1) if end > start else np.empty(0, np.uint64))
    return sets


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(w.mix(np.array([w.mix(shingles + place).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else 0


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For 2 to 4 times as many places as shingles, whether an odd number of them falls on each.

    Where the bits of two sets differ, so do the sets: by at least one shingle a bit.
    """
    places = max(8, 1 << (2 * len(shingles) - 1).bit_length())
    found = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits(found % 2 == 1)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets differ by at least, from their parity bits."""
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Shingles that repeat most, sorted, with their counts, and the share of all shingles that repeat.

    Every batch reports what several of its own documents hold, so a shingle of
    many documents is found wherever they lie. At most COMMON rows reach the driver.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.in_parts(batches):
            sets = shingle_sets(batch.column("text"))
            found = np.sort(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
            first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.empty(0, np.int64)
            counts = np.diff(np.append(first, len(found)))
            many = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found[first[many]].view(np.int64), 0)), pa.array(np.append(counts[many], 0)), pa.array(np.append(np.zeros(many.sum(), np.int64), len(found)))], ["shingle", "documents", "of"])

    counted = docs.select("text").mapInArrow(repeated, "shingle bigint, documents bigint, of bigint").groupBy("shingle").agg(F.sum("documents").alias("documents"), F.sum("of").alias("of"))
    out = Outputs(docs.sparkSession, "near")
    counted = out.write("common", counted)
    documents, of = counted.agg(F.sum("documents"), F.sum("of")).first()
    top = w.most_frequent(counted.select("shingle", "documents"), "documents", COMMON)
    out.remove("common")
    shingles, counts = top["shingle"].to_numpy(np.int64).view(np.uint64), top["documents"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], counts[order], (documents or 0) / max(1, of or 0)


def largest_light_set(repeated_share: float, similarity: float) -> int:
    """Up to which size pairs of shingles cost less than single ones.

    With p early shingles, pairs take p (p + 1) / 2 list entries; single shingles
    take p, and a comparison for each that another document holds.
    """
    most = 1 + 2 * repeated_share * COMPARISON
    size = 1
    while size + 1 - int(np.ceil(similarity * (size + 1) - 1e-9)) + 1 <= most:
        size += 1
    return size


@lru_cache(maxsize=256)
def _pairs_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def list_keys(ordered: np.ndarray, similarity: float, light: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists a set belongs to, and its room in each.

    A light set is in lists of pairs of early shingles; a heavy set, or one that a
    heavy set may resemble, in those of single ones. Room is the largest joint size at
    which this set and one that it first meets in that list can still be similar.
    """
    size = len(ordered)
    spare = size - int(np.ceil(similarity * size - 1e-9))
    keys, left = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    if 2 <= size <= light:
        a, b = _pairs_of(min(size, spare + 2))
        early = ordered[:spare + 2]
        keys.append(w.mix(np.minimum(early[a], early[b]) * np.uint64(3) + np.maximum(early[a], early[b])))
        left.append(size - b + 1)
    if size >= similarity * (light + 1):
        keys.append(ordered[:spare + 1])
        left.append(size - np.arange(len(keys[-1])))
    return np.concatenate(keys), np.floor(np.concatenate(left) * (1 + similarity) / similarity + 1e-9).astype(np.int64)


def _signatures(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``set`` (its number), ``size``, list ``keys`` and ``rooms``, and ``parity`` bits of every document.

    Of equal sets that one task reads, the first alone has keys and parity, so that copies don't fill the lists.
    """
    shingles, counts, repeated_share = _common_shingles(docs)
    light = largest_light_set(repeated_share, similarity)
    shared = docs.sparkSession.sparkContext.broadcast((shingles, counts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, documents = shared.value
        seen = set()
        for batch in w.in_parts(batches):
            ids, sizes, keys, rooms, parity = [], [], [], [], []
            for found in shingle_sets(batch.column("text")):
                ids.append(set_id(found))
                sizes.append(len(found))
                parity.append(None if ids[-1] in seen else parity_bits(found).tobytes())
                if ids[-1] in seen:
                    found = found[:0]
                seen.add(ids[-1])
                if len(common) and len(found):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    found = found[np.argsort(np.where(common[at] == found, documents[at], 0), kind="stable")]
                key, room = list_keys(found, similarity, light)
                keys.append(key.view(np.int64))
                rooms.append(room.astype(np.int32))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x) if x else [], kind)) for x, kind in ((keys, pa.int64()), (rooms, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), *lists, pa.array(parity, pa.binary())], ["doc_id", "set", "size", "keys", "rooms", "parity"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, set bigint, size int, keys array<bigint>, rooms array<int>, parity binary")


def _meet_first(entries: DataFrame, partitions: int) -> DataFrame:
    """Entries (``key``, ``room``, ``size``, ``set``) of lists that hold several sets, each with the list's first set as ``near`` if the two may be similar.

    Entries are dealt out by ranges of key, room and set, so a long list spreads over
    many tasks, each with a first set of its own. The first list and the last entry of
    a task are always kept, as their lists may go on elsewhere.
    """
    names = ["key", "room", "size", "set"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = first_key = None
        for batch in batches:
            now = [batch.column(c).to_numpy() for c in names]
            if held is not None:
                now = [np.concatenate([h, c]) for h, c in zip(held, now)]
            if not len(now[0]):
                continue
            new = np.concatenate([[True], (now[0][1:] != now[0][:-1]) | (now[3][1:] != now[3][:-1])])  # equal sets count once
            key, room, size, ids = now = [c[new] for c in now]
            first_key = key[0] if first_key is None else first_key
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            lengths = np.diff(np.append(starts, len(key)))
            first = np.repeat(starts, lengths)
            held = [c[starts[-1]:starts[-1] + 1] for c in now]  # seen again ahead of the next batch
            fits = (ids != ids[first]) & (size + size[first] <= np.minimum(room, room[first]))
            several = (np.repeat(lengths, lengths) > 1) | (key == first_key)
            several[-1] = True
            yield pa.RecordBatch.from_arrays([*map(pa.array, now), pa.array(ids[first], mask=~fits)], [*names, "near"]).filter(pa.array(several))

    order = [F.col("key"), F.desc("room"), F.col("set")]
    dealt = entries.select(names).repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return dealt.mapInArrow(meet, "key bigint, room int, size int, set bigint, near bigint")


def connect(edges: DataFrame, out: Outputs, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of the undirected graph with edges ``a``, ``b``.

    Every step takes the smallest component among a node's neighbours and then
    that component's own component, so chains shrink by half.
    """
    both = out.write(f"{name}-edges", edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = out.write(f"{name}-0", both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    step = 0
    while True:
        step += 1
        offered = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offered"))
        lower = labels.join(offered, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "offered").alias("component"))
        above = labels.select(F.col("node").alias("above"), F.col("component").alias("top"))
        moved = lower.join(above, F.col("component") == F.col("above")).select("node", F.least("component", "top").alias("component"), (F.least("component", "top") != F.col("old")).alias("moved"))
        labels = out.write(f"{name}-{step}", moved)
        out.remove(f"{name}-{step - 1}")
        if not labels.where("moved").limit(1).count():
            out.remove(f"{name}-edges")
            return labels.select("node", "component")
        labels = labels.drop("moved")


def _close(pairs: DataFrame, signatures: DataFrame, share: int) -> DataFrame:
    """The pairs of sets whose parity bits leave it open that they are similar. No similar pair is lost."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n in zip(batch.column("a_parity"), batch.column("b_parity"), batch.column("sizes").to_pylist()):
                differ = least_difference(*(np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)))
                keep.append(differ * (100 + share) <= n * (100 - share))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    bits = signatures.where("parity is not null").select("set", "size", "parity").join(needed, "set", "left_semi").dropDuplicates(["set"])
    side = lambda name: bits.select(F.col("set").alias(name), F.col("size").cast("long").alias(f"{name}_size"), F.col("parity").alias(f"{name}_parity"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), "a_parity", "b_parity").mapInArrow(compare, "a bigint, b bigint")


def _similar(pairs: DataFrame, docs: DataFrame, signatures: DataFrame, similarity: float, out: Outputs, name: str) -> DataFrame:
    """Writes as ``name`` the pairs of sets whose Jaccard similarity reaches the limit, compared in full.

    Parity bits, a small part of a set's bytes, rule out most others first. Each set
    that is left is made again from one of its documents.
    """
    share = round(similarity * 100)
    pairs = out.write(f"{name}-close", _close(pairs, signatures, share))

    def remake(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.in_parts(batches):
            found = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["set", "size", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n, m in zip(batch.column("a_shingles"), batch.column("b_shingles"), batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy()):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= share * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    holders = out.write(f"{name}-holders", signatures.join(needed, "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("holder")).select("holder").distinct())
    if holders.count() <= SENT_IDS:  # else both sides are shuffled, whole texts included
        holders = F.broadcast(holders)
    found = docs.select("doc_id", "text").join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi").mapInArrow(remake, "set bigint, size bigint, shingles binary").dropDuplicates(["set"])
    side = lambda name: found.select(F.col("set").alias(name), F.col("size").alias(f"{name}_size"), F.col("shingles").alias(f"{name}_shingles"))
    links = out.write(name, pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_size", "b_size", "a_shingles", "b_shingles").mapInArrow(compare, "a bigint, b bigint"))
    out.remove(f"{name}-close")
    out.remove(f"{name}-holders")
    return links


def link_documents(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct) and ``component_id`` of every document.

    Two documents are linked when their shingle sets have at least ``similarity`` of
    their union in common; ``component_id`` is the smallest doc_id that links lead
    to. Documents without words are linked with nothing. Case of A-Z is ignored.
    Repeated rows give a row each; a group without any doc_id has a null component.
    """
    spark = docs.sparkSession
    out = Outputs(spark, "near")
    signed = out.write("signed", _signatures(docs, similarity))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), signed.rdd.getNumPartitions())
    listed = signed.select("set", "size", F.explode(F.arrays_zip("keys", "rooms")).alias("entry")).select("entry.keys", "entry.rooms", "size", "set").toDF("key", "room", "size", "set")
    entries = out.write("entries", _meet_first(listed, partitions))
    signatures = out.write("signatures", signed.drop("keys", "rooms"))
    out.remove("signed")
    met = out.write("met", entries.where("near is not null").select(F.least("near", "set").alias("a"), F.greatest("near", "set").alias("b")).distinct())
    links = _similar(met, docs, signatures, similarity, out, "met-links")
    groups = connect(links, out, "met").withColumnRenamed("node", "set")

    # Lists that still hold several components, and a set that another of its size or more may resemble.
    placed = out.write("placed", entries.drop("near").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set")))
    out.remove("entries")
    lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.col("room") >= 2 * F.col("size")).alias("open"))
    apart = out.write("apart", placed.join(lists.where("low < high and open").select("key"), "key", "left_semi"))
    out.remove("placed")
    larger = apart.select("key", *(F.col(c).alias(f"other_{c}") for c in ("room", "size", "set", "component")))
    fits = F.expr("(size < other_size or size = other_size and set < other_set) and size + other_size <= least(room, other_room) and component != other_component")
    pairs = apart.where("room >= 2 * size").join(larger, "key").where(fits).select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b"))
    rest = out.write("rest", pairs.distinct().join(met, ["a", "b"], "left_anti"))
    out.remove("apart")
    links = links.union(_similar(rest, docs, signatures, similarity, out, "rest-links"))
    groups = connect(links, out, "rest").withColumnRenamed("node", "set")

    grouped = out.write("grouped", signatures.select("doc_id", "set", "size").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set")))
    out.remove("signatures")
    first = out.write("first", grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("first_id")))
    named = grouped.join(first, "component", "left")
    return named.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The document with the smallest doc_id of every group, and all documents without words, with their own columns.

    Of rows that repeat both doc_id and text, one stays. Rows with equal doc_ids and
    different texts stay or go together.
    """
    out = Outputs(docs.sparkSession, "near")
    stays = (F.col("n_shingles") == 0) | F.col("doc_id").eqNullSafe(F.col("component_id"))
    per_id = link_documents(docs, similarity).groupBy(F.col("doc_id").alias("changed_id")).agg(F.count_if(stays).alias("rows"), F.count("*").alias("of"))
    changed = out.write("changed", per_id.where("rows < of or of > 1").drop("of"))
    alone, rows = split_rows(docs, F.xxhash64("doc_id"), F.xxhash64("changed_id"), changed)
    rows = rows.join(changed, F.col("doc.doc_id").eqNullSafe(F.col("changed_id")), "left")
    once = rows.where("rows is null or rows = 1").select("doc")
    repeated = rows.where("rows > 1").withColumn("text_hash", F.xxhash64("doc.text")).dropDuplicates(["changed_id", "text_hash"]).select("doc")
    return alone.unionByName(once).unionByName(repeated).select("doc.*")
