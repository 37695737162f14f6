"""Counts byte-level BPE tokens of whole texts without making token ids.

A piece of text starts as one symbol per byte. The adjacent pair of lowest merge
rank is merged again and again; the count is the number of bytes less the merges.
Candidates wait in a heap and the symbols form a linked list, so a piece of n
bytes takes O(n log n) steps, whatever its length. Pieces repeat a lot, so every
Python worker remembers the counts of those it has met.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How this tokenizer family cuts text into pieces before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1_000_000  # pieces a worker remembers before it starts afresh; bounds its memory
LONG_PIECE = 64  # characters; longer pieces hardly repeat and aren't remembered


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class MergeTable:
    """Merge ranks of a vocabulary: symbol numbers of a pair to (rank, merged symbol)."""

    def __init__(self, tokenizer: dict):
        letters = byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        self.symbols = {bytes([b]): b for b in range(256)}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(tokenizer["model"]["merges"]):
            left, right = map(spelled, pair.split(" ") if isinstance(pair, str) else pair)
            merged = self.symbols.setdefault(left + right, len(self.symbols))
            self.merges.setdefault((self.symbols[left], self.symbols[right]), (rank, merged))

    def count(self, piece: str) -> int:
        """Tokens of one piece."""
        symbols: list[int] = list(piece.encode())
        n = len(symbols)
        merges = self.merges
        heap = [(*found, at) for at in range(n - 1) if (found := merges.get((symbols[at], symbols[at + 1])))]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        left = n
        while heap:
            _, merged, at = heappop(heap)
            right = after[at]
            # An entry is out of date when either of its symbols has been merged away since.
            if symbols[at] < 0 or right >= n or merges.get((symbols[at], symbols[right]), (0, -1))[1] != merged:
                continue
            symbols[at], symbols[right] = merged, -1
            left -= 1
            beyond = after[at] = after[right]
            if beyond < n:
                before[beyond] = at
                if found := merges.get((merged, symbols[beyond])):
                    heappush(heap, (*found, at))
            if (prior := before[at]) >= 0 and (found := merges.get((symbols[prior], merged))):
                heappush(heap, (*found, prior))
        return left


class PieceCounts(dict):
    """Token counts by piece, worked out when first asked for."""

    def __init__(self, table: MergeTable):
        self.table = table

    def __missing__(self, piece: str) -> int:
        n = self.table.count(piece)
        if len(piece) <= LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens of texts as the tokenizer would encode them, without special tokens added.

    Special tokens written out in a text count as one token each.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        pre = tokenizer["pre_tokenizer"]
        if tokenizer["model"]["type"] != "BPE" or tokenizer["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
            raise ValueError("only byte-level BPE without normalizer or added leading space is supported")
        self.counts = PieceCounts(MergeTable(tokenizer))
        self.pieces = regex.compile(PIECES).findall
        special = sorted((t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every document.

    definition: the tokenizer's JSON file as text; about 2 MB, sent with the tasks.
    Null texts count as empty; repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value).count
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            tokens = [count(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
