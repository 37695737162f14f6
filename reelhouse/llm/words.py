"""Words and word n-grams of whole Arrow batches, as 64-bit hashes.

Texts are cut in Arrow's own kernels and each distinct word of a batch is hashed
once, so no step runs word by word in Python. Hashes depend on the word alone and
are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()[]"
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of the texts of one batch, end to end; text i has words[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    words: np.ndarray  # uint64 hashes

    def __len__(self) -> int:
        return len(self.starts) - 1

    def of(self, i: int) -> np.ndarray:
        return self.words[self.starts[i]:self.starts[i + 1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is random and their low bits can pick buckets."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def in_parts(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, as words take many times the memory of their text. A longer text comes alone or last."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=0)) + 1
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # workers outlive their tasks and would keep it


def cut(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words start, and all words, dictionary-encoded.

    Words are runs of anything but ASCII white space; null, empty and blank texts have none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    if isinstance(trimmed, pa.ChunkedArray):
        trimmed = trimmed.combine_chunks()
    parts = pc.ascii_split_whitespace(trimmed.cast(pa.large_string()))
    sizes = np.diff(parts.offsets.to_numpy()) - pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    words = parts.flatten()
    words = words.filter(pc.not_equal(words, ""))
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), words.dictionary_encode()


def hash_words(texts: pa.Array, trim: str = "") -> Words:
    """Hashed words of each text, A-Z taken as a-z. trim: characters to leave out at both ends of a word."""
    starts, words = cut(texts)
    distinct = pc.ascii_lower(words.dictionary)
    if trim:
        distinct = pc.utf8_trim(distinct, trim)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(distinct) else np.empty(0, np.uint64)
    return Words(starts, hashes[words.indices.to_numpy(zero_copy_only=False)])


def n_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n words. Runs may cross texts when the words of several lie end to end."""
    size = max(0, len(words) - n + 1)
    found = np.zeros(size, np.uint64)
    for k in range(n):
        found = found * _STEP + words[k:k + size]
    return mix(found)


def most_frequent(counts: DataFrame, number: str, limit: int) -> pd.DataFrame:
    """Rows with the highest ``number``, at most ``limit`` in all.

    A histogram of a few hundred steps tells down to which number they fit, so no
    task sends the driver more than its share of them.
    """
    step = F.floor(F.log2(number) * 8)
    lowest, rows = float("inf"), 0
    for level, n in sorted(counts.where(F.col(number) > 0).groupBy(step).count().collect(), reverse=True):
        rows += n
        if rows > limit:
            break
        lowest = level
    return counts.where((F.col(number) > 0) & (step >= F.lit(lowest))).toPandas()
