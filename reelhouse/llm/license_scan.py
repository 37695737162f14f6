"""Finds license texts and license names in documents, edited copies included.

Stretches with enough words of a license's vocabulary are aligned with its text the
patience way: words that occur once on both sides are anchors, the longest run of
anchors in the same order holds, and the gaps between them are aligned alike. A
license name has to match whole, as one word tells licenses apart.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm import words as w

TRIM = w.PUNCTUATION + "*#/-<>`%="  # comment signs are no words
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache Software License 2.0"],
    "Artistic-1.0-Perl": ["Perl Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"CC-{kind} {version}", f"Creative Commons {name} {version}"]
       for version in ("3.0", "4.0")
       for kind, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    **{f"GFDL-{v}": [f"GNU Free Documentation License, Version {v}"] for v in ("1.2", "1.3")},
    **{f"{short}-{v}.0": [f"GNU {name}, version {v}", f"GNU {name} version {v}.0", f"GNU {name} v{v}", f"GNU {name} v{v}.0", f"{short} v{v}", f"{short}v{v} license"]
       for short, name, versions in (("GPL", "General Public License", "123"), ("LGPL", "Lesser General Public License", "3"), ("AGPL", "Affero General Public License", "3"))
       for v in versions},
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    **{f"MPL-{v}": [f"Mozilla Public License, Version {v}", f"Mozilla Public License {v}"] for v in ("1.1", "2.0")},
}


TITLE_WORDS = 16  # a name so near to the start of a license text is its title


@dataclass
class Pattern:
    """A text to look for, as word hashes; ``once`` are its words that occur once, sorted, and ``once_at`` their places."""

    license: str
    words: np.ndarray
    min_score: float
    once: np.ndarray
    once_at: np.ndarray


def _hash(texts: pa.Array) -> w.Words:
    """Word hashes, 0 for words made up of punctuation."""
    found = w.hash_words(texts, TRIM)
    blank = w.hash_words(pa.array(["-"]), TRIM).words[0]
    return w.Words(found.starts, np.where(found.words == blank, np.uint64(0), found.words))


def patterns(texts: dict[str, str], names: dict[str, list[str]], min_score: float) -> list[Pattern]:
    """License texts, which may differ from copies up to ``min_score``, and names, which may not."""
    wanted = [(key, text, min_score) for key, text in texts.items()]
    wanted += [(key, name, 1.0) for key, all_names in names.items() for name in (*all_names, f"SPDX-License-Identifier: {key}")]
    hashed = _hash(pa.array([text for _, text, _ in wanted], pa.string()))
    found = []
    for i, (key, _, score) in enumerate(wanted):
        words = hashed.of(i)[hashed.of(i) != 0]
        once, at, n = np.unique(words, return_index=True, return_counts=True)
        if len(words):
            found.append(Pattern(key, words, score, once[n == 1], at[n == 1]))
    return found


def standard_texts() -> dict[str, str]:
    """The license texts that come with this package, by SPDX name."""
    files = resources.files("reelhouse.llm").joinpath("licenses").iterdir()
    return {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in sorted(files, key=lambda f: f.name)}


def _longest_rise(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tops, places, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tops, value)
        before.append(places[k - 1] if k else -1)
        tops[k:k + 1], places[k:k + 1] = [value], [i]
    rise, i = [], places[-1] if places else -1
    while i >= 0:
        rise.append(i)
        i = before[i]
    return rise[::-1]


def align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of a, whether patience alignment pairs it with a word of b."""
    paired = np.zeros(len(a), bool)
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            paired[i] = True
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            paired[i_end] = True
        if i == i_end or j == j_end:
            continue
        (x, x_at, x_n), (y, y_at, y_n) = (np.unique(s, return_index=True, return_counts=True) for s in (a[i:i_end], b[j:j_end]))
        x, x_at, y, y_at = x[x_n == 1], x_at[x_n == 1], y[y_n == 1], y_at[y_n == 1]
        _, p, q = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        order = np.argsort(x_at[p])
        p, q = x_at[p][order] + i, y_at[q][order] + j
        rise = _longest_rise(q.tolist())
        if rise:
            p, q = p[rise], q[rise]
            paired[p] = True
            gaps += zip([i, *(p + 1)], [*p, i_end], [j, *(q + 1)], [*q, j_end])
    return paired


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of words that a and b share, repeats included."""
    (x, x_n), (y, y_n) = (np.unique(s, return_counts=True) for s in (a, b))
    _, p, q = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(x_n[p], y_n[q]).sum())


def find_copies(words: np.ndarray, pattern: Pattern) -> list[tuple[int, int, int, float]]:
    """Copies of the pattern that don't overlap: first word, end, paired words and score."""
    words, size = words.copy(), len(pattern.words)
    slack = int(size / pattern.min_score) - size
    place = np.minimum(np.searchsorted(pattern.once, words), len(pattern.once) - 1)
    at = np.flatnonzero(pattern.once[place] == words) if len(pattern.once) else np.arange(len(words))
    starts = at - pattern.once_at[place[at]] if len(pattern.once) else at
    width = max(1, slack)
    bins, votes = np.unique(starts // width, return_counts=True)
    found = []
    for k in bins[np.argsort(-votes, kind="stable")]:
        begin = max(0, k * width - slack)
        window = words[begin:max(0, k * width + width + size + slack)]
        if _common(window, pattern.words) < pattern.min_score * size:
            continue
        paired = align(window, pattern.words)
        total = np.concatenate([[0], np.cumsum(np.where(paired, 1, -1))])
        gain = total - np.minimum.accumulate(total)
        end = int(gain.argmax())
        first = end - int(total[:end + 1][::-1].argmin())
        n = int(paired[first:end].sum())
        score = n / max(size, end - first)
        if score >= pattern.min_score:
            found.append((begin + first, begin + end, n, score))
            words[begin + first:begin + end] = 0
    return found


def _stretches(known: np.ndarray, pattern: Pattern) -> Iterator[tuple[int, int]]:
    """Stretches outside of which no copy can lie, as too few words are in the pattern's vocabulary."""
    size = len(pattern.words)
    width = int(size / pattern.min_score)
    total = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
    ahead = np.concatenate([total[width:], np.full(min(width, len(total)), total[-1], np.int32)])
    starts = np.flatnonzero(ahead - total >= math.ceil(pattern.min_score * size))
    if len(starts):
        new = np.flatnonzero(np.diff(starts) > width) + 1
        yield from zip(starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [-1]])] + width)


def _whole_names(place: np.ndarray, name: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches where the whole name stands, looked up by its word that is rarest here."""
    rarest = int(counts[name].argmin())
    starts = np.flatnonzero(place == name[rarest]) - rarest if counts[name[rarest]] else np.empty(0, np.int64)
    starts = starts[(starts >= 0) & (starts + len(name) <= len(place))]
    for k, word in enumerate(name):
        starts = starts[place[starts + k] == word]
    for start in starts:
        yield start, start + len(name)


def find_licenses(docs: DataFrame, texts: dict[str, str] | None = None, names: dict[str, list[str]] | None = None, min_score: float = 0.75) -> DataFrame:
    """Licenses found in documents, one row per copy or name.

    Returns ``doc_id``, ``license`` (SPDX name), ``score`` (paired words over the length of
    the license or of the copy, whichever is longer), ``first_word`` and ``n_words``. Where
    several licenses fit a stretch, the one with most paired and fewest missing words counts.
    A text under the title of a license that is known by name only is a copy of that one: the
    AGPL differs from the GPL in few words but not in its title.
    Null and empty texts have no licenses; repeated rows give theirs each time.
    texts, names: what to look for by license; by default the standard texts and NAMES.
    """
    wanted = patterns(standard_texts() if texts is None else texts, NAMES if names is None else names, min_score)
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(p.words for p in wanted)]))
    known = [np.isin(np.append(vocabulary, np.uint64(0)), p.words) for p in wanted]
    places = [np.searchsorted(vocabulary, p.words) for p in wanted]
    by_name_only = {p.license for p in wanted} - {p.license for p in wanted if p.min_score < 1}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.in_parts(batches):
            texts = _hash(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, texts.words), len(vocabulary) - 1)
            place = np.where(vocabulary[place] == texts.words, place, len(vocabulary)).astype(np.int32)
            real = np.flatnonzero(texts.words)
            words, place, starts = texts.words[real], place[real], np.searchsorted(real, texts.starts)
            counts = np.bincount(place, minlength=len(vocabulary))
            found = {}
            for pattern, table, name in zip(wanted, known, places):
                for begin, end in _whole_names(place, name, counts) if pattern.min_score == 1 else _stretches(table[place], pattern):
                    for i in range(np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, min(end, len(words)), "left")):
                        low = max(begin, starts[i])
                        for first, last, n, score in find_copies(words[low:min(end, starts[i + 1])], pattern):
                            found.setdefault(i, []).append((2 * n - len(pattern.words), score, pattern.license, low + first, low + last, pattern.min_score < 1))
            rows = []
            for i, copies in found.items():
                taken = np.zeros(starts[i + 1] - starts[i], bool)
                titles = {at: name for _, _, name, at, _, _ in copies if name in by_name_only}
                for _, score, name, first, last, whole in sorted(copies, reverse=True):
                    here = slice(first - starts[i], last - starts[i])
                    if not taken[here].any():
                        taken[here] = True
                        if whole:
                            name = next((titles[at] for at in sorted(titles) if abs(at - first) < TITLE_WORDS), name)
                        rows.append((batch.column("doc_id")[i].as_py(), name, score, real[first] - texts.starts[i], real[last - 1] + 1 - real[first]))
            columns = zip(*rows) if rows else ([],) * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "license", "score", "first_word", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, license string, score double, first_word bigint, n_words bigint")
