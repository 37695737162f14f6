"""Judges web addresses by domain rules and glob patterns.

All globs together form one automaton whose states are the bits of a few machine
words. A character moves every glob on by one shift and two masks (Shift-And), so an
address costs one step per character, however many globs there are. Numpy takes this
step for all addresses of a batch at once.

An address is matched as ``.host/path``. In a glob, ``*`` stands for any run of
characters and ``?`` for one character; neither leaves the host in its host part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


class Glob(NamedTuple):
    """A pattern for whole addresses. Subdomains are matched by ``*.`` at the start of ``host``."""

    host: str
    path: str = "*"


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Addresses that hardly ever lead to prose: spam and gambling hosts, forms, baskets, feeds and files.
BLOCKED = (
    Glob("*.spam-*"), Glob("*-spam.*"), Glob("*-pills.*"), Glob("*.pills-*"), Glob("*casino*"), Glob("*.porn*"), Glob("*.xxx"),
    Glob("*", "/login*"), Glob("*", "*/wp-login.php"), Glob("*", "*/cart/*"), Glob("*", "*/checkout/*"), Glob("*", "*/feed/"),
    Glob("*", "*.exe"), Glob("*", "*.zip"), Glob("*", "*.jpg"), Glob("*", "*.png"), Glob("*", "*.css"), Glob("*", "*.js"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ANY = np.ones(256, bool)
_IN_HOST = _ANY.copy()
_IN_HOST[ord("/")] = False
_LATER_BYTES = (np.arange(256) & 0xC0) == 0x80  # all but the first byte of a character in UTF-8


class Automaton:
    """Matches texts against many globs at once."""

    def __init__(self, globs: Sequence[Glob]):
        # A glob has one state before its first character and one after each character but the stars.
        entered, kept, first, last = [], [], [], []  # per state: bytes that lead into it, bytes that stay in it
        for glob in globs:
            first.append(len(entered))
            entered.append(~_ANY)
            kept.append(~_ANY)
            for part, wild in ((glob.host, _IN_HOST), (glob.path, _ANY)):
                for byte in part.encode():
                    if byte == ord("*"):
                        kept[-1] = kept[-1] | wild
                    else:
                        entered.append(wild & ~_LATER_BYTES if byte == ord("?") else np.arange(256) == byte)
                        kept.append(_LATER_BYTES if byte == ord("?") else ~_ANY)
            last.append(len(entered) - 1)
        self.words = max(1, -(-len(entered) // 64))
        self.entered, self.kept = self._pack(entered), self._pack(kept)
        start = np.zeros((1, self.words * 64), bool)
        start[0, first] = True
        self.start = np.packbits(start, axis=1, bitorder="little").view(np.uint64)
        self.last = np.array(last, np.int64)

    def _pack(self, states: list[np.ndarray]) -> np.ndarray:
        """One row of machine words for each byte value."""
        bits = np.zeros((256, self.words * 64), bool)
        if states:
            bits[:, :len(states)] = np.stack(states, axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Whether each glob (column) fits each whole text (row)."""
        sizes = np.array([len(x) for x in texts], np.int64)
        longest_first = np.argsort(-sizes, kind="stable")
        begin = (np.cumsum(sizes) - sizes)[longest_first]
        left = len(texts) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
        data = np.frombuffer(b"".join(texts), np.uint8)
        states = np.repeat(self.start, len(texts), axis=0)
        for at, n in enumerate(left.tolist()):  # n texts are longer than ``at``
            byte, now = data[begin[:n] + at], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = moved & self.entered[byte] | now & self.kept[byte]
        fits = np.empty((len(texts), len(self.last)), bool)
        fits[longest_first] = states[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1)
        return fits


def _last_fit(fits: np.ndarray, names: list[str]) -> list[str | None]:
    """The name of the last column that fits, or None, per row."""
    if not names:
        return [None] * len(fits)
    at = len(names) - 1 - np.argmax(fits[:, ::-1], axis=1)
    return [names[k] if fit else None for k, fit in zip(at.tolist(), fits.any(axis=1).tolist())]


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, blocked: Sequence[Glob] = BLOCKED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``pattern`` for every page.

    The longest rule that fits decides, the later of two equally long ones. Without a rule, an address that
    fits one of the ``blocked`` globs is blocked, and ``pattern`` names the glob; all others are allowed.
    The host is what follows the first ``://``, with A-Z in lower case; user names and ports belong to it.
    Null addresses, and those without ``://``, have an empty host and path and are judged as such, hence
    allowed by default. Repeated rows give a row each.
    """
    rules = sorted(rules, key=lambda r: len(r.host + r.path))
    rule_names = [r.host + r.path for r in rules]
    verdicts = {name: r.verdict for name, r in zip(rule_names, rules)}
    glob_names = [(g.host + g.path).replace("**", "*") for g in blocked]
    automaton = Automaton([Glob("*." + r.host, r.path + "*") for r in rules] + list(blocked))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            fits = automaton.match([f".{h}{p}".encode() for h, p in zip(hosts, paths)])
            rule = _last_fit(fits[:, :len(rules)], rule_names)
            pattern = [g if r is None else None for r, g in zip(rule, _last_fit(fits[:, len(rules):], glob_names))]
            verdict = [verdicts[r] if r is not None else "allow" if g is None else "block" for r, g in zip(rule, pattern)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string()), pa.array(pattern, pa.string())],
                [*batch.schema.names, "rule", "verdict", "pattern"])

    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.select(
        "page_id",
        F.coalesce(F.translate(F.regexp_extract("url", address, 1), _UPPER, _UPPER.lower()), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"))
    return parts.mapInArrow(judged, "page_id bigint, host string, path string, rule string, verdict string, pattern string")
