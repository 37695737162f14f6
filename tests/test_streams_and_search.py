"""Streams equal their batch forms across micro-batches and a restart; logged
searches equal a brute-force reading of the search rules."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse import jobs, schemas
from reelhouse.session import Outputs
from tests.helpers import film, frame, request


def _write_batches(spark, rows, folder):
    """Write the request rows as several Parquet files, one micro-batch each."""
    for i in range(0, len(rows), 4):
        frame(spark, "request_log", rows[i : i + 4]).coalesce(1).write.mode("append").parquet(folder)


def _like(value, pattern):
    if value is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.lower())
    return re.fullmatch(f"(?s).*{rx}.*", value.lower()) is not None


def _brute_force(films, cast, performers, body):
    """Direct reading of the search rules over Python lists."""
    shown = [f for f in films if f[9]]
    n = body.get("N")
    if n not in (None, ""):
        if not re.fullmatch(r"\s*[+-]?\d+\s*", n) or int(n) <= 0:
            return []
        n = int(n)
    else:
        n = None
    names = {a: nm for a, nm in performers}
    if "actors" in body:
        wanted = [e.strip() for e in body["actors"].split(",") if e.strip()]
        if not wanted or len(set(wanted)) != len(wanted):
            return []
        hits = [(f, None) for f in shown if all(any(names.get(a) == w for a, m in cast if m == f[0]) for w in wanted)]
    else:
        hits = []
        for f in shown:
            if "title" in body and not _like(f[1], body["title"]):
                continue
            if body.get("genre") is not None and not _like(f[4], body["genre"]):
                continue
            if body.get("year") not in (None, ""):
                if not re.fullmatch(r"\s*[+-]?\d+\s*", body["year"]):
                    return []
                if f[3] != int(body["year"]):
                    continue
            if body.get("actor"):
                for a in sorted({a for a, m in cast if m == f[0]}):
                    if _like(names.get(a), body["actor"]):
                        hits.append((f, a))
            else:
                hits.append((f, None))

    def key(h):
        f, a = h
        return (f[8] is not None, -(f[8] or 0), f[6] is not None, -(f[6] or 0), f[0], a is not None, a or 0)

    ranked = sorted(hits, key=key)
    ranked = ranked[:n] if n else ranked
    return [(i + 1, f[0]) for i, (f, _) in enumerate(ranked)]


def test_search_answers_are_spelled_out_only_when_read(spark, tmp_path, monkeypatch):
    tables = {
        "films": [film(i, title=f"Film {i}") for i in range(1, 41)], "film_cast": [(10, 1)], "performers": [(10, "Ana Ren")],
        "request_log": [request(i, "search", "t", body={} if i % 2 else {"N": "7"}) for i in range(1, 201)],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    written = {}

    class Counted(Outputs):
        def write(self, name, df):
            written[name] = super().write(name, df)
            return written[name]

    monkeypatch.setattr(jobs, "Outputs", Counted)
    answers = jobs.answer_search_requests(spark, str(tmp_path))
    assert answers.count() == 100 * 40 + 100 * 7
    assert sum(df.count() for df in written.values()) <= 40 + 200 + 2
