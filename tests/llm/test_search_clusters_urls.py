"""Reversed search, clustering and the address filter against plain readings of their rules, on rows made up for the tests."""

from __future__ import annotations

import fnmatch
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import centroid_clusters, item_search, url_filter
from reelhouse.session import Outputs, tune

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, score double"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs, items, most):
    """Every document scored for every item, one by one."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    with_terms = [c for _, c in counted if c]
    n_docs, n_terms = len(with_terms), sum(c.total() for c in with_terms)
    holders = Counter(t for c in with_terms for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    rows = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, found in counted:
            m = found and 75 + 25 * found.total() * n_docs // n_terms
            score = sum(weight[t] * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t in terms(text) if found[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:most], 1)}
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["the", "The", "é", "a1", "zebra", "x-ray", "日本", "Ünder", "or", "K\u212a"]
    found = [" ".join(rng.choices(vocabulary, range(10, 0, -1), k=rng.randint(1, 40))) for _ in range(300)]
    return list(enumerate(found + found[:40] + [None, "", "\x7f\x00 -", "the " * 50_000, "_zebra_\x1fÜNDER"])) + [(7, found[7]), (None, "zebra zebra")]


@pytest.mark.parametrize("index_chars", [item_search.INDEX_CHARS, 40])
def test_search_equals_scoring_every_pair(spark, texts, index_chars, monkeypatch):
    tune(spark)
    monkeypatch.setattr(item_search, "CELLS", 500)
    items = [(1, "The zebra or the X-ray"), (2, "é É 日本"), (2, "a1"), (3, None), (4, ""), (5, "nowhere else"), (None, "under Ünder"), (1, "The zebra or the X-ray")]
    got = item_search.search(spark.createDataFrame([(*t, "odd", 0.5) for t in texts], DOCS).repartition(5),
                             spark.createDataFrame(items, "item_id bigint, text string"), 20, index_chars).collect()
    assert Counter(map(tuple, got)) == Counter(ranking(texts, items, 20))


def test_search_of_empty_tables_is_empty(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "the")], "item_id bigint, text string")
    assert item_search.search(docs, items).count() == 0
    assert item_search.search(spark.createDataFrame([(1, "the", "", 0.0)], DOCS), items.limit(0)).count() == 0


def clustered(rows, k, rounds, dims):
    """Every vector measured against every centroid in every round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1])
    centroids = [v for _, v in sorted(kept, key=order)[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c))
    for _ in range(rounds):
        at = [nearest(v) for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), a in zip(kept, at) if a == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[c]
    found = [(i, c := nearest(v), square(v, centroids[c])) for i, v in kept]
    total = Counter()
    for _, c, d in found:
        total[c] += d
    return Counter((i, c, d, total[c], total.total(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


@pytest.mark.parametrize("k, n", [(12, 700), (1, 30), (9, 4)])
def test_clusters_equal_measuring_every_vector(spark, k, n, monkeypatch):
    tune(spark)
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=8)).tolist()) for i in range(n)]
    rows += [(i + n, rows[i % 3][1]) for i in range(n // 4)]  # copies, hence ties and perhaps empty clusters
    rows += [rows[0], (None, rows[1][1]), (9001, None), (9002, [1.0] * 7), (9003, [1.0] * 7 + [None]), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(3)
    got = centroid_clusters.cluster(table, Outputs(spark, "test"), k, 5, 8).collect()
    assert Counter(map(tuple, got)) == clustered(rows, k, 5, 8)


def test_later_rounds_measure_few_vectors():
    rng = np.random.default_rng(1)
    centroids = np.array([[0, 0], [1000, 0]])
    block = centroid_clusters.Block(np.vstack([rng.integers(-50, 50, (500, 2)) + c for c in centroids] + [[[500, 0]]]), [[], []])
    block.reassign(centroids, np.zeros(2), new=True)
    tops = [heap[0] for heap in block.heaps]
    moved = block.reassign(centroids + [[0, 0], [2, 0]], np.array([2.0, 2.0]), new=False)
    assert not moved.any() and sum(heap[0] != top for heap, top in zip(block.heaps, tops)) == 1  # only the one in the middle


def test_clusters_of_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<double>")
    assert centroid_clusters.cluster(table, Outputs(spark, "test")).count() == 0


def test_automaton_equals_one_glob_at_a_time():
    rng = random.Random(2)
    globs = [url_filter.Glob("".join(rng.choices("ab.*?", k=rng.randint(0, 6))), "/" * rng.randint(0, 1) + "".join(rng.choices("aé/*?", k=rng.randint(0, 40 if i % 9 == 0 else 4)))) for i in range(60)]
    addresses = [("".join(rng.choices("ab.é", k=rng.randint(0, 6))), "/" * rng.randint(0, 1) + "".join(rng.choices("aé/", k=rng.randint(0, 5)))) for _ in range(400)]
    addresses = [(h, p if p.startswith("/") else "") for h, p in addresses]

    def fits(glob, text):
        wild = lambda part, one: "".join(one + "*" if c == "*" else one if c == "?" else re.escape(c) for c in part)
        return re.fullmatch(wild(glob.host, "[^/]") + wild(glob.path, "."), text, re.S) is not None

    texts = [h + p for h, p in addresses]
    want = [[fits(g, t) for g in globs] for t in texts]
    assert url_filter.Automaton(globs).match([t.encode() for t in texts]).tolist() == want
    assert sum(map(sum, want)) > 100
    plain = url_filter.Automaton([url_filter.Glob("", "*a?b*")]).match([b"xa1b", b"ab", b"a\nbb"])
    assert plain[:, 0].tolist() == [fnmatch.fnmatchcase(t, "*a?b*") for t in ("xa1b", "ab", "a\nbb")]


def test_longest_rule_decides_and_globs_judge_the_rest(spark):
    rows = {
        "http://a.EXAMPLE.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow", None),
        "https://example.net/fr/#top": ("example.net", "/fr/", "net/", "block", None),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block", None),
        "http://net": ("net", "", None, "allow", None),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow", None),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow", None),
        "x://y.spam-farm.example.org/en/://z": ("y.spam-farm.example.org", "/en/://z", None, "block", "*.spam-*"),
        "http://spam-farm.org/fr/2": ("spam-farm.org", "/fr/2", "org/fr/", "allow", None),
        "http://É.org\n/x\ny.zip": ("É.org\n", "/x\ny.zip", None, "block", "*.zip"),
        "mailto:a@b.net/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
        "http://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None, "allow", None),
    }
    table = spark.createDataFrame([(i, url, "", "odd") for i, url in enumerate(rows)] + [(0, next(iter(rows)), "", "odd")], "page_id bigint, url string, html string, host string")
    got = url_filter.judge(table).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: tuple(r)[1:] for r in got} == dict(enumerate(rows.values()))
    assert url_filter.judge(table.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge(table, rules=(), blocked=()).collect()} == {"allow"}
