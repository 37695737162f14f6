"""The corpus operators against plain readings of their rules, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (affected_rows, decontamination, license_scan, line_templates, main_text, near_duplicates,
                           quality_rules, source_mix, token_count, web_archive, words)
from reelhouse.session import Outputs, tune

DOCS = "doc_id bigint, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, edited copies, nulls, repeated rows and a column that clashes with the operators' own."""
    tune(spark)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["th", "er", "an", "é", "ou", "st"]) for _ in range(rng.randint(1, 4)))
    texts = ["\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    for base in texts[:12]:
        edited = base.split(" ")
        for k in range(0, len(edited), 40):
            edited[k] = word()
        texts += [base, " ".join(edited), base.upper()]
    texts += [None, "", " \n\t ", "one", "ONE", "two words", "a\x1cb c\xa0d", "x " * 3000, "\x0b".join("abcdefg")]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), "odd") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id at all here", "en", "a", "odd")], DOCS)


def found(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_mix_meets_targets_and_repeats_no_document_too_often(spark, docs):
    taken = source_mix.words_taken(source_mix.plan_mix(docs, block_words=64)).collect()
    assert Counter((r.doc_id, r.size) for r in taken) == Counter((i, len(WORD.findall(t))) for i, t in found(docs))
    assert all(0 <= r.taken <= 2 * r.size for r in taken)
    by_source = Counter()
    for r in taken:
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in by_source.items())
    again = source_mix.words_taken(source_mix.plan_mix(docs, block_words=64)).collect()
    assert Counter(taken) == Counter(again)


def test_targets_stop_at_their_most_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 100)], "source string, source_size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(sizes, 1.5, (5, 2, 1), 2).collect()}
    assert got["a"] == 200 and got[None] == 200  # weights 5 and 5 again, both far above twice their size
    assert got["b"] == pytest.approx(2900 * 2 / 3) and got["c"] == pytest.approx(2900 / 3)  # 1.5 * 2200 less twice 200, by weight


def test_mixed_text_interleaves_whole_words(spark, docs):
    plan = source_mix.plan_mix(docs, block_words=64)
    mixed = source_mix.mixed_text(docs, plan).collect()
    played = {r.position: r.n_words for r in plan.where("position is not null").groupBy("position").agg({"n_words": "sum"}).toDF("position", "n_words").collect()}
    words_at = Counter()
    for r in mixed:
        words_at[r.position] += len(WORD.findall(r.text))
    assert words_at == Counter(played)


def test_archives_round_trip_and_store_equal_payloads_once(spark):
    html = "<p>é\r\n\r\nWARC/1.0\r\n</p>"
    rows = [(1, "http://a/\nb", html), (7, None, html), (7, None, html), (3, "u", None), (4, "u", ""), (None, "u", "x" * 70000)]
    out = Outputs(spark, "test")
    web_archive.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), out.table_path("a"))
    assert Counter(r.payload for r in web_archive.read_archive(spark, out.table_path("a")).collect()) == Counter(h or "" for _, _, h in rows)
    web_archive.deduplicate(spark, out.table_path("a"), out.table_path("b"))
    got = web_archive.resolve(web_archive.read_archive(spark, out.table_path("b"), with_payload=False)).collect()
    n = len(html.encode())
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == Counter(
        [(1, n, "revisit", 7), (7, n, "revisit", 7), (7, n, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (None, 70000, "response", None)])


def test_token_counts_equal_the_tokenizer_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library = tokenizers.Tokenizer.from_file(path)
    counter = token_count.TokenCounter(definition)
    odd = ["<|endoftext|> a<|endoftext|>", "I'll don't  \n\n x", "a" * 5000, "日本語 ١٢٣ ½", "\x1c\x85  z", "é 🙂🙂"]
    assert [counter.count(t) for t in odd] == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_count.count_tokens(docs, definition).collect())
    assert got == Counter((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in found(docs))


def test_quality_counts_and_outliers(spark, docs):
    def count(text):
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)

    junk = " ".join(f"{w}***" for w in map(str, range(100, 300)))
    more = docs.union(spark.createDataFrame([(900, junk, "en", "a", "")], DOCS))
    judged = quality_rules.judge(more).select("doc.doc_id", *quality_rules.BASE, "kept", "base_failed").collect()
    assert Counter(tuple(r)[:6] for r in judged) == Counter((i, *count(t)) for i, t in found(more))
    assert [r.kept for r in judged if r.doc_id == 900] == [False] and not any(r.kept and r.base_failed for r in judged)
    assert sum(r.kept for r in judged) >= 0.9 * sum(not r.base_failed for r in judged)
    good = quality_rules.keep_good(more)
    assert good.columns == more.columns
    assert Counter(good.collect()) == Counter(quality_rules.judge(more).where("kept").select("doc.*").collect())


def test_rows_that_keys_may_concern_are_singled_out(spark):
    rows = spark.createDataFrame([(k, "x") for k in range(200)] + [(None, "y"), (7, "x")], "doc_id bigint, bits string")
    keys = spark.createDataFrame([(7,), (None,), (500,)], "id bigint")
    others, concerned = affected_rows.split_rows(rows, F.xxhash64("doc_id"), F.xxhash64("id"), keys)
    assert Counter(r.doc.doc_id for r in concerned.collect()) == {7: 2, None: 1} and others.count() == 199
    assert affected_rows.split_rows(rows, F.xxhash64("doc_id"), F.xxhash64("id"), keys.where("false"))[0].count() == 202


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text)]
    return frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rows = [(i, shingles(t)) for i, t in found(docs)]
    group = list(range(len(rows)))
    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(rows), 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    expected = Counter((i, len(s), least[group[k]] if s else i) for k, (i, s) in enumerate(rows))
    assert Counter(map(tuple, near_duplicates.link_documents(docs).collect())) == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, n, c in expected if n}) + sum(k for (_, n, _), k in expected.items() if not n)


def test_list_keys_meet_for_all_similar_sets():
    rng = np.random.default_rng(3)
    for _ in range(2000):
        a = rng.choice(200, rng.integers(1, 60), replace=False).astype(np.uint64)
        b = np.union1d(rng.choice(a, max(1, len(a) - rng.integers(0, 8)), replace=False), rng.choice(200, rng.integers(0, 6)).astype(np.uint64))
        common = len(np.intersect1d(a, b))
        if common / (len(a) + len(b) - common) >= 0.75 and set(a) != set(b):
            x, y = (dict(zip(*map(np.ndarray.tolist, near_duplicates.list_keys(np.sort(s), 0.75, 20)))) for s in (a, b))
            assert any(len(a) + len(b) <= min(x[key], y[key]) for key in x.keys() & y.keys()), (a, b)


def test_edited_copies_link_through_any_list(spark):
    """Copies with 0 to 8 changed words each: some link with all others, some with a few, some with none."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(150):
        words = list(base)
        for k in rng.sample(range(150), rng.randint(0 if i % 2 else 3, 8)):
            words[k] = f"new{i}-{k}"
        rows.append((i, " ".join(words[:rng.choice([150, 150, 140])])))
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(rows)
    linked = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert dict(linked.select("doc_id", "component_id").collect()) == dict(enumerate(group))


def test_main_text_keeps_the_article_and_drops_shared_stretches(spark):
    article = ("<html><head><title>t</title><style>p{}</style></head><body><nav>menu</nav><!-- x --><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
               "<script>'</p>'</script><p>One <b>two</b>\n three<br>four<p>five &lt;six&gt;<div class=\"comments\">nice</div></article><footer>f</footer>")
    menu = "<div>Home News About Us Contact Our Team Imprint And Privacy</div>"
    rows = [(1, "http://a/1", article), (2, "http://a/2", None)] + [(k, f"http://b/{k}", f"{menu}<div>own{k} words{k} of page{k}</div>") for k in range(3, 8)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[1] == "A & B\nOne two three four\nfive <six>" and got[2] == ""
    assert all(got[k] == f"own{k} words{k} of page{k}" for k in range(3, 8))


@pytest.mark.parametrize("html, text", [
    ("<article><p class='promo'>buy now<p>Real text</article>", "Real text"),
    ("<article><ul><li class='ad'>buy now<li>Real text</ul>more</article>", "Real text\nmore"),
    ("<article><div><p class='ad'>buy now</div>Real text</article>", "Real text"),
    ("<article><div class='ad'>buy<div>now</p></div><ul><li>or<li>later</ul></div>Real text</article>", "Real text"),
    ("<div class='body no-ads'><article>Real text</article></div>", "Real text"),
    ("<main><div class='layout with-sidebar'>Real text<div class='left sidebar-wide'>x</div></div></main>", "Real text"),
    ("<main>Real text<article class='comment'>nice</article><section id='comments'><article>very</article></section></main>", "Real text"),
    ("<article>Real text</article><div class='related'><article>teaser</article></div>", "Real text"),
    ("<nav><a>Home</a><article>Real text</article>", "Real text"),
    ("<article>the <a class='related'>linked words</a> here</article>", "the linked words here"),
    ("<article>Real<script>'</article>'</script> text<noscript>x</noscript></article>", "Real\ntext"),
    ("<article class='ad-free'>Real text<div class=site-footer>f</div></article>", "Real text"),
])
def test_markup_beside_the_text(html, text):
    assert main_text.blocks_of(html) == (text.split("\n"), True)


def test_shared_stretches_go_on_hosts_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(main_text, "STREAM_WORDS", 1)  # hardly two pages are compared in one task
    menu = "<div>Home News About Us Contact Our Team Imprint And Privacy</div>"
    rows = [(k, f"http://b/{k}", f"{menu}<div>own{k} words{k} of page{k}</div>") for k in range(5)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {k: f"own{k} words{k} of page{k}" for k in range(5)}


@pytest.mark.parametrize("stream_words", [1, 200_000])
def test_notices_of_a_host_go_from_its_articles(spark, monkeypatch, stream_words):
    """A notice in plain paragraphs of nearly all articles goes; what a few articles share, and copied articles, stay."""
    monkeypatch.setattr(main_text, "STREAM_WORDS", stream_words)
    notice = "<p>We would love</p><p>to send you our weekly letter with all the news</p>"
    quote = "a line that some of the articles quote as a whole"
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    page = lambda k: f"<article><p>{own(k)}</p>{f'<p>{quote}</p>' if k % 2 else ''}{notice if k else ''}</article>"
    rows = [(k, f"http://b/{k}", page(k)) for k in range(12)] + [(20 + k, f"http://c/{k}", f"<article><p>{own(99)}</p></article>") for k in range(12)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {k: own(k) + (f"\n{quote}" if k % 2 else "") for k in range(12)} | {20 + k: own(99) for k in range(12)}


def test_suffix_array_sorts_suffixes():
    tokens = np.random.default_rng(1).integers(0, 3, 200)
    assert list(main_text.suffix_array(tokens)) == sorted(range(200), key=lambda k: list(tokens[k:]))


def test_benchmark_items_are_found_in_edited_copies_only(spark, docs):
    item = " ".join(f"item{k}" for k in range(40))
    edited = item.split()
    for k in (5, 14, 23, 31):
        edited[k] = "other"
    del edited[18]
    rows = [(700, f"before it {item} after it", "en", "a", ""), (701, "Well, " + " ".join(edited).upper() + "!", "en", "a", ""), (702, " ".join(item.split()[:8]), "en", "a", "")]
    all_docs = docs.union(spark.createDataFrame(rows, DOCS))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(all_docs, benchmark).collect()}
    assert set(got) == {(700, 1), (701, 1)} and got[700, 1] == 1.0 > got[701, 1]
    assert decontamination.drop_leaking(all_docs, benchmark).count() == docs.count() + 1


def test_edited_copy_is_found_by_any_run_it_keeps(spark, docs):
    item = [f"item{k}" for k in range(40)]
    edited = ["other" if k in (5, 14, 23, 31) else x for k, x in enumerate(item) if k != 18]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    alone = docs.union(spark.createDataFrame([(701, " ".join(edited), "en", "a", "")], DOCS))
    beside_a_copy = alone.union(spark.createDataFrame([(700, " ".join(item), "en", "a", "")], DOCS))
    assert {r.doc_id: r.score for r in decontamination.find_leaks(alone, benchmark).collect()} == {701: 0.75}
    assert {r.doc_id: r.score for r in decontamination.find_leaks(beside_a_copy, benchmark).collect()} == {700: 1.0, 701: 0.75}


def test_documents_are_scanned_in_memory_for_a_part_of_them():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": ["a b c d e f " * 50_000] * 60})  # 18 million words
    bits = np.zeros(decontamination.BITMAP_BITS // 8, np.uint8)
    tracemalloc.start()
    try:
        assert sum(map(len, decontamination.possible_passages([batch], bits))) == 0
        assert tracemalloc.get_traced_memory()[1] < 400e6  # word arrays of all texts at once take 720 MB
    finally:
        tracemalloc.stop()


def test_long_passages_are_aligned_few_at_a_time():
    lengths = np.array([10] * 700 + [decontamination.CELLS // 2] * 3 + [decontamination.CELLS * 2] + [20] * 5)
    runs = list(decontamination.side_by_side(lengths))
    assert [i for r in runs for i in range(r.start, r.stop)] == list(range(len(lengths)))
    for r in runs:
        size = r.stop - r.start
        assert size == 1 or size <= decontamination.PAIRS and size * lengths[r].max() <= decontamination.CELLS


def test_licenses_are_found_whole_edited_and_repeated(spark, docs):
    texts = license_scan.standard_texts()
    mit = texts["MIT"].split()
    edited = [x for k, x in enumerate(mit) if k % 11] + ["at", "last"]
    filler = "some prose of the author " * 300
    bodies = {
        900: filler + texts["MIT"] + filler,
        901: "\n".join(f"# {line}" for line in " ".join(edited).replace("Software", "Program", 2).split(". ")),
        902: texts["ISC"] + texts["BSD-2-Clause"] + "\n" + texts["BSD-2-Clause"],
        903: "Released under the MIT License.\n" * 2 + filler + "Licensed under the Apache License, Version 2.0.",
        904: "Licensed under the Mozilla Public License, Version 2.0, or CC BY-NC 4.0.",
        905: "The license of this software lets any person use copies of it. " * 20,
        906: texts["GPL-3.0"],
        907: filler + texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General"),
    }
    rows = [(i, text, "en", "a", "") for i, text in bodies.items()]
    got = license_scan.find_licenses(docs.union(spark.createDataFrame(rows, DOCS))).collect()
    assert Counter((r.doc_id, r.license) for r in got) == Counter({
        (900, "MIT"): 1, (901, "MIT"): 1, (902, "ISC"): 1, (902, "BSD-2-Clause"): 2, (903, "MIT"): 2, (903, "Apache-2.0"): 1,
        (904, "MPL-2.0"): 1, (904, "CC-BY-NC-4.0"): 1, (906, "GPL-3.0"): 1, (907, "AGPL-3.0"): 1})
    assert [(r.score, r.first_word, r.n_words) for r in got if r.doc_id == 900] == [(1.0, 1500, len(mit))]
    assert all(0.75 <= r.score < 1 for r in got if r.doc_id == 901)


def test_recurring_lines_go_and_copies_stay_whole(spark, docs):
    own = lambda k: "\n".join(f"own{chr(97 + k)} line{chr(97 + j)} says something new{chr(97 + k)}" for j in range(6))
    rows = [(800 + k, f"Page {k} of 20 in the archive\n{own(k)}\nPosted by user {chr(97 + k) * 3} in news today", "en", "a", "") for k in range(8)]
    copies = [(850 + k, own(20), "en", "a", "") for k in range(5)]
    got = {r.doc_id: r for r in line_templates.drop_recurring(spark.createDataFrame(rows + copies, DOCS)).collect()}
    assert all(got[800 + k].text == own(k) and got[800 + k].n_dropped == 2 for k in range(8))
    assert all(got[850 + k].text == own(20) for k in range(5))
    assert line_templates.drop_recurring(docs).count() == docs.count()


def test_blanks_around_a_line_do_not_matter(spark):
    own = lambda k: " ".join(f"{x}{'abcdefghijkl'[k]}" for x in "own words of this text alone and no other".split())
    blanks = [("", ""), (" ", ""), ("", "\r"), ("\t", "\x0b"), ("\x0c ", " \t")]
    rows = [(k, f"{own(k)}\n{before}please write to us today{after}") for k, (before, after) in enumerate(blanks)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: own(k) for k in range(5)}


def test_documents_of_recurring_lines_lose_them_unless_they_are_copies(spark):
    passage = " ".join(f"shared{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    own = lambda k: " ".join(f"own{chr(97 + k)}{chr(97 + j)}" for j in range(19))
    rows = [(k, f"{passage}\n{own(k)}") for k in range(8)] + [(10 + k, f"{passage}\n{own(20)}") for k in range(2)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: own(k) for k in range(8)} | {10: rows[8][1], 11: rows[9][1]}


def test_families_with_the_same_beginning_are_told_apart(spark):
    name = lambda k: f"name{chr(97 + k)}"
    families = [f"Posted by user {name(k)} in news today" for k in range(8)] + [f"Posted by user {name(8 + k)} for sports tonight" for k in range(8)]
    one_document = "\n".join(f"Sent to all {name(k)} of our readers" for k in range(6))
    rows = [(k, line) for k, line in enumerate([*families, one_document])]
    got = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.template, r.documents) for r in got) == {("Posted by user <*> in news today", 8): 8, ("Posted by user <*> for sports tonight", 8): 8}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (source_mix.words_taken(source_mix.plan_mix(none)), quality_rules.judge(none), near_duplicates.link_documents(none),
                   decontamination.find_leaks(docs, benchmark), line_templates.drop_recurring(none)):
        assert result.count() == 0


def test_words_are_cut_at_ascii_white_space_only():
    cut = words.hash_words(pa.array([" A b\x0bc\x1cd\xa0e ", None, "", "a"]))
    assert list(np.diff(cut.starts)) == [3, 0, 0, 1] and cut.words[0] == cut.words[3]


def test_batches_are_cut_by_the_size_of_their_texts():
    texts = ["a" * 4, None, "b" * 25, "", "c" * 3, "d" * 9, "e"]
    parts = list(words.in_parts(iter([pa.RecordBatch.from_pydict({"text": texts}), pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})]), size=10))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert len(parts) > 2 and all(sum(len(t or "") for t in part.column("text").to_pylist()[:-1]) < 10 for part in parts)
