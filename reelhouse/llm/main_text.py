"""Extracts the main text of web pages.

All pages are compared with others of their host. Their words are laid end to end,
a suffix array brings equal stretches together, and long stretches that pages share
are cut out. Markup tells what may be cut. In an article, outside of menus, adverts
and the like, texts may recur for good reason: only blocks that nearly all articles
of the host hold are notices. On pages without an article, whatever several pages
share goes, and what is unique to a page stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as w
from reelhouse.session import Outputs

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
#: Elements that never hold main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "header"}
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names in class, id or role of elements beside the text, alone or as parts like in site-footer and comment-list.
BESIDE = re.compile(r"""(?:(?:site|page|main|top|bottom|left|right|global|user|reader|post|article|cookie)[-_])?
    (?:ads?|advert\w*|banner|cookies?|notice|consent|comments?|sidebar|menu|nav|navigation|promo|sponsor\w*|newsletter|subscribe|share|social|related|breadcrumbs?|footer)
    (?:[-_](?!free).*)?""", re.I | re.X)
#: Elements that end without an end tag when one of these begins.
BLOCKS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option"}}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

STREAM_WORDS = 200_000  # words of one host that are compared in one task
LONGEST_COPY = 0.75  # a page with more of its words shared is a copy, and kept
NOTICE_SHARE = 0.75  # of a host's articles that hold a notice
NOTICE_ARTICLES = 8  # different articles that a host must have to tell


def is_beside(attributes: str) -> bool:
    """Whether class, id or role names an element as something beside the text."""
    return any(BESIDE.fullmatch(name) for found in ATTRIBUTE.findall(attributes) for name in "".join(found).split())


class Skipped:
    """An element beside the text, and the elements open in it. It ends with its end tag, with that of an element
    around it, or, where HTML leaves out the end tag, with what follows it."""

    def __init__(self, name: str, named: bool):
        self.open = [name]
        self.named = named  # by its class, id or role; else by the element itself

    def ends_before(self, name: str, ends: bool, beside: bool) -> bool:
        """Whether a tag lies behind the element."""
        if ends:
            return name not in self.open and name not in ("p", "br")
        # An article in a menu or header that was never closed is the page's own; one in a named box is a teaser or a comment.
        return name in ENDED_BY.get(self.open[0], ()) and len(self.open) == 1 or name in ("article", "main") and not self.named and not beside

    def take(self, name: str, ends: bool) -> bool:
        """Pass over a tag in the element; tells whether it ends the element."""
        if ends and name in self.open:
            del self.open[len(self.open) - 1 - self.open[::-1].index(name):]
        elif not ends and name not in VOID:
            while name in ENDED_BY.get(self.open[-1], ()) and len(self.open) > 1:
                self.open.pop()
            self.open.append(name)
        return not self.open


def blocks_of(html: str) -> tuple[list[str], bool]:
    """Text blocks in page order, and whether markup settles that they are the main text.

    With an article or main element, its blocks; else all blocks that aren't beside the text.
    Inline elements are part of the text around them, whatever their class.
    """
    inside: list[str] = []
    outside: list[str] = []
    held: list[str] = []
    depth = at = 0
    settled = False
    skipped: Skipped | None = None

    def close() -> None:
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                (inside if depth else outside).append(text)
            held.clear()

    while found := TAG.search(html, at):
        if not skipped and found.start() > at:
            held.append(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, ends = found[2].lower(), bool(found[1])
        if name in RAW and not ends:
            close()
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in INLINE or name in RAW:
            continue
        beside = not ends and name not in ("main", "body", "html") and is_beside(found[3])
        if skipped:
            if not skipped.ends_before(name, ends, beside):
                if skipped.take(name, ends):
                    skipped = None
                continue
            skipped = None
        if name == "br":
            held.append(" ")
            continue
        close()
        if ends:
            depth = max(0, depth - (name in ("article", "main")))
        elif name not in VOID and (beside or name in ASIDE and not (name == "header" and depth)):
            skipped = Skipped(name, beside)
        elif name in ("article", "main"):
            depth, settled = depth + 1, True
    if not skipped:
        held.append(html[at:])
        close()
    return (inside, True) if settled else (outside, False)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length that is compared."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    size, step = len(tokens), 1
    while True:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, size), np.int64)])[:size]
        both = rank * (size + 1) + after
        order = np.argsort(both, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(both[order]) != 0)])
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1 or step >= size:
            return order
        step *= 2


def shared_starts(tokens: np.ndarray, pages: np.ndarray, shortest: int, holders: int = 2) -> np.ndarray:
    """Starts of all stretches of ``shortest`` tokens that at least ``holders`` pages hold. Stretches never cross pages."""
    if len(tokens) < 2:
        return np.empty(0, np.int64)
    order = suffix_array(tokens)
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    for k in range(shortest):  # neighbours that agree on their first words
        inside = (a + k < len(tokens)) & (b + k < len(tokens))
        x, y = np.minimum(a + k, len(tokens) - 1), np.minimum(b + k, len(tokens) - 1)
        same &= inside & (tokens[x] == tokens[y]) & (pages[x] == pages[a]) & (pages[y] == pages[b])
    run = np.concatenate([[0], np.cumsum(~same)])  # suffixes with equal beginnings
    starts = order[pd.Series(pages[order]).groupby(run).transform("nunique").to_numpy() >= holders]
    starts = starts[starts + shortest <= len(tokens)]
    return starts[pages[starts] == pages[starts + shortest - 1]]


def shared_words(tokens: np.ndarray, pages: np.ndarray, shortest: int) -> np.ndarray:
    """Which tokens lie in a stretch of at least ``shortest`` that another page holds too."""
    covered = np.zeros(len(tokens) + 1, np.int64)
    starts = shared_starts(tokens, pages, shortest)
    np.add.at(covered, starts, 1)
    np.add.at(covered, np.minimum(starts + shortest, len(tokens)), -1)
    return np.cumsum(covered)[:-1] > 0


def _runs(blocks: list[str], shortest: int) -> np.ndarray:
    """Hash of every run of ``shortest`` words of a page."""
    return w.n_grams(pd.util.hash_array(np.array(" ".join(blocks).split(" "), object)), shortest)


def _shared_runs(pages: DataFrame, shortest: int, out: Outputs) -> DataFrame:
    """``row``, and ``runs``: those of its runs of words that another page of its host holds too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, row, blocks in zip(*(batch.column(c).to_pylist() for c in ("host", "row", "blocks"))):
                runs = np.unique(_runs(blocks, shortest)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([host] * len(runs), pa.string()), pa.array(np.full(len(runs), row)), pa.array(runs)], ["host", "row", "run"])

    runs = out.write("runs", pages.select("host", "row", "blocks").mapInArrow(cut, "host string, row bigint, run bigint"))
    several = runs.groupBy("host", "run").agg(F.count("*").alias("pages")).where("pages > 1").select("host", "run")
    return out.write("shared-runs", runs.join(several, ["host", "run"]).groupBy("row").agg(F.collect_list("run").alias("runs")))


def _without_shared(streams: pd.DataFrame, shortest: int) -> pd.DataFrame:
    """Blocks of one host's pages without the stretches that pages share."""
    words = [[b.split(" ") for b in blocks] for blocks in streams["blocks"]]
    flat = [x for page in words for block in page for x in block]
    pages = np.repeat(np.arange(len(words)), [sum(map(len, page)) for page in words])
    shared = shared_words(pd.factorize(np.array(flat, object))[0], pages, shortest)
    for start, blocks, runs in zip(np.searchsorted(pages, np.arange(len(words))), streams["blocks"], streams["runs"]):
        if runs is not None:
            found = start + np.flatnonzero(np.isin(_runs(blocks, shortest).view(np.int64), runs))
            shared[(found[:, None] + np.arange(shortest)).ravel()] = True
    copies = np.bincount(pages, shared, len(words)) > LONGEST_COPY * np.maximum(1, np.bincount(pages, minlength=len(words)))
    texts, at = [], 0
    for k, page in enumerate(words):
        left = []
        for block in page:
            keep = [x for x, gone in zip(block, shared[at:at + len(block)]) if copies[k] or not gone]
            at += len(block)
            left += [" ".join(keep)] if keep else []
        texts.append("\n".join(left))
    return pd.DataFrame({"row": streams["row"], "cleaned": texts})


def _articles(pages: DataFrame) -> DataFrame:
    """``host``, ``words`` (32-bit hashes, end to end) and ``article`` (a hash of all of them) of every page with an article.

    Copies that are read together come once, so that a much copied article is no burden to one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.in_parts(batches):
            found = [blocks_of(html or "") for html in batch.column("text").to_pylist()]
            words = w.hash_words(pa.array([" ".join(blocks) if settled else "" for blocks, settled in found], pa.string()))
            hashes = (words.of(k).astype(np.uint32).tobytes() for k in range(len(words)))
            distinct = [(host, x) for host, x in dict.fromkeys(zip(batch.column("host").to_pylist(), hashes)) if x]
            yield pa.RecordBatch.from_arrays([pa.array([host for host, _ in distinct], pa.string()), pa.array([x for _, x in distinct], pa.binary())], ["host", "words"])

    words = pages.select("host", F.col("html").alias("text")).mapInArrow(cut, "host string, words binary")
    return words.withColumn("article", F.xxhash64("words"))


def _frequent_runs(articles: pd.DataFrame, shortest: int) -> pd.DataFrame:
    """Number of different articles in one stream of a host, and the runs of words that nearly all of them hold."""
    words = [np.frombuffer(x, np.uint32) for x in articles.drop_duplicates("article")["words"]]
    runs = np.empty(0, np.int64)
    if len(words) >= NOTICE_ARTICLES or articles["streams"].iloc[0] > 1:
        tokens = np.concatenate(words)
        starts = shared_starts(tokens, np.repeat(np.arange(len(words)), [len(x) for x in words]), shortest, ceil(NOTICE_SHARE * len(words)))
        runs = np.unique(w.n_grams(tokens, shortest)[starts]).view(np.int64)
    return pd.DataFrame({"host": articles["host"].iloc[:1], "articles": len(words), "runs": [runs]})


def _notices(pages: DataFrame, shortest: int, out: Outputs) -> DataFrame:
    """``host``, and ``notices``: the runs of words that at least ``NOTICE_SHARE`` of its different articles hold.

    A run that frequent on a host is so in one of its streams at least. The few that streams find are then counted over the whole host.
    """
    hosts = pages.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / (8 * STREAM_WORDS)).alias("streams")).where("streams > 1")
    dealt = _articles(pages).join(out.write("large-hosts", hosts), "host", "left").withColumn("streams", F.coalesce("streams", F.lit(1)))
    found = dealt.select("host", "streams", F.pmod("article", "streams").alias("stream"), "article", "words").groupBy("host", "stream").applyInPandas(lambda x: _frequent_runs(x, shortest), "host string, articles bigint, runs array<bigint>")
    found = out.write("frequent", found).groupBy("host").agg(F.sum("articles").alias("articles"), F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
    found = out.write("candidates", found.where((F.col("articles") >= NOTICE_ARTICLES) & (F.size("runs") > 0)))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, article, words, runs in zip(*(batch.column(c) for c in ("host", "article", "words", "runs"))):
                own = np.intersect1d(w.n_grams(np.frombuffer(words.as_py(), np.uint32), shortest).view(np.int64), runs.values.to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array([host.as_py()] * len(own), pa.string()), pa.array(np.full(len(own), article.as_py())), pa.array(own)], ["host", "article", "run"])

    holders = _articles(pages.join(found, "host", "left_semi")).join(found, "host").select("host", "article", "words", "runs").mapInArrow(held, "host string, article bigint, run bigint")
    counted = holders.distinct().groupBy("host", "run").agg(F.count("*").alias("holders")).join(found.select("host", "articles"), "host")
    return out.write("notices", counted.where(F.col("holders") >= NOTICE_SHARE * F.col("articles")).groupBy("host").agg(F.collect_list("run").alias("notices")))


def _without_notices(blocks: list[str], notices: np.ndarray, shortest: int) -> list[str]:
    """An article's blocks but for those that lie in notices as a whole."""
    words = w.hash_words(pa.array([" ".join(blocks)])).words.astype(np.uint32)
    found = np.flatnonzero(np.isin(w.n_grams(words, shortest).view(np.int64), notices))
    own = np.ones(len(words), bool)
    own[(found[:, None] + np.arange(shortest)).ravel()] = False
    if not len(found) or 1 - own.mean() > LONGEST_COPY:
        return blocks
    starts = np.cumsum([0] + [block.count(" ") + 1 for block in blocks[:-1]])
    return [block for block, n in zip(blocks, np.add.reduceat(own.astype(np.int64), starts)) if n]


def extract(pages: DataFrame, shortest: int = 8) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    White space in a block is one space; blocks are joined by line breaks. Null and
    empty pages give an empty text; repeated rows a row each. shortest: words that a
    stretch must have to count as shared between pages of a host.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(html or "") for html in batch.column("html").to_pylist()]
            for k in np.flatnonzero(batch.column("notices").is_valid().to_numpy(zero_copy_only=False)):
                blocks, settled = found[k]
                if settled and blocks:
                    found[k] = _without_notices(blocks, batch.column("notices")[int(k)].values.to_numpy(), shortest), True
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([s for _, s in found])], ["page_id", "url", "blocks", "settled"])

    out = Outputs(pages.sparkSession, "main-text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1))
    placed = pages.select("page_id", "url", "html", host.alias("host"))
    noticed = placed.join(_notices(placed, shortest, out), "host", "left")
    parsed = noticed.select("page_id", "url", "html", "notices").mapInArrow(parse, "page_id bigint, url string, blocks array<string>, settled boolean")
    parsed = out.write("parsed", parsed.withColumn("row", F.monotonically_increasing_id()))
    unsure = parsed.where("not settled and size(blocks) > 0").select("row", host.alias("host"), "blocks")
    size = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, b: n + F.length(b))
    hosts = unsure.groupBy("host").agg(F.ceil(F.sum(size) / (6 * STREAM_WORDS)).alias("streams"))
    dealt = unsure.join(hosts, "host").withColumn("stream", F.pmod(F.xxhash64("row"), "streams"))
    dealt = dealt.join(_shared_runs(dealt.where("streams > 1"), shortest, out), "row", "left")  # what pages share across streams
    cleaned = out.write("cleaned", dealt.select("host", "stream", "row", "blocks", "runs").groupBy("host", "stream").applyInPandas(lambda x: _without_shared(x, shortest), "row bigint, cleaned string"))
    text = F.coalesce("cleaned", F.array_join("blocks", "\n"))
    return parsed.join(cleaned, "row", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
