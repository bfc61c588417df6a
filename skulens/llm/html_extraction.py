"""The main text of web pages: the article where the markup names one, else what
a page doesn't share with other pages of its host.

Runs of words that several distinct texts of a host hold are its menus and
notices.  A suffix array finds them: all places of a host's texts outside articles,
sorted by the words that follow, so that equal runs are neighbours.  Spark sorts it
in ranges, which may cut a host, a run, or both.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators.common import materialize
from skulens.sources.tables import table_path

# Runs of this many words in at least this many distinct texts of a host are
# boilerplate, however many pages the host has.
RUN_WORDS = 8
RUN_PAGES = 3

ARTICLE_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
DROPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head header iframe input label map menu nav noscript object "
    "option select svg template textarea video".split()
)
RAW_TAGS = frozenset(("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Class names, ids and roles that mark what is not the article.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promoted "
    "promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that a class name or id may join to a dropped name, as in "ad-box".  With
# any other word it names a subject, as in "related-work".
JOINED_WORDS = frozenset(
    "area article articles bar block blocks body bottom box button buttons center col column container count desktop entry form global google "
    "group icon icons image inner item items label left link links list main message mobile outer overlay page panel post posts primary right "
    "row secondary section signup site slot stories text thread title toggle top unit user wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())

# What a start tag ends when end tags are left out: the nearest open element of
# the first set, unless one of the second lies between.
_SCOPE = frozenset("applet caption marquee object table td template th".split())
_TABLE = frozenset(("table", "template"))
_P = (frozenset(("p",)), _SCOPE | {"button"})
_CELL, _ROW = (frozenset(("td", "th", "caption")), _TABLE), (frozenset(("tr",)), _TABLE)
_ROWS = (frozenset(("tbody", "thead", "tfoot")), _TABLE)
_ITEM = BLOCK_TAGS - {"address", "div", "p"}
_CHOICE = frozenset(("select", "datalist"))
ENDED_BY_START = {
    tag: (_P,)
    for tag in "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre section summary table ul".split()
} | {
    "li": ((frozenset(("li",)), _ITEM), _P), "dt": ((frozenset(("dt", "dd")), _ITEM), _P), "dd": ((frozenset(("dt", "dd")), _ITEM), _P),
    "td": (_CELL,), "th": (_CELL,), "tr": (_CELL, _ROW), "tbody": (_CELL, _ROW, _ROWS), "thead": (_CELL, _ROW, _ROWS), "tfoot": (_CELL, _ROW, _ROWS),
    "option": ((frozenset(("option",)), _CHOICE),), "optgroup": ((frozenset(("option",)), _CHOICE), (frozenset(("optgroup",)), _CHOICE)),
}
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_PARTS = re.compile(r"[\s_-]+")


def _names_dropped(name: str) -> bool:
    parts = [p for p in _PARTS.split(name) if p and not p.isdigit()]
    return not DROPPED_NAMES.isdisjoint(parts) and all(p in DROPPED_NAMES or p in JOINED_WORDS for p in parts)


def _unwanted(tag: str, rest: str, around: Counter[str]) -> bool:
    """Whether an element is none of the article's, by its tag or names.  Headings
    stay, also in the header of an article, and so does all that stands in code,
    where class names colour the text."""
    if tag == "header" and around["article"] > 0:
        return False
    if tag in DROPPED_TAGS:
        return True
    if tag in ARTICLE_TAGS or tag in HEADINGS or tag in ("body", "html") or len(rest) < 5 or around["pre"] + around["code"] > 0:
        return False
    for m in _ATTRIBUTE.finditer(rest):
        kind = m[1].lower()
        if kind not in ("class", "id", "role"):
            continue
        value = (m[2] or m[3] or m[4] or "").lower()
        if kind == "role":
            found = not DROPPED_ROLES.isdisjoint(value.split())
        elif kind == "id" and tag == "section":  # often made from its title
            found = value in DROPPED_NAMES
        else:
            found = any(map(_names_dropped, value.split()))
        if found:
            return True
    return False


def _end_scope(tag: str) -> frozenset[str]:
    """Elements that an end tag doesn't reach through."""
    if tag in ("caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"):
        return _TABLE
    if tag == "li":
        return _SCOPE | {"ol", "ul"}
    return _SCOPE if tag in BLOCK_TAGS or tag in DROPPED_TAGS else BLOCK_TAGS


class _Open:
    """The elements that are open at a place of a page, outermost first."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.counts: Counter[str] = Counter()

    def push(self, tag: str) -> None:
        self.tags.append(tag)
        self.counts[tag] += 1

    def _end(self, ended: frozenset[str], barrier: frozenset[str]) -> None:
        if not any(self.counts[t] for t in ended):
            return
        for k in range(len(self.tags) - 1, -1, -1):
            if self.tags[k] in ended:
                self.counts.subtract(self.tags[k:])
                del self.tags[k:]
                return
            if self.tags[k] in barrier:
                return

    def end(self, tag: str) -> None:
        self._end(frozenset((tag,)), _end_scope(tag))

    def end_before(self, tag: str) -> None:
        """End what the start of ``tag`` ends."""
        if self.tags and self.tags[-1] == "head" and tag not in HEAD_TAGS:
            self.end("head")
        for rule in ENDED_BY_START.get(tag, ()):
            self._end(*rule)


def marked_blocks(page: str | None) -> list[tuple[str, bool]]:
    """The page's blocks of text in order, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments; with each, whether
    it lies in an article that the markup names.
    Elements without an end tag end where HTML ends them."""
    blocks: list[tuple[str, bool]] = []
    block: list[str] = []
    opened = _Open()
    dropped: int | None = None  # place of the outermost dropped element among the open ones
    at = 0
    page = page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            blocks.append((text, opened.counts["article"] + opened.counts["main"] > 0))
        block.clear()

    while found := _MARKUP.search(page, at):
        if dropped is not None and opened.tags[-1] == "head" and page[at : found.start()].strip():
            opened.end("head")  # text ends a head
            dropped = None
        if dropped is None:
            block.append(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag, ends = found["tag"].lower(), bool(found["end"])
        if tag in RAW_TAGS and not ends:
            end = re.compile(f"</{tag}\\b[^>]*(?:>|\\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if dropped is None:
            if tag in BLOCK_TAGS:
                close()
            elif tag == "br":
                block.append(" ")
        if ends:
            opened.end(tag)
        else:
            opened.end_before(tag)
        if dropped is not None and len(opened.tags) <= dropped:
            dropped = None
        if ends or tag in VOID_TAGS or tag in ("html", "body"):
            continue
        if dropped is None and _unwanted(tag, found["rest"], opened.counts):
            close()
            dropped = len(opened.tags)
        opened.push(tag)
    if dropped is None or (opened.tags[-1] == "head" and page[at:].strip()):
        block.append(page[at:])
    close()
    return blocks


def _chosen(blocks: list[tuple[str, bool]]) -> tuple[list[str], bool]:
    """The blocks of the articles, or else all, as where the articles hold less
    text than the rest; whether they are the articles'."""
    balance = sum(len(text) if inside else -len(text) for text, inside in blocks)
    named = balance >= 0 and bool(blocks)
    return [text for text, inside in blocks if inside or not named], named


def text_blocks(page: str | None) -> tuple[list[str], bool]:
    """The page's main blocks as far as the page alone tells them; whether they are
    those of its articles."""
    return _chosen(marked_blocks(page))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks joined by line ends, whether each lies in an article, and the text
    of those that don't."""
    for batch in batches:
        pages = [marked_blocks(p) for p in batch.column("html").to_pylist()]
        columns = [
            batch.column("id"), batch.column("url"),
            pa.array(["\n".join(text for text, _ in p) for p in pages], pa.string()),
            pa.array([[inside for _, inside in p] for p in pages], pa.list_(pa.bool_())),
            pa.array([" ".join(text for text, inside in p if not inside) for p in pages], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "text", "inside", "around"])


def _list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of a text with the RUN_WORDS words from there; more words
    decide nothing."""
    for batch in batches:
        for host, digest, text in zip(*(batch.column(c).to_pylist() for c in ("host", "digest", "around")), strict=True):
            words = text.split(" ")
            runs = [" ".join(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(runs), pa.string()) for x in (host, digest)] + [pa.array(range(len(runs)), pa.int32()), pa.array(runs, pa.string())],
                names=["host", "digest", "place", "run"],
            )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that RUN_PAGES texts of a range of the suffix array hold, and those at
    its ends, which may go on in the next range."""

    def counted(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(("host", "run", "texts"), x, strict=True)) for x in found],
            pa.schema([("host", pa.string()), ("run", pa.string()), ("texts", pa.int64())]),
        )

    host = run = digest = None
    texts, first = 0, True
    for batch in batches:
        found = []
        for h, r, d in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if r != run or h != host:
                if texts >= RUN_PAGES or (first and texts):
                    found.append((host, run, texts))
                first = first and not texts
                host, run, digest, texts = h, r, None, 0
            if d != digest:
                digest, texts = d, texts + 1
        yield counted(found)
    if texts:
        yield counted([(host, run, texts)])


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of pages whose blocks outside articles lose the runs that
    begin at the row's places."""
    for batch in batches:
        texts = []
        for text, inside, places in zip(*(batch.column(c).to_pylist() for c in ("text", "inside", "places")), strict=True):
            blocks = list(zip(text.split("\n"), inside, strict=True))
            if places:
                shared = {at + k for at in places for k in range(RUN_WORDS)}
                at = count()
                blocks = [(b if i else " ".join([w for w in b.split(" ") if next(at) not in shared]), i) for b, i in blocks]
            texts.append("\n".join(_chosen([x for x in blocks if x[0]])[0]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``(id, url, text)`` for every row: blocks of text joined by line ends,
    with character references decoded and single blanks inside a block.

    Where the markup names an article, all its blocks are kept, however often
    they occur elsewhere.  Text outside articles loses the runs of RUN_WORDS words
    that RUN_PAGES pages of the host with distinct texts hold there; copies count
    once.  What is left of it counts where a page has no article, or more text beside its
    articles than in them, as beside a teaser: such a page keeps all blocks.
    A null or empty page has an empty text.  Rows without a URL are compared with
    each other; repeated rows stay; other columns are left out.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html")
    )
    blocks = rows.mapInArrow(_extract, f"id {kind}, url string, text string, inside array<boolean>, around string")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    page, order = ["host", "digest"], ["host", "run", "digest"]
    open_, _ = materialize(blocks.filter("around <> ''").withColumns({"host": host, "digest": F.sha2(F.concat("text", F.lit("\n\n"), "around"), 256)}), "open-pages")
    suffixes = (
        open_.groupBy(*page).agg(F.min("around").alias("around"))
        .mapInArrow(_list_suffixes, "host string, digest string, place int, run string")
    )
    suffix_array = suffixes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    common = (
        suffix_array.mapInArrow(_compare_neighbours, "host string, run string, texts long")
        .groupBy("host", "run").agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= RUN_PAGES).select("host", "run")
    )
    places = suffixes.join(common, ["host", "run"]).groupBy(*page).agg(F.collect_list("place").alias("places"))
    compared = open_.join(places, page, "left").select("id", "url", "text", "inside", "places")
    compared = compared.mapInArrow(_without_runs, f"id {kind}, url string, text string")
    return blocks.filter("around = ''").select("id", "url", "text").union(compared).toDF(id_column, "url", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, with its length."""
    texts = extract_main_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
