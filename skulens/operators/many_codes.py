"""Pages that mention a code, for catalogues of any size.

All codes of a range stand in one Aho-Corasick automaton, which reads a page once
and reports every code at every place, however many there are.  A catalogue that
fits one automaton travels to the tasks, and pages stay where they are.  Of a larger
one, an automaton of the codes' heads, their first characters, travels instead.  It
finds the places of a page where codes may begin, and only the short stretches from
there are sent on, each to the range of codes with its head.  The task of a range
builds the automaton from the range's rows and then streams the stretches through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.functions.text import clean
from skulens.operators.common import materialize

# An automaton takes about 40 bytes for each character of its codes.
CODES_PER_AUTOMATON = 200_000
# Longest head of a code.
HEAD = 8
# Longest stretch of a page that is sent to a range.  Longer codes are looked for in
# the whole page once their first characters are found.
STRETCH = 32
FOUND = "k string, page_id long, in_url boolean"


def _automaton(codes: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for code in codes:
        automaton.add_word(code, code)
    automaton.make_automaton()
    return automaton


def _found(rows: list[tuple[str, int, bool]]) -> pa.RecordBatch:
    k, page, in_url = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(k, pa.string()), pa.array(page, pa.int64()), pa.array(in_url, pa.bool_())], names=["k", "page_id", "in_url"]
    )


def _search(automaton: ahocorasick.Automaton, pages: pa.RecordBatch) -> pa.RecordBatch:
    """``(k, page_id, in_url)`` for the codes of each page, each once."""
    rows: list[tuple[str, int, bool]] = []
    for page, url, html in zip(*(pages.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
        in_url = {code for _, code in automaton.iter(url)}
        rows += [(code, page, code in in_url) for code in in_url | {code for _, code in automaton.iter(html)}]
    return _found(rows)


def _search_all(codes: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not codes:
            return
        automaton = _automaton(codes)
        for batch in batches:
            yield _search(automaton, batch)

    return run


def _cut(heads: list[str]):
    """Each page's distinct stretches that begin with one of the ``heads``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(heads)
        for batch in batches:
            rows: list[tuple[int, bool, str, str]] = []
            for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                for text, in_url in ((url, True), (html, False)):
                    begun = ((head, end + 1 - len(head)) for end, head in automaton.iter(text))
                    rows += [(page, in_url, *x) for x in {(head, text[at : at + STRETCH]) for head, at in begun}]
            page, in_url, head, stretch = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(page, pa.int64()), pa.array(in_url, pa.bool_()), pa.array(head, pa.string()), pa.array(stretch, pa.string())],
                names=["page_id", "in_url", "head", "stretch"],
            )

    return run


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come cell by cell, the codes of a cell before its stretches."""
    cell, codes, automaton = None, [], None
    for batch in batches:
        rows: set[tuple[str, int, bool]] = set()
        for at, k, page, in_url, stretch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != cell:
                cell, codes, automaton = at, [], None
            if k is not None:
                codes.append(k)
            elif codes:
                automaton = automaton or _automaton(codes)
                rows.update((code, page, in_url) for end, code in automaton.iter(stretch) if end + 1 == len(code))
        yield _found(list(rows))


def _heads(stems: DataFrame, most: int) -> tuple[int, list[str]]:
    """The greatest length at which the codes have at most about ``most`` heads, and these."""
    counts = stems.agg(*[F.approx_count_distinct(F.substring("k", 1, n)) for n in range(1, HEAD + 1)]).first()
    length = max([1, *(n for n, count in enumerate(counts, 1) if count <= most)])
    return length, [r["head"] for r in stems.select(F.substring("k", 1, length).alias("head")).distinct().collect()]


def _search_dealt(needles: DataFrame, texts: DataFrame, ranges: int, codes_per_automaton: int) -> DataFrame:
    """``(k, page_id, in_url)`` for the codes of each page, and for the first
    STRETCH characters of longer codes, which need not be codes."""
    groups = max(1, int(needles.sparkSession.conf.get("spark.sql.shuffle.partitions")) // ranges)
    stems = needles.select(F.substring("k", 1, STRETCH).alias("k")).distinct()
    length, heads = _heads(stems, codes_per_automaton)
    in_range = F.pmod(F.xxhash64("head"), F.lit(ranges)).alias("range")
    codes = stems.withColumn("head", F.substring("k", 1, length)).select(
        "k", in_range, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    )
    stretches = texts.mapInArrow(_cut(heads), "page_id long, in_url boolean, head string, stretch string").select(
        "page_id", "in_url", "stretch", in_range, F.pmod(F.xxhash64("page_id"), F.lit(groups)).alias("group")
    )
    found = (
        codes.unionByName(stretches, allowMissingColumns=True)
        .withColumn("cell", F.col("range") * groups + F.col("group"))
        .repartition(ranges * groups, "cell").sortWithinPartitions("cell", F.col("k").isNull())
        .select("cell", "k", "page_id", "in_url", "stretch")
        .mapInArrow(_search_cells, FOUND)
    )
    long = needles.filter(F.length("k") > STRETCH).withColumnRenamed("k", "whole")
    if long.isEmpty():
        return found
    begun = found.join(long, F.col("k") == F.substring("whole", 1, STRETCH)).select("whole", "page_id", "in_url").distinct()
    text = F.when(F.col("in_url"), F.col("url")).otherwise(F.col("html"))
    whole = begun.join(texts, "page_id").filter(F.contains(text, F.col("whole"))).select("whole", "page_id", "in_url")
    return found.union(whole)


def containment_search(codes: DataFrame, pages: DataFrame, codes_per_automaton: int = CODES_PER_AUTOMATON) -> DataFrame:
    """``(code, page_id, in_url)``: every page with html whose url or html holds a
    code, case and punctuation ignored.  Nothing is approximate.

    Codes that overlap or lie inside others are all found, codes that are equal
    without punctuation each get their rows, and a code without a letter or digit
    is held by every page.  Pages are told apart by ``page_id``.
    """
    keyed = codes.select("code", clean(F.col("code")).alias("k")).distinct()
    needles = keyed.filter("k <> ''").select("k").distinct()
    texts = pages.filter("html is not null").select("page_id", clean(F.col("url")).alias("url"), clean(F.col("html")).alias("html"))
    few = [r["k"] for r in needles.limit(codes_per_automaton + 1).collect()]
    if len(few) <= codes_per_automaton:
        found = texts.mapInArrow(_search_all(few), FOUND)
    else:
        found = _search_dealt(needles, texts, -(-needles.count() // codes_per_automaton), codes_per_automaton)
    everywhere = keyed.filter("k = ''").select("code").crossJoin(texts.select("page_id")).select("code", "page_id", F.lit(True).alias("in_url"))
    pairs = found.join(keyed, "k").select("code", "page_id", "in_url").union(everywhere)
    return pairs.groupBy("code", "page_id").agg(F.max("in_url").alias("in_url"))


def checked_pairs(found: DataFrame, other: DataFrame) -> DataFrame:
    """``found``, stored, once it holds the same rows as ``other``; otherwise an
    error that says how many rows differ and names some."""
    found, _ = materialize(found, "code-pages")
    sides = found.withColumn("side", F.lit(1)).union(other.select(*found.columns, F.lit(-1)))
    differ = sides.groupBy(*found.columns).agg(F.sum("side").alias("more")).filter("more <> 0")
    if some := differ.limit(5).collect():
        raise ValueError(f"{differ.count()} code and page pairs differ between two searches, such as {some}")
    return found
