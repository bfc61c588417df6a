"""Link tables (``code<TAB>url`` lines): hosts, host counts, must-have gaps,
file validation and small-memory estimates."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.functions import hosts as H
from skulens.operators.common import bounded_broadcast, with_global_position


def two_part(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("parts") == 2)


def link_hosts(parsed: DataFrame) -> DataFrame:
    """Each two-part link with its host under every host rule."""
    url = F.col("url")
    net = F.when(F.col("status").isin("NOT_FOUND", "ERROR"), F.lit("")).otherwise(H.netloc(url))
    return two_part(parsed).select(
        "line_id",
        net.alias("netloc"),
        H.strip_www(net).alias("strip_www"),
        H.count_host(url, net).alias("count_host"),
        H.cover_host(net).alias("cover_host"),
        H.gap_host(net).alias("gap_host"),
    )


def http_links(parsed: DataFrame) -> DataFrame:
    """Two-part links with an http(s) URL, with ``net`` (the netloc)."""
    return two_part(parsed).filter(H.is_http(F.col("url"))).withColumn("net", H.netloc(F.col("url")))


def count_sites(parsed: DataFrame) -> DataFrame:
    """Hits per host (count rule), most first, ties to the host seen first.

    A partial/final hash aggregate, then a distributed position (no
    single-partition window).
    """
    hosts = http_links(parsed).select("line_id", H.count_host(F.col("url"), F.col("net")).alias("host"))
    counts = hosts.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"), F.min("line_id").alias("first_line_id")
    )
    return position_hosts(counts)


def position_hosts(counts: DataFrame) -> DataFrame:
    """Adds ``position``: by hits descending, then first_line_id."""
    ranked = with_global_position(counts, [F.col("hits").desc(), F.col("first_line_id").asc()])
    return ranked.select("host", F.col("hits").cast("bigint"), F.col("first_line_id").cast("bigint"), F.col("position").cast("int"))


def _gap_edges(parsed: DataFrame, must_have: DataFrame) -> DataFrame:
    """(code, host, first line, on a must-have host) per distinct code and gap host."""
    links = http_links(parsed).select("code", "line_id", H.gap_host(F.col("net")).alias("host"))
    per_host = links.groupBy("code", "host").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("hits")
    )
    musts = bounded_broadcast(must_have.select(F.col("domain").alias("host")).distinct().withColumn("must", F.lit(True)))
    return per_host.join(musts, "host", "left").withColumn("must", F.coalesce("must", F.lit(False)))


def missing_sites(parsed: DataFrame, must_have: DataFrame) -> DataFrame:
    """Codes with an http(s) link but none on a must-have host.

    Two aggregates (by code and host, then by code) so a hot code is reduced
    map-side at both steps.  Must-have hosts compare exactly.
    """
    edges = _gap_edges(parsed, must_have)
    per_code = edges.groupBy("code").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("hosts"),
        F.max("must").alias("any_must"),
    )
    return per_code.filter(~F.col("any_must")).select(
        "code", F.col("first_line_id").cast("bigint"), F.col("hosts").cast("bigint")
    )


def codes_per_must_have_host(parsed: DataFrame, must_have: DataFrame) -> DataFrame:
    """Distinct codes and hits per must-have host, zero for hosts never seen."""
    edges = _gap_edges(parsed, must_have).filter("must")
    per_host = edges.groupBy("host").agg(F.count(F.lit(1)).alias("codes"), F.sum("hits").alias("hits"))
    listed = must_have.select(F.col("domain").alias("host")).distinct()
    return listed.join(per_host, "host", "left").select(
        "host",
        F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def validate_link_files(parsed: DataFrame) -> DataFrame:
    """Per source file: line kinds, and distinct codes among two-part lines.

    Law: lines = blank + no_tab + not_found + error + http + other.
    """
    two = F.col("parts") == 2
    st = F.col("status")
    per_code = parsed.groupBy("src_file", F.when(two, F.col("code")).alias("_code")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if((F.col("parts") == 1) & ~F.col("blank")).alias("no_tab"),
        F.count_if(two & F.col("url").contains("\t")).alias("extra_tab"),
        F.count_if(two & (st == "NOT_FOUND")).alias("not_found"),
        F.count_if(two & (st == "ERROR")).alias("error"),
        F.count_if(two & (st == "HTTP")).alias("http"),
        F.count_if(two & (st == "OTHER")).alias("other"),
    )
    cols = ["lines", "blank", "no_tab", "extra_tab", "not_found", "error", "http", "other"]
    return per_code.groupBy("src_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
        F.count("_code").cast("bigint").alias("distinct_codes"),
    )


def malformed_link_lines(parsed: DataFrame) -> DataFrame:
    """Lines without exactly two parts, for quarantine."""
    return parsed.filter(F.col("parts") != 2).select("line_id", "src_file", "line_no", "line")


def _misra_gries(counters: int):
    """Per-partition frequent-items summary of the ``host`` column.

    Each Arrow batch is counted exactly, merged into at most ``counters``
    counters with the Misra-Gries rule (subtract the (k+1)-th largest count),
    so every kept counter under-counts by at most n/(k+1) of the partition's n.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for b in batches:
            summary = summary.add(b["host"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"host": summary.index.astype(str), "n": summary.values.astype("int64")})

    return run


def approx_host_counts(parsed: DataFrame, share: float = 0.01, counters: int = 400) -> DataFrame:
    """Hosts holding at least ``share`` of all counted lines, with estimates.

    Each task keeps a Misra-Gries summary of ``counters`` hosts; summaries are
    added by host (a sum of under-estimates, off by at most N/(counters+1) in
    total).  A host is reported when its estimate reaches half of ``share``,
    which keeps every host at or above ``share`` and drops every host below
    half of it, as long as ``counters + 1 > 2 / share``.
    """
    hosts = http_links(parsed).select(H.count_host(F.col("url"), F.col("net")).alias("host")).filter(
        F.col("host").isNotNull()
    )
    summaries = hosts.mapInPandas(_misra_gries(counters), "host string, n long")
    est = summaries.groupBy("host").agg(F.sum("n").alias("est_hits"))
    total = hosts.count()
    return est.filter(F.col("est_hits") >= F.lit(total * (share / 2))).select("host", F.col("est_hits").cast("bigint"))


def approx_codes_per_host(parsed: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct codes per cover host, and exact hits.

    Per-host HLL sketches (``hll_sketch_agg``): they stay exact while small
    (list and set modes) and reach about 1.6 % relative error at ``lg_k=12``.
    """
    edges = http_links(parsed).select("code", H.cover_host(F.col("net")).alias("host"))
    return edges.groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_k)).cast("bigint").alias("est_codes"),
        F.count(F.lit(1)).cast("bigint").alias("hits"),
    )
