"""Stored search results: matching, link choice per code and domain,
placeholder rows, de-duplication and per-code status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skulens.functions import hosts as H
from skulens.functions.text import clean, contains_word
from skulens.operators.common import bounded_broadcast

HIT_COLUMNS = ["code", "rank", "href", "title", "snippet", "error", "site", "fetched_at"]
MAX_LINKS = 3


def broad_match(code, href, title, snippet):
    """clean(code) occurs in clean(href), clean(title) or clean(snippet)."""
    ck = clean(code)
    return clean(href).contains(ck) | clean(title).contains(ck) | clean(snippet).contains(ck)


def match_results(hits: DataFrame) -> DataFrame:
    """Results (no error) whose link, title or snippet holds their own code,
    case and punctuation ignored.  A row filter: no shuffle, no de-duplication."""
    ok = hits.filter(F.col("error").isNull())
    return ok.filter(broad_match(F.col("code"), F.col("href"), F.col("title"), F.col("snippet"))).select(
        "code", "rank", "href", "title", "snippet", "site", "fetched_at"
    )


def select_links(
    codes: DataFrame, hits: DataFrame, domains: DataFrame, max_links: int = MAX_LINKS, strict: bool = True
) -> DataFrame:
    """Best result per (code, listed domain), then the first ``max_links`` domains.

    Candidates: the code's results on that site, href starting with 'http', on
    the domain's host once one leading 'www.' is ignored, and (strict) the
    code as a whole word in the lower-cased href.  Winner per (code, domain):
    smallest rank, then earliest fetched_at, then smallest href.

    Row filters run first; the domain list is broadcast after a size check;
    the per-(code, domain) winner is a partial/final aggregate (a hot code is
    reduced map-side); the per-code cut ranks at most one row per domain.
    """
    d = bounded_broadcast(
        domains.select("domain", F.col("priority").cast("int").alias("priority"), H.strip_www(F.col("domain")).alias("_dn"))
    )
    cand = hits.filter(F.col("href").startswith("http")).join(d, F.col("site") == F.col("domain"))
    cand = cand.filter(H.strip_www(H.netloc(F.col("href"))) == F.col("_dn"))
    if strict:
        cand = cand.filter(contains_word(F.lower("href"), F.lower("code")))
    best = cand.groupBy("code", "domain", "priority").agg(
        F.min(F.struct(F.col("rank").isNull().alias("_rn"), "rank", "fetched_at", "href")).alias("_b")
    )
    best = best.join(codes.select("code"), "code", "left_semi")
    w = Window.partitionBy("code").orderBy("priority", "domain")
    return (
        best.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= max_links)
        .select("code", "domain", "priority", F.col("_b.href").alias("url"), F.col("_b.rank").alias("rank"))
    )


def broad_offers(codes: DataFrame, links: DataFrame, hits: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Broad results for the listed codes that have none of the ``links``, as cover
    edges ``(host, code, pos)``, and those codes.

    A result counts if its link holds the code as a whole word.  Hosts lack user,
    port and a leading 'www.'; those of the ``known`` domains drop out.  Repeated
    results give one edge.
    """
    open_codes = codes.select("code", "first_line_id").join(links.select("code"), "code", "left_anti")
    host = H.strip_www(F.substring_index(F.substring_index(H.netloc(F.col("href")), "@", -1), ":", 1))
    offers = (
        hits.filter(F.col("site").isNull() & F.col("href").startswith("http"))
        .filter(contains_word(F.lower("href"), F.lower("code")))
        .select("code", "fetched_at", "href", host.alias("host"))
        .filter((F.col("host") != "") & ~F.col("host").contains("["))
        .join(bounded_broadcast(known.select(H.strip_www(F.col("domain")).alias("host")).distinct()), "host", "left_anti")
    )
    place = F.struct("first_line_id", F.unix_micros("fetched_at").alias("fetched"), "href")
    edges = offers.join(open_codes, "code").groupBy("host", "code").agg(F.min(place).alias("pos"))
    return edges, open_codes.select("code")


def first_errors(hits: DataFrame) -> DataFrame:
    """Per code, the error text of its earliest failed search (ties: smallest text)."""
    return (
        hits.filter(F.col("error").isNotNull())
        .groupBy("code")
        .agg(F.min(F.struct("fetched_at", "error")).alias("_e"))
        .select("code", F.col("_e.error").alias("first_error"))
    )


def placeholders(codes: DataFrame, linked_codes: DataFrame, errors: DataFrame) -> DataFrame:
    """One row for each code without a link: 'ERROR: <first error>' or 'NOT_FOUND'."""
    missing = codes.select("code").join(linked_codes, "code", "left_anti")
    return missing.join(errors, "code", "left").select(
        "code",
        F.when(F.col("first_error").isNotNull(), F.concat(F.lit("ERROR: "), F.col("first_error")))
        .otherwise("NOT_FOUND")
        .alias("url"),
        F.when(F.col("first_error").isNotNull(), "ERROR").otherwise("NOT_FOUND").alias("status"),
    )


def with_placeholders(codes: DataFrame, links: DataFrame, hits: DataFrame) -> DataFrame:
    """Every listed code with its rows of ``links`` (``code``, ``url``) as FOUND,
    or with one placeholder if it has none."""
    found = links.join(codes.select("code"), "code", "left_semi").select("code", "url", F.lit("FOUND").alias("status"))
    return found.unionByName(placeholders(codes, found.select("code").distinct(), first_errors(hits)))


def link_counts(codes: DataFrame, hits: DataFrame) -> DataFrame:
    """``matches`` per listed code: its broad results that hold it, punctuation
    ignored; 0 where there is none."""
    held = hits.filter(F.col("site").isNull()).filter(broad_match(F.col("code"), F.col("href"), F.col("title"), F.col("snippet")))
    counts = held.groupBy("code").agg(F.count(F.lit(1)).alias("matches"))
    return codes.select("code").join(counts, "code", "left").select("code", F.coalesce("matches", F.lit(0)).alias("matches"))


def restricted_link_file(codes: DataFrame, hits: DataFrame, domains: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Selected links (status FOUND, with priority) plus one placeholder per code without one.

    One left join of the codes to their chosen links (at most ``max_links``
    rows per code) finds both kinds of row, so the link choice is computed
    once; the first-error table is keyed by code like the join, so adding it
    moves no more rows.  Columns: code, url, status, priority, first_line_id.
    """
    links = select_links(codes, hits, domains, max_links, strict=True).select("code", "url", "priority")
    rows = codes.select("code", "first_line_id").join(links, "code", "left").join(first_errors(hits), "code", "left")
    no_link = F.col("url").isNull()
    failed = F.col("first_error").isNotNull()
    return rows.select(
        "code",
        F.when(~no_link, F.col("url")).when(failed, F.concat(F.lit("ERROR: "), F.col("first_error"))).otherwise("NOT_FOUND").alias("url"),
        F.when(~no_link, "FOUND").when(failed, "ERROR").otherwise("NOT_FOUND").alias("status"),
        "priority",
        "first_line_id",
    )


def broad_link_file(codes: DataFrame, hits: DataFrame) -> DataFrame:
    """Broad results that hold their code (punctuation-blind), plus placeholders.

    A row of a failed search is a result like others, so ``matches`` is what
    :func:`link_counts` counts.

    One aggregate gives each code's ``matches`` (its FOUND rows) and first
    error.  The results are joined once to that table of one row per code, so
    a hot code's rows can be split over tasks.  ``first_line_id``,
    ``fetched_at``, ``rank`` and ``href`` give the order of the file.
    """
    broad = hits.filter(F.col("site").isNull())
    matching = broad_match(F.col("code"), F.col("href"), F.col("title"), F.col("snippet"))
    per_code = broad.groupBy("code").agg(
        F.count_if(matching).alias("matches"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("fetched_at", "error"))).alias("_e"),
    )
    known = codes.select("code", "first_line_id").join(per_code, "code", "left").select(
        "code", "first_line_id", F.coalesce("matches", F.lit(0)).alias("matches"), F.col("_e.error").alias("_error")
    )
    found = broad.filter(matching).select("code", "fetched_at", "rank", "href").join(known.filter("matches > 0"), "code").select(
        "code", F.coalesce("href", F.lit("")).alias("url"), F.lit("FOUND").alias("status"), "matches",
        "first_line_id", "fetched_at", "rank", "href",
    )
    failed = F.col("_error").isNotNull()
    rest = known.filter("matches = 0").select(
        "code",
        F.when(failed, F.concat(F.lit("ERROR: "), F.col("_error"))).otherwise("NOT_FOUND").alias("url"),
        F.when(failed, "ERROR").otherwise("NOT_FOUND").alias("status"),
        "matches", "first_line_id",
    )
    return found.unionByName(rest, allowMissingColumns=True)


def link_match_audit(loose: DataFrame) -> DataFrame:
    """Which code matchers accept each loosely chosen link."""
    lc, lu = F.lower("code"), F.lower("url")
    return loose.select(
        "code",
        "domain",
        "url",
        F.coalesce(lu.contains(lc), F.lit(False)).alias("plain"),
        F.coalesce(clean(F.col("url")).contains(clean(F.col("code"))), F.lit(False)).alias("clean"),
        contains_word(lu, lc).alias("boundary"),
    )


def dedupe_search_hits(hits: DataFrame) -> DataFrame:
    """Distinct result rows (all columns, nulls equal) with their copy count."""
    return hits.groupBy(*HIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def codes_never_searched(codes: DataFrame, hits: DataFrame) -> DataFrame:
    """Usable codes with no stored result row at all (exact code match).

    The result side is reduced to distinct codes first (map-side), so a code
    searched millions of times does not skew the anti join.
    """
    searched = hits.select("code").distinct()
    return codes.join(searched, "code", "left_anti").select("code", "first_line_id")


def link_candidate(strict: bool = True):
    """A result that can be chosen for its own search site: href starting with
    'http', on the site's host once one leading 'www.' is ignored, and
    (strict) the code as a whole word in the lower-cased href."""
    cond = F.col("href").startswith("http") & (H.strip_www(H.netloc(F.col("href"))) == H.strip_www(F.col("site")))
    if strict:
        cond = cond & contains_word(F.lower("href"), F.lower("code"))
    return F.coalesce(cond, F.lit(False))


def code_search_status(codes: DataFrame, hits: DataFrame, domains: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Per usable code: results, errors, sites searched, links chosen, broad matches.

    One aggregate per (code, site) over a single scan of the results gives
    the counts and whether the site has a result that the link choice would
    take; a code's chosen links are then ``min(max_links, listed entries with
    such a result)``, the number :func:`select_links` keeps.
    """
    is_ok = F.col("error").isNull()
    per_site = hits.groupBy("code", "site").agg(
        F.count_if(is_ok).alias("results"),
        F.count_if(~is_ok).alias("errors"),
        F.count_if(
            is_ok & F.col("site").isNull() & broad_match(F.col("code"), F.col("href"), F.col("title"), F.col("snippet"))
        ).alias("broad"),
        F.max(link_candidate(strict=True)).alias("_pickable"),
    )
    entries = bounded_broadcast(domains.groupBy(F.col("domain").alias("site")).agg(F.count(F.lit(1)).alias("_entries")))
    listed = per_site.join(entries, "site", "left").withColumn(
        "_links", F.when(F.col("_pickable"), F.coalesce("_entries", F.lit(0))).otherwise(F.lit(0))
    )
    per_code = listed.groupBy("code").agg(
        F.sum("results").alias("results"),
        F.sum("errors").alias("errors"),
        F.count("site").alias("sites_searched"),
        F.sum("broad").alias("broad_matches"),
        F.least(F.sum("_links"), F.lit(max_links)).alias("links"),
    )
    out = codes.join(per_code, "code", "left")
    return out.select(
        "code",
        F.col("first_line_id").cast("bigint"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("results", "errors", "sites_searched", "links", "broad_matches")],
    )
