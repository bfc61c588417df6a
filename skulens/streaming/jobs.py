"""The streaming jobs.

Each ``start_<job>(spark, source, out_dir, ...)`` starts a query over a
streaming DataFrame ``source`` and writes change logs under ``out_dir``
(checkpoint in ``out_dir/_checkpoint``); ``read_<job>(spark, out_dir)``
returns the current result.  ``<job>(spark, root)`` streams a table folder
to the end under the shared checkpoint folder and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from skulens.functions import hosts as H
from skulens.functions.text import contains_word
from skulens.operators import codes as C
from skulens.operators import images as I
from skulens.operators import links as L
from skulens.operators import pages as P
from skulens.operators.common import bounded_broadcast, scratch_path
from skulens.sources.docs import image_doc_items
from skulens.sources.lines import parse_link_lines
from skulens.sources.tables import read_table, site_list, table_path
from skulens.streaming.changelog import ChangeLog


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``<name>.parquet``, one file or a folder of part files, as a
    file stream."""
    schema = spark.read.parquet(table_path(root, name)).schema
    # The file source takes a plain path for a folder; a pattern fits both.
    return stream_files(spark, os.path.join(root, f"{name}[.]parquet"), schema, max_files)


def stream_files(spark: SparkSession, folder: str, schema, max_files: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, out_dir: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option(
        "checkpointLocation", os.path.join(out_dir, "_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# link_ingest_stream -----------------------------------------------------------

_LINKS_SCHEMA = "line_id bigint, code string, url string, status string"
_QUARANTINE_SCHEMA = "line_id bigint, src_file string, line_no bigint, line string"


def _schema(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def start_link_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving link lines; two-part lines go to ``links``, others to ``quarantine``."""
    links = ChangeLog(spark, os.path.join(out_dir, "links"), ["line_id"], _schema(spark, _LINKS_SCHEMA))
    bad = ChangeLog(spark, os.path.join(out_dir, "quarantine"), ["line_id"], _schema(spark, _QUARANTINE_SCHEMA))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_link_lines(batch)
        links.write(parsed.filter(F.col("parts") == 2), batch_id)
        bad.write(L.malformed_link_lines(parsed), batch_id)

    return _start(lines, handle, out_dir, "append", available_now)


def read_link_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangeLog(spark, os.path.join(out_dir, "links"), ["line_id"], _schema(spark, _LINKS_SCHEMA)).current()


def link_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "link_ingest")
    _run_to_end(start_link_ingest(spark, stream_table(spark, root, "link_lines"), out))
    return read_link_ingest(spark, out)


# code_dedupe_stream -------------------------------------------------------------

_CODES_SCHEMA = "code string, first_line_id bigint"


def start_code_dedupe(spark: SparkSession, code_lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Usable codes with their smallest line_id so far, kept in the state store."""
    log = ChangeLog(spark, os.path.join(out_dir, "codes"), ["code"], _schema(spark, _CODES_SCHEMA))
    firsts = C.usable_rows(C.canonicalize_codes(code_lines)).groupBy("code").agg(
        F.min("line_id").alias("first_line_id")
    )
    return _start(firsts, lambda b, i: log.write(b, i), out_dir, "update", available_now)


def read_code_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangeLog(spark, os.path.join(out_dir, "codes"), ["code"], _schema(spark, _CODES_SCHEMA)).current()


def code_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "code_dedupe")
    _run_to_end(start_code_dedupe(spark, stream_table(spark, root, "code_lines"), out))
    return read_code_dedupe(spark, out)


# host_counts_stream -------------------------------------------------------------

_HOSTS_SCHEMA = "host string, hits bigint, first_line_id bigint"


def start_host_counts(spark: SparkSession, link_lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running hits and first line per host (count rule)."""
    log = ChangeLog(spark, os.path.join(out_dir, "hosts"), ["host"], _schema(spark, _HOSTS_SCHEMA))
    links = L.http_links(parse_link_lines(link_lines))
    counts = (
        links.select("line_id", H.count_host(F.col("url"), F.col("net")).alias("host"))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("hits"), F.min("line_id").alias("first_line_id"))
    )
    return _start(counts, lambda b, i: log.write(b, i), out_dir, "update", available_now)


def read_host_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = ChangeLog(spark, os.path.join(out_dir, "hosts"), ["host"], _schema(spark, _HOSTS_SCHEMA))
    return L.position_hosts(log.current())


def host_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "host_counts")
    _run_to_end(start_host_counts(spark, stream_table(spark, root, "link_lines"), out))
    return read_host_counts(spark, out)


# missing_sites_stream -----------------------------------------------------------

_MISSING_SCHEMA = "code string, first_line_id bigint, hosts bigint"


def start_missing_sites(
    spark: SparkSession, link_lines: DataFrame, must_have: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Per code: first http line, its distinct gap hosts, whether one is a
    must-have host.  A code gaining a must-have link is deleted from the table."""
    log = ChangeLog(spark, os.path.join(out_dir, "missing"), ["code"], _schema(spark, _MISSING_SCHEMA))
    musts = bounded_broadcast(must_have.select(F.col("domain").alias("host")).distinct().withColumn("must", F.lit(True)))
    links = L.http_links(parse_link_lines(link_lines)).select("code", "line_id", H.gap_host(F.col("net")).alias("host"))
    flagged = links.join(musts, "host", "left").withColumn("must", F.coalesce("must", F.lit(False)))
    per_code = flagged.groupBy("code").agg(
        F.min("line_id").alias("first_line_id"),
        F.collect_set("host").alias("_hosts"),
        F.max("must").alias("_must"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("hosts", F.size("_hosts").cast("bigint"))
        log.write(rows, batch_id, deleted=F.col("_must"))

    return _start(per_code, handle, out_dir, "update", available_now)


def read_missing_sites(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangeLog(spark, os.path.join(out_dir, "missing"), ["code"], _schema(spark, _MISSING_SCHEMA)).current()


def missing_sites_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "missing_sites")
    must = site_list(read_table(spark, root, "site_lists"), "must_have")
    _run_to_end(start_missing_sites(spark, stream_table(spark, root, "link_lines"), must, out))
    return read_missing_sites(spark, out)


# image_summary_stream -----------------------------------------------------------

_SUMMARY_SCHEMA = "key string, entries bigint, images bigint"


def start_image_summary(spark: SparkSession, docs: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running item and image counts per code ('s:' + code), non-code items under 'x'."""
    log = ChangeLog(spark, os.path.join(out_dir, "summary"), ["key"], _schema(spark, _SUMMARY_SCHEMA))
    items = image_doc_items(docs)
    valid = F.col("is_object") & F.col("sku").isNotNull()
    per_key = items.groupBy(F.when(valid, F.concat(F.lit("s:"), F.col("sku"))).otherwise(F.lit("x")).alias("key")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(valid & (F.col("images_kind") == "list"), F.col("n_images")).otherwise(F.lit(0))).cast("bigint").alias("images"),
    )
    return _start(per_key, lambda b, i: log.write(b, i), out_dir, "update", available_now)


def read_image_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = ChangeLog(spark, os.path.join(out_dir, "summary"), ["key"], _schema(spark, _SUMMARY_SCHEMA)).current()
    agg = cur.agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        F.count_if(F.col("key").startswith("s:")).alias("unique_skus"),
        F.coalesce(F.sum("images"), F.lit(0)).alias("images"),
    )
    return I._finish_summary(agg)


def image_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "image_summary")
    _run_to_end(start_image_summary(spark, stream_table(spark, root, "image_docs"), out))
    return read_image_summary(spark, out)


# select_links_stream ------------------------------------------------------------

_CHOICE_SCHEMA = "code string, domain string, priority int, rank int, fetched_at timestamp, href string"


def start_select_links(
    spark: SparkSession, hits: DataFrame, codes: DataFrame, domains: DataFrame, out_dir: str,
    strict: bool = True, available_now: bool = True,
) -> StreamingQuery:
    """Best result per (code, domain) so far (rank, then fetched_at, then href)."""
    log = ChangeLog(spark, os.path.join(out_dir, "choices"), ["code", "domain"], _schema(spark, _CHOICE_SCHEMA))
    d = bounded_broadcast(domains.select("domain", F.col("priority").cast("int").alias("priority"), H.strip_www(F.col("domain")).alias("_dn")))
    cand = hits.filter(F.col("href").startswith("http")).join(d, F.col("site") == F.col("domain"))
    cand = cand.filter(H.strip_www(H.netloc(F.col("href"))) == F.col("_dn"))
    if strict:
        cand = cand.filter(contains_word(F.lower("href"), F.lower("code")))
    cand = cand.join(codes.select("code"), "code", "left_semi")
    best = cand.groupBy("code", "domain", "priority").agg(F.min(F.struct(F.col("rank").isNull().alias("_rn"), "rank", "fetched_at", "href")).alias("_b"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("code", "domain", "priority", "_b.rank", "_b.fetched_at", "_b.href"), batch_id)

    return _start(best, handle, out_dir, "update", available_now)


def read_select_links(spark: SparkSession, out_dir: str, max_links: int = 3) -> DataFrame:
    cur = ChangeLog(spark, os.path.join(out_dir, "choices"), ["code", "domain"], _schema(spark, _CHOICE_SCHEMA)).current()
    w = Window.partitionBy("code").orderBy("priority", "domain")
    return cur.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= max_links).select(
        "code", "domain", "priority", F.col("href").alias("url"), "rank"
    )


def select_links_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "select_links")
    codes = C.filter_codes(read_table(spark, root, "code_lines"))
    domains = site_list(read_table(spark, root, "site_lists"), "search")
    _run_to_end(start_select_links(spark, stream_table(spark, root, "search_hits"), codes, domains, out))
    return read_select_links(spark, out)


# page_meta_stream ---------------------------------------------------------------

_PAGE_SCHEMA = (
    "url string, fetched_at timestamp, page_id bigint, name string, og_image string, "
    "candidates array<struct<position:int,src:string>>"
)


def _page_log(spark: SparkSession, out_dir: str) -> ChangeLog:
    latest_fetch = F.struct("fetched_at", "page_id")
    return ChangeLog(spark, os.path.join(out_dir, "pages"), ["url"], _schema(spark, _PAGE_SCHEMA), latest_fetch)


def start_page_meta(spark: SparkSession, pages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Name, share image and product-like images of each arriving usable fetch;
    per url only a later usable fetch replaces the row."""
    log = _page_log(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter((F.col("status") == 200) & F.col("html").isNotNull())
        latest = P.latest_pages(ok).select("page_id")
        chosen = ok.join(latest, "page_id", "left_semi")
        meta = P.page_meta(chosen)
        cands = P.image_candidates(chosen).groupBy("page_id").agg(
            F.sort_array(F.collect_list(F.struct("position", "src"))).alias("candidates")
        )
        rows = chosen.select("page_id", "fetched_at").join(meta, "page_id").join(cands, "page_id", "left")
        log.write(rows, batch_id)

    return _start(pages, handle, out_dir, "append", available_now)


def read_page_meta(spark: SparkSession, out_dir: str, sizes: DataFrame, min_side: int = P.MIN_HERO_SIDE) -> DataFrame:
    """Latest usable fetch per url with its hero, image sizes read now."""
    cur = _page_log(spark, out_dir).current()
    cands = cur.select("url", F.explode("candidates").alias("c")).select("url", "c.position", "c.src")
    big = cands.join(P.latest_sizes(sizes), "src", "left").filter(
        (F.coalesce("width", F.lit(0)) >= min_side) & (F.coalesce("height", F.lit(0)) >= min_side)
    ).groupBy("url").agg(F.min_by("src", "position").alias("_img"))
    out = cur.join(big, "url", "left")
    return out.select(
        "url", "page_id", "name",
        F.when(F.col("og_image") != "", F.col("og_image")).otherwise(F.coalesce("_img", F.lit(""))).alias("hero"),
    )


def page_meta_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "page_meta")
    _run_to_end(start_page_meta(spark, stream_table(spark, root, "web_pages"), out))
    return read_page_meta(spark, out, read_table(spark, root, "image_sizes"))
