"""End-to-end jobs and the jobs that write files.

Each job has a query form ``name(spark, root) -> DataFrame`` and, where the
job produces files, a ``run_<name>(spark, root, out_dir)`` form that writes
them (never over an existing path) and returns the same DataFrame.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators import codes as C
from skulens.operators import images as I
from skulens.operators import links as L
from skulens.operators import pages as P
from skulens.operators import search as S
from skulens.operators.common import drop_scratch, materialize, with_global_position
from skulens.operators.cover import cover_edges, greedy_cover, uncovered
from skulens.plans import images, pages, search
from skulens.plans.codes import usable_codes
from skulens.plans.links import parsed_links
from skulens.sources import sinks
from skulens.sources.lines import parse_image_lines, parse_link_lines
from skulens.sources.tables import read_table, site_list

NESTED_SCHEMA = "sku string, images array<string>"


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise ValueError(f"no usable rows in {what}")


def _catalogue_rows(spark: SparkSession, root: str) -> DataFrame:
    """The restricted link file, placeholders included, with page name and hero."""
    links = S.restricted_link_file(usable_codes(spark, root), search.hits(spark, root), search.search_domains(spark, root))
    return P.join_links_to_pages(links, pages.catalogue_products(spark, root))


def _kept_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(I.keep_image_row(F.col("code"), F.col("image")))


def _nested(kept: DataFrame) -> DataFrame:
    ordered = kept.select(F.upper("code").alias("sku"), F.col("image").alias("url"),
                          F.struct("first_line_id", "priority").alias("order"))
    return I.ordered_distinct(ordered, "sku", "url", "order").select("sku", "images")


def catalogue_to_images(spark: SparkSession, root: str) -> DataFrame:
    """Raw code lists, stored search results, pages and image sizes to one row
    per upper-cased code with its hero images in first-seen order.

    filter codes -> choose up to 3 links per code on priority domains (code as
    a whole word) -> placeholder rows -> page name and hero per link -> keep
    heroes that hold the code -> nest.  One lazy plan.
    """
    return _nested(_kept_rows(_catalogue_rows(spark, root)))


def code_image_status(spark: SparkSession, root: str) -> DataFrame:
    """Per usable code, whether :func:`catalogue_to_images` finds it an image,
    and otherwise at which step it got lost."""
    return P.code_image_status(_catalogue_rows(spark, root), search.hits(spark, root))


def run_catalogue_to_images(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The end-to-end job with every intermediate file written under ``out_dir``:
    ``codes/`` (filtered list), ``links/`` (link file with placeholders),
    ``image_rows/`` (headed rows), ``clean_rows/`` (kept rows in order) and
    ``nested/`` (JSON lines).  Fails on missing inputs or no usable codes.

    The joined rows are computed once and stored; every file comes from them.
    """
    codes = usable_codes(spark, root)
    _require_rows(codes, "code_lines")
    order = [F.col("first_line_id"), F.col("priority")]
    stored, path = materialize(_catalogue_rows(spark, root).withColumn("sku", F.col("code")), "catalogue-rows")
    try:
        sinks.write_lines(codes, F.col("code"), [F.col("first_line_id")], os.path.join(out_dir, "codes"))
        sinks.write_link_file(stored, os.path.join(out_dir, "links"), order)
        sinks.write_image_row_file(stored, os.path.join(out_dir, "image_rows"), order)
        kept = _kept_rows(stored)
        sinks.write_lines(kept, sinks.image_row_text(), order, os.path.join(out_dir, "clean_rows"))
        sinks.write_nested_json(_nested(kept), os.path.join(out_dir, "nested"))
    finally:
        drop_scratch(spark, path)
    return spark.read.schema(NESTED_SCHEMA).json(os.path.join(out_dir, "nested"))


def filter_code_file(spark: SparkSession, root: str) -> DataFrame:
    """Canonicalise and filter all code lines; first-seen surviving codes."""
    return C.filter_codes(read_table(spark, root, "code_lines"))


def run_filter_code_file(spark: SparkSession, code_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the filtered list (``list/``, first-seen order) and the one-row
    report (``report/``) to a new location; never over the input."""
    if os.path.exists(out_dir):
        raise FileExistsError(out_dir)
    codes = C.filter_codes(code_lines)
    _require_rows(code_lines, "code lines")
    sinks.write_lines(codes, F.col("code"), [F.col("first_line_id")], os.path.join(out_dir, "list"))
    sinks.write_table(C.code_filter_report(code_lines), os.path.join(out_dir, "report"))
    return codes


def run_restricted_link_file(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ``code<TAB>url`` lines in code order, then priority."""
    links = search.restricted_link_rows(spark, root)
    _require_rows(usable_codes(spark, root), "code_lines")
    sinks.write_link_file(links, out_dir, [F.col("pos")])
    return links


def run_broad_link_file(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the broad link file and the per-code match counts."""
    links = search.broad_link_rows(spark, root)
    _require_rows(usable_codes(spark, root), "code_lines")
    sinks.write_link_file(links, os.path.join(out_dir, "links"), [F.col("pos")])
    sinks.write_table(links.select("code", "matches").distinct(), os.path.join(out_dir, "matches"))
    return links


def run_broad_search_host_cover(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Discovery job: broad link file, host counts, must-have gaps, cover, leftovers."""
    site_lists = read_table(spark, root, "site_lists")
    _require_rows(usable_codes(spark, root), "code_lines")
    links = search.broad_link_rows(spark, root)
    sinks.write_link_file(links, os.path.join(out_dir, "links"), [F.col("pos")])
    # The reports read the link file as written: line order is the row order.
    lines = links.select("pos", F.concat_ws("\t", "code", "url").alias("line"), F.lit("links").alias("src_file"))
    numbered = with_global_position(lines, [F.col("pos"), F.col("line")], "line_id")
    parsed = parse_link_lines(numbered.withColumn("line_no", F.col("line_id")))
    sinks.write_table(L.count_sites(parsed), os.path.join(out_dir, "host_counts"))
    sinks.write_table(L.missing_sites(parsed, site_list(site_lists, "must_have")), os.path.join(out_dir, "missing_sites"))
    excl = site_list(site_lists, "exclude")
    edges, universe = cover_edges(links, excl)
    rounds = greedy_cover(edges, universe).select("round", "host", "new_codes", "covered")
    sinks.write_table(rounds, os.path.join(out_dir, "cover"))
    sinks.write_table(uncovered(links.withColumn("pos", F.col("first_line_id")), excl), os.path.join(out_dir, "uncovered"))
    return rounds


def run_validate_link_files(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the counts per link file (``report/``) and every malformed line
    with its file and line number (``malformed/``)."""
    parsed = parsed_links(spark, root)
    _require_rows(parsed, "link_lines")
    report = L.validate_link_files(parsed)
    sinks.write_table(report, os.path.join(out_dir, "report"))
    malformed = parsed.filter((F.col("parts") < 2) & ~F.col("blank")).select("src_file", "line_no", "line")
    sinks.write_table(malformed, os.path.join(out_dir, "malformed"))
    return report


def run_image_row_file(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the headed ``SKU Name Image_URL`` file in line order."""
    _require_rows(parsed_links(spark, root).filter(F.col("parts") == 2), "link lines with two parts")
    rows = pages.image_rows(spark, root)
    sinks.write_image_row_file(rows, out_dir, [F.col("line_id")])
    return rows


def clean_image_file(spark: SparkSession, root: str) -> DataFrame:
    """Kept image-row lines, exactly as stored."""
    lines = read_table(spark, root, "image_lines")
    return clean_lines(lines)


def clean_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_image_lines(lines)
    kept = (F.col("parts") == 3) & I.keep_image_row(F.col("sku"), F.col("url"))
    return parsed.filter(kept).select("line_id", "line")


def run_clean_image_file(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write kept lines unchanged in line order, and rows read / written."""
    _require_rows(lines, "image lines")
    kept = clean_lines(lines)
    sinks.write_lines(kept, F.col("line"), [F.col("line_id")], os.path.join(out_dir, "lines"))
    stats = I.filter_stats(lines, parse_image_lines(lines))
    sinks.write_table(stats, os.path.join(out_dir, "stats"))
    return kept


def nest_image_file(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned image lines nested per upper-cased code."""
    kept = clean_image_file(spark, root)
    return I.group_images(parse_image_lines(kept)).select("sku", "images")


def run_nest_image_file(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON object ``{sku, images}`` per line."""
    _require_rows(lines, "image lines")
    nested = I.group_images(parse_image_lines(clean_lines(lines))).select("sku", "images")
    sinks.write_nested_json(nested, out_dir)
    return nested


def publish_images(spark: SparkSession, root: str) -> DataFrame:
    """The published product images with the newest cleaned image rows merged
    in, and what that changes for each product."""
    return I.publish_images(nest_image_file(spark, root), images.upsert_product_images(spark, root))


def run_publish_images(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the merged products as JSON lines (``products/``), the changes
    (``changes/``) and the documents that can't be parsed (``bad_documents/``).

    ``out_dir`` is a new folder: the published documents are only read, so they
    are intact whatever happens to the job.
    """
    _require_rows(read_table(spark, root, "image_lines"), "image_lines")
    sinks.write_table(publish_images(spark, root), os.path.join(out_dir, "changes"))
    merged = spark.read.parquet(os.path.join(out_dir, "changes"))
    sinks.write_nested_json(merged, os.path.join(out_dir, "products"))
    sinks.write_table(I.bad_documents(images.image_docs(spark, root)), os.path.join(out_dir, "bad_documents"))
    return merged


def run_merge_product_table(spark: SparkSession, table: str | None, docs: DataFrame, out_dir: str) -> DataFrame:
    """Merge later documents into the product table at ``table`` (none yet:
    null) and write it as a new table (``products/``), with the documents that
    can't be parsed (``bad_documents/``)."""
    _require_rows(docs, "image documents")
    merged = I.upsert_product_images(docs) if table is None else I.merge_product_table(spark.read.parquet(table), docs)
    sinks.write_table(merged, os.path.join(out_dir, "products"))
    sinks.write_table(I.bad_documents(docs), os.path.join(out_dir, "bad_documents"))
    return spark.read.parquet(os.path.join(out_dir, "products"))


def run_nested_output_audit(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Audit row plus the list of bad documents; warns when duplicates exist."""
    _require_rows(docs, "image documents")
    audit = I.nested_output_audit(docs)
    row = audit.collect()[0]
    if row["duplicates"] > 0:
        warnings.warn(f"{row['duplicates']} duplicate entries in nested image documents", stacklevel=2)
    sinks.write_table(audit, os.path.join(out_dir, "audit"))
    sinks.write_table(I.bad_documents(docs), os.path.join(out_dir, "bad_documents"))
    return audit
