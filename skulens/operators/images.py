"""Image rows (``SKU<TAB>Name<TAB>Image_URL``) and nested image documents:
cleaning, nesting, merging, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.sources.docs import image_doc_items, parsed_docs


def with_url(parsed: DataFrame) -> DataFrame:
    return parsed.filter((F.col("parts") == 3) & (F.col("url") != ""))


def keep_image_row(sku, url):
    """Non-empty url holding the code, both lower-cased (an empty code passes)."""
    return (url != "") & F.lower(url).contains(F.lower(sku))


def clean_images(parsed: DataFrame) -> DataFrame:
    """Rows of three parts whose url holds the code, case-blind.  A row filter."""
    kept = parsed.filter((F.col("parts") == 3) & keep_image_row(F.col("sku"), F.col("url")))
    return kept.select("line_id", "sku", "name", "url")


def ordered_distinct(rows: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Per key, the distinct values ordered by their first ``order``.

    First reduced to one row per (key, value) (map-side combine), then each
    key's values are sorted by first position: only distinct values reach the
    final list.
    """
    firsts = rows.groupBy(key, value).agg(F.min(order).alias("_first"))
    return firsts.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_first", value))), lambda s: s[value]).alias("images"),
        F.min("_first").alias("first_line_id"),
    )


def group_images(parsed: DataFrame) -> DataFrame:
    """One row per upper-cased code with its distinct image urls in first-seen order."""
    rows = with_url(parsed).select(F.upper("sku").alias("sku"), "url", "line_id")
    return ordered_distinct(rows, "sku", "url", "line_id").select(
        "sku", "images", F.col("first_line_id").cast("bigint")
    )


def filter_stats(image_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows read, rows kept by the cleaner, rows with a url, share kept."""
    agg = parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if((F.col("parts") == 3) & keep_image_row(F.col("sku"), F.col("url"))).alias("rows_out"),
        F.count_if((F.col("parts") == 3) & (F.col("url") != "")).alias("with_url"),
    )
    return agg.select(
        F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"), F.col("with_url").cast("bigint"),
        F.when(F.col("rows_in") > 0, F.col("rows_out") / F.col("rows_in")).otherwise(F.lit(0.0)).cast("double").alias("share_kept"),
    )


def validate_image_files(parsed: DataFrame) -> DataFrame:
    """Per source file: headers, short, extra tabs, empty and non-empty urls, kept.

    Law: lines = short + empty_url + with_url.
    """
    three = F.col("parts") == 3
    agg = parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("header").alias("headers"),
        F.count_if(F.col("parts") < 3).alias("short"),
        F.count_if(three & F.col("url").contains("\t")).alias("extra_tabs"),
        F.count_if(three & (F.col("url") == "")).alias("empty_url"),
        F.count_if(three & (F.col("url") != "")).alias("with_url"),
        F.count_if(three & keep_image_row(F.col("sku"), F.col("url"))).alias("kept"),
    )
    return agg.select("src_file", *[F.col(c).cast("bigint") for c in agg.columns[1:]])


def shared_image_urls(kept: DataFrame) -> DataFrame:
    """Kept image urls held by two or more upper-cased codes."""
    pairs = kept.select("url", F.upper("sku").alias("sku")).distinct()
    agg = pairs.groupBy("url").agg(F.sort_array(F.collect_list("sku")).alias("skus"), F.count(F.lit(1)).alias("n"))
    return agg.filter(F.col("n") >= 2).select("url", "skus", F.col("n").cast("bigint"))


def _summary(items: DataFrame) -> DataFrame:
    """Entries, unique codes, images, average and duplicates over items.

    Items are reduced per code first, so the distinct count is a count of
    groups and no single task holds all codes.
    """
    valid = F.col("is_object") & F.col("sku").isNotNull()
    per_key = items.groupBy(F.when(valid, F.col("sku")).alias("_k")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(valid & (F.col("images_kind") == "list"), F.col("n_images")).otherwise(F.lit(0))).alias("images"),
    )
    return per_key.agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        F.count("_k").alias("unique_skus"),
        F.coalesce(F.sum("images"), F.lit(0)).alias("images"),
    )


def one_decimal(num, den):
    """num / den to one decimal, half-even on the exact binary value of the
    quotient (as Python's ``f"{x:.1f}"`` prints it); 0.0 when den is 0."""
    text = F.regexp_replace(F.format_number(num / den, 1), ",", "")
    return F.when(den > 0, text.cast("double")).otherwise(F.lit(0.0)).cast("double")


def _finish_summary(agg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = [F.col(c).cast("bigint") for c in (extra or [])]
    return agg.select(
        *cols,
        F.col("entries").cast("bigint"), F.col("unique_skus").cast("bigint"), F.col("images").cast("bigint"),
        one_decimal(F.col("images"), F.col("unique_skus")).alias("avg_images"),
        (F.col("entries") - F.col("unique_skus")).cast("bigint").alias("duplicates"),
    )


def image_summary(docs: DataFrame) -> DataFrame:
    """One-row audit of nested documents: entries, unique codes, images,
    average images per unique code (1 decimal), duplicates."""
    return _finish_summary(_summary(image_doc_items(docs)))


def nested_output_audit(docs: DataFrame) -> DataFrame:
    """:func:`image_summary` plus documents read and bad documents."""
    counts = parsed_docs(docs).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(~F.col("ok")).alias("bad_docs")
    )
    # Both sides are single rows; stacking them and summing each column gives one row.
    both = counts.unionByName(_summary(image_doc_items(docs)), allowMissingColumns=True)
    cols = ["docs", "bad_docs", "entries", "unique_skus", "images"]
    return _finish_summary(both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols]), ["docs", "bad_docs"])


def bad_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not JSON or whose root is not an array."""
    return parsed_docs(docs).filter(~F.col("ok")).select("doc_id", "path")


def product_image_entries(docs: DataFrame) -> DataFrame:
    """``(sku, url, doc_id, order)`` for every non-empty image of a valid item."""
    items = image_doc_items(docs).filter(F.col("is_object") & F.col("sku").isNotNull() & F.col("images").isNotNull())
    exploded = items.select(
        F.upper("sku").alias("sku"), "doc_id", "item_index", F.posexplode("images").alias("img_index", "url")
    )
    return exploded.filter(F.col("url").isNotNull() & (F.col("url") != "")).select(
        "sku", "url", "doc_id", F.struct("doc_id", "item_index", "img_index").alias("order")
    )


def upsert_product_images(docs: DataFrame) -> DataFrame:
    """One row per upper-cased code: distinct images in order of first
    appearance (doc_id, item, position) and the number of documents adding one."""
    entries = product_image_entries(docs)
    return merge_entries(entries)


def merge_entries(entries: DataFrame) -> DataFrame:
    """Fold ``(sku, url, doc_id, order)`` entries into the product table."""
    firsts = entries.groupBy("sku", "url").agg(F.min("order").alias("_first"))
    images = firsts.groupBy("sku").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_first", "url"))), lambda s: s["url"]).alias("images")
    )
    docs = entries.select("sku", "doc_id").distinct().groupBy("sku").agg(F.count(F.lit(1)).alias("documents"))
    return images.join(docs, "sku").select("sku", "images", F.col("documents").cast("bigint"))


def merge_product_table(existing: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Merge later documents into a product table ``(sku, images, documents)``.

    Earlier images stay first and are never dropped; new distinct images are
    appended in their order; ``documents`` adds the new contributing documents.
    Merging documents one batch at a time gives the same table as merging them
    all at once, provided each batch holds later documents than the table.
    """
    new = upsert_product_images(new_docs)
    e = existing.select("sku", F.col("images").alias("_ei"), F.col("documents").alias("_ed"))
    n = new.select("sku", F.col("images").alias("_ni"), F.col("documents").alias("_nd"))
    merged = e.join(n, "sku", "full")
    return merged.select(
        "sku",
        F.when(F.col("_ei").isNull(), F.col("_ni"))
        .when(F.col("_ni").isNull(), F.col("_ei"))
        .otherwise(F.array_union("_ei", "_ni"))
        .alias("images"),
        (F.coalesce("_ed", F.lit(0)) + F.coalesce("_nd", F.lit(0))).cast("bigint").alias("documents"),
    )


def publish_images(new: DataFrame, published: DataFrame) -> DataFrame:
    """Merge new ``(sku, images)`` rows into the published ones, and say what changes.

    ``images``: the published images, then the new ones; ``added``: those that
    were not published; ``not_found``: published ones that the new rows lack,
    which stay.  ``change`` is 'new', 'grown' or 'same'.  Publishing the same
    rows again changes nothing.
    """
    both = published.select("sku", F.col("images").alias("_p")).join(new.select("sku", F.col("images").alias("_n")), "sku", "full")
    none = F.array().cast("array<string>")
    old, fresh = F.coalesce("_p", none), F.coalesce("_n", none)
    added = F.array_except(fresh, old)
    return both.select(
        "sku",
        F.array_union(old, fresh).alias("images"),
        added.alias("added"),
        F.array_except(old, fresh).alias("not_found"),
        F.when(F.col("_p").isNull(), "new").when(F.size(added) > 0, "grown").otherwise("same").alias("change"),
    )
