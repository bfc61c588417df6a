"""Nested image documents: one JSON document per row.

A document is normally an array of ``{"sku": ..., "images": [url, ...]}``.
Each document is parsed on its own with ``try_parse_json`` into a VARIANT, so
one bad item or one bad document never fails the others (``read.json`` in
multi-line mode rejects a whole array for one non-object item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRING_LISTS = ("ARRAY<STRING>", "ARRAY<VOID>")


def parsed_docs(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``doc`` (VARIANT or null) and ``ok`` (parsed, array root).

    Duplicate keys keep their last value, as common JSON readers do.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col(body_col))
    return docs.withColumn("doc", v).withColumn(
        "ok", F.coalesce(F.schema_of_variant("doc").startswith("ARRAY"), F.lit(False))
    )


def image_doc_items(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per array item of each valid document.

    Columns: ``doc_id``, ``item_index`` (0-based), ``is_object``, ``sku``
    (only a JSON string), ``images`` (only an array of strings),
    ``images_kind`` ('list', 'missing', 'string', 'other') and ``n_images``
    (size of any array, for counting).  Invalid documents give no rows.
    """
    items = parsed_docs(docs, body_col).filter("ok").select(
        "doc_id", F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("item_index", "item")
    )
    kind = F.schema_of_variant("item")
    is_obj = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    sku_v = F.try_variant_get("item", "$.sku", "variant")
    img_v = F.try_variant_get("item", "$.images", "variant")
    img_kind = F.schema_of_variant(img_v)
    images_kind = (
        F.when(~is_obj | img_v.isNull(), "missing")
        .when(img_kind.startswith("ARRAY"), "list")
        .when(img_kind == "STRING", "string")
        .otherwise("other")
    )
    urls = F.try_variant_get("item", "$.images", "array<string>")
    return items.select(
        "doc_id",
        F.col("item_index").cast("int").alias("item_index"),
        is_obj.alias("is_object"),
        F.when(is_obj & (F.schema_of_variant(sku_v) == "STRING"), F.try_variant_get("item", "$.sku", "string")).alias("sku"),
        F.when(is_obj & img_kind.isin(*_STRING_LISTS) & ~F.exists(urls, F.isnull), urls).alias("images"),
        images_kind.alias("images_kind"),
        F.when(is_obj & img_kind.startswith("ARRAY"), F.size(F.try_variant_get("item", "$.images", "array<variant>"))).alias("n_images"),
    )
