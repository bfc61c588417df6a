"""What each arriving image document adds to the published product images.

The stored log holds, for every product and image, the place where the image
stands first: document, item, place in the item's list.  A smaller place replaces
a larger one whenever it arrives, so late and repeated documents need no state and
no earlier document is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from skulens.operators.common import scratch_path
from skulens.operators.images import product_image_entries
from skulens.streaming.changelog import MERGE_EVERY, ChangeLog
from skulens.streaming.jobs import _run_to_end, _schema, _start, stream_table

_PLACE = ["doc_id", "item_index", "img_index"]
_FIRSTS_SCHEMA = "sku string, url string, doc_id bigint, item_index bigint, img_index bigint"


def _log(spark: SparkSession, out_dir: str, merge_every: int = MERGE_EVERY) -> ChangeLog:
    earliest = F.struct(*[-F.col(c) for c in _PLACE])
    return ChangeLog(spark, os.path.join(out_dir, "firsts"), ["sku", "url"], _schema(spark, _FIRSTS_SCHEMA), earliest, merge_every)


def start_product_image_log(
    spark: SparkSession, docs: DataFrame, out_dir: str, available_now: bool = True, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Log the first place of each product's images in the arriving documents."""
    log = _log(spark, out_dir, merge_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = product_image_entries(batch).groupBy("sku", "url").agg(F.min("order").alias("first"))
        log.write(firsts.select("sku", "url", *[F.col(f"first.{c}").cast("bigint").alias(c) for c in _PLACE]), batch_id)

    return _start(docs, handle, out_dir, "append", available_now)


def read_product_image_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """``sku, doc_id, added, total``: the images that each document was the first
    to hold, in its own order, and how many the product had with it."""
    place = F.struct("item_index", "img_index", "url")
    added = _log(spark, out_dir).current().groupBy("sku", "doc_id").agg(F.sort_array(F.collect_list(place)).alias("added"))
    so_far = Window.partitionBy("sku").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "sku", "doc_id", F.col("added.url").alias("added"), F.sum(F.size("added")).over(so_far).cast("bigint").alias("total")
    )


def read_products(spark: SparkSession, out_dir: str, up_to: int | None = None) -> DataFrame:
    """``sku, images`` as published now, or as of the document ``up_to``."""
    firsts = _log(spark, out_dir).current()
    if up_to is not None:
        firsts = firsts.filter(F.col("doc_id") <= up_to)
    images = firsts.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct(*_PLACE, "url"))).alias("images"))
    return images.select("sku", F.col("images.url").alias("images"))


def product_image_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored documents to the end and return their log."""
    out = scratch_path(spark, "product_image_log")
    _run_to_end(start_product_image_log(spark, stream_table(spark, root, "image_docs"), out))
    return read_product_image_log(spark, out)
