"""Readers for inputs stored as files rather than tables: nested image
documents kept one JSON document per file, and image sizes measured from the
image files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators.common import with_global_position


def read_json_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file: ``doc_id`` (1-based, in path order), ``path``, ``body``.

    Each file is read whole as one document, so a cut-off or malformed file
    stays one bad document instead of failing the read; parse with
    :func:`skulens.sources.docs.image_doc_items`.  Numbering is distributed.
    A missing path fails.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    numbered = with_global_position(raw, [F.col("path")], "doc_id")
    return numbered.select(F.col("doc_id").cast("bigint"), "path", "body")


def read_image_sizes(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Natural sizes of image files: ``src``, ``width``, ``height``, ``measured_at``.

    Uses Spark's image source, which decodes each file in its task.  A file
    that cannot be decoded keeps its row with null sizes (a failed
    measurement); ``measured_at`` is the file's modification time.
    """
    images = spark.read.format("image").option("dropInvalid", False).load(paths)
    ok = F.col("image.width") >= 0
    return images.select(
        F.col("image.origin").alias("src"),
        F.when(ok, F.col("image.width")).cast("int").alias("width"),
        F.when(ok, F.col("image.height")).cast("int").alias("height"),
        F.col("_metadata.file_modification_time").alias("measured_at"),
    )
