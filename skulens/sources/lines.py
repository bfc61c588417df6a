"""Line files: reading raw text files as ordered lines, and parsing lines.

A line table has ``line_id`` (global file order), ``src_file``, ``line_no``
(1-based within its file) and the text.  "First seen" means smallest
``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skulens.functions.hosts import is_http
from skulens.functions.text import part, split_first, strip

_ROW_BITS = 33


def read_line_files(spark: SparkSession, paths: str | list[str], text_col: str = "line") -> DataFrame:
    """Read text files as one ordered list of lines.

    Files are ordered by path and lines by position in the file.  Each split's
    lines are numbered inside its task (``monotonically_increasing_id`` is
    consecutive within a partition), and split offsets come from a table with
    one row per split, so no file is ever read by a single task as a whole.
    A missing path fails.
    """
    raw = spark.read.text(paths)
    tagged = raw.select(
        F.col("value").alias(text_col),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("src_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("src_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "src_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_goff"),
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_foff"),
    )
    out = tagged.join(F.broadcast(offsets), ["src_file", "_block"]).select(
        (F.col("_goff") + F.col("_mid") - F.col("_first")).alias("line_id"),
        "src_file",
        (F.col("_foff") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        text_col,
    )
    return out


def parse_link_lines(link_lines: DataFrame) -> DataFrame:
    """``CODE<TAB>URL`` lines to ``(line_id, code, url, parts, status)``.

    The line is stripped and split at its first tab; ``parts`` is 1 without a
    tab.  ``status`` is NOT_FOUND, ERROR, HTTP or OTHER, null for one part.
    Extra columns (``src_file``, ``line_no``, ...) are kept.
    """
    s = strip(F.col("line"))
    parts = split_first(s, 2)
    n = F.size(parts)
    url = F.when(n == 2, part(parts, 2))
    status = (
        F.when(n < 2, F.lit(None).cast("string"))
        .when(url == "NOT_FOUND", "NOT_FOUND")
        .when(url.startswith("ERROR:"), "ERROR")
        .when(is_http(url), "HTTP")
        .otherwise("OTHER")
    )
    return (
        link_lines.withColumn("_parts", parts)
        .withColumn("code", part(F.col("_parts"), 1))
        .withColumn("url", F.when(F.size("_parts") == 2, part(F.col("_parts"), 2)))
        .withColumn("parts", F.size("_parts").cast("int"))
        .withColumn("status", status)
        .withColumn("blank", s == "")
        .drop("_parts")
    )


def parse_image_lines(image_lines: DataFrame) -> DataFrame:
    """``SKU<TAB>Name<TAB>Image_URL`` lines to parts.

    Split at the first two tabs (the third part keeps later tabs), strip each
    part; ``name`` is null below 2 parts and ``url`` below 3.  No quote
    handling.  ``header`` marks the ``SKU``/``Name`` header line.
    """
    parts = split_first(F.col("line"), 3)
    return (
        image_lines.withColumn("_parts", parts)
        .withColumn("parts", F.size("_parts").cast("int"))
        .withColumn("sku", strip(part(F.col("_parts"), 1)))
        .withColumn("name", strip(part(F.col("_parts"), 2)))
        .withColumn("url", strip(part(F.col("_parts"), 3)))
        .withColumn("header", F.coalesce((F.col("sku") == "SKU") & (F.col("name") == "Name"), F.lit(False)))
        .drop("_parts")
    )
