"""Writers of the job's text outputs.

Outputs are written in order with a global sort: Spark range-partitions the
rows and names part files in partition order, so reading the part files in
name order gives the file order.  Writers never write over an existing path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote_field(c: Column) -> Column:
    """Minimal quoting of a tab-separated field: only when it holds a tab or a
    quote; quotes are doubled.  Line breaks become one blank, as each row must
    stay one line."""
    c = F.regexp_replace(F.coalesce(c, F.lit("")), "[\r\n]+", " ")
    return F.when(
        c.rlike('[\t"]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(c)


def image_row_text() -> Column:
    """``sku``, ``name`` and ``image`` as one tab-separated line."""
    return F.concat_ws("\t", *[_quote_field(F.col(c)) for c in ("sku", "name", "image")])


def write_lines(df: DataFrame, text: Column, order: list[Column], path: str) -> None:
    """Write one text line per row, in ``order``."""
    df.select(text.alias("value"), *[o.alias(f"_o{i}") for i, o in enumerate(order)]).orderBy(
        *[f"_o{i}" for i in range(len(order))]
    ).select("value").write.mode("errorifexists").text(path)


def write_link_file(links: DataFrame, path: str, order: list[Column]) -> None:
    """``code<TAB>url`` lines, placeholders included."""
    write_lines(links, F.concat_ws("\t", "code", "url"), order, path)


def write_image_row_file(rows: DataFrame, path: str, order: list[Column]) -> None:
    """Header ``SKU<TAB>Name<TAB>Image_URL`` then one row per line, in order."""
    spark = rows.sparkSession
    body = rows.select(
        image_row_text().alias("value"),
        F.lit(1).alias("_h"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    )
    header = spark.createDataFrame([("SKU\tName\tImage_URL",)], "value string").select(
        "value", F.lit(0).alias("_h"), *[F.lit(None).cast(body.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order))]
    )
    header.unionByName(body).orderBy("_h", *[f"_o{i}" for i in range(len(order))]).select("value").write.mode(
        "errorifexists"
    ).text(path)


def write_nested_json(nested: DataFrame, path: str) -> None:
    """One JSON object ``{sku, images}`` per line; codes without images left out."""
    nested.filter(F.size("images") > 0).select("sku", "images").write.mode("errorifexists").json(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)
