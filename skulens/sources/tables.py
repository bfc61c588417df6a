"""Named parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; a missing path fails with an analysis error.

    A table that is one split of the scan, so at most one split's size, is
    spread over the cores for the per-row work after it.  Any larger table is
    read as it lies.  Filters and column pruning still reach the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.repartition(spark.sparkContext.defaultParallelism) if df.rdd.getNumPartitions() == 1 else df


def site_list(site_lists: DataFrame, name: str) -> DataFrame:
    """One named domain list: ``(priority, domain)``, copies removed."""
    return (
        site_lists.filter(F.col("list_name") == name)
        .select("priority", "domain")
        .distinct()
    )
