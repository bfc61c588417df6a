"""Helpers shared by operators: size-checked broadcast, global positions,
and the shared folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest number of rows a side may have to be broadcast on purpose.
BROADCAST_MAX_ROWS = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits

def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are left to
    the planner (sort-merge or AQE's runtime broadcast switch).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _stored_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows cut into sorted ranges of a total order, with the range's number
    ``_pid`` and the place ``_idx`` in it (from 1).

    The ranges are stored once in the shared checkpoint folder: what is counted
    per range and the rows themselves must come from the same cut, and sampling
    the bounds a second time could give another.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1) + 1)
        .drop("_mid")
    )
    return materialize(ranged, "ranges")[0]


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order, without one task: the
    place in the row's range plus the number of rows in earlier ranges, which
    comes from a table with one row for each range.  ``order`` must be a total
    order."""
    ranges = _stored_ranges(df, order)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    out = ranges.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_idx"))
    return out.drop("_pid", "_idx", "_off")


def with_running_total(
    df: DataFrame, order: Sequence[Column], value: str, position: str = "position", total: str = "total"
) -> DataFrame:
    """Add the 1-based place of each row in a total order and the running sum
    of ``value`` up to and including it (null values count as 0), without
    gathering rows in one task: each range is summed on its own, and its
    offsets (rows and sum of earlier ranges) come from a table with one row for
    each range."""
    ranges = _stored_ranges(df, order).withColumn("_x", F.coalesce(F.col(value), F.lit(0)))
    w = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_v"))
        .select(
            "_pid",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
            F.coalesce(F.sum("_v").over(before), F.lit(0)).alias("_ov"),
        )
    )
    out = ranges.withColumn("_s", F.sum("_x").over(w)).join(F.broadcast(offsets), "_pid")
    return out.withColumn(position, F.col("_on") + F.col("_idx")).withColumn(
        total, (F.col("_ov") + F.col("_s")).cast("bigint")
    ).drop("_pid", "_idx", "_x", "_s", "_on", "_ov")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one.  Only a local-mode session without either, such as a
    test session, gets a private folder, since there every task shares one
    disk; a cluster session without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="skulens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read
    it back: one job, the lineage is cut, and the table survives the loss of
    any executor.  Returns the table and its path."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`materialize` wrote earlier in the same job."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hp, True)
