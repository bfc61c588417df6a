"""A table that is replaced in place while others read it.

Its address holds one numbered folder for each version.  A version counts once it
is complete and carries a mark, a single empty file; readers take the highest
marked one.  So they find the old table or the new one, also when a writer is
killed: what it leaves has no mark, and the next writer takes a higher number.
Old versions stay for readers that have begun; delete them by age.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

MARK = "_IN_FORCE"
_VERSION = re.compile(r"version-(\d{10})$")


def _path(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, address: str) -> dict[int, bool]:
    """Each version's number, and whether it is marked."""
    fs, path = _path(spark, address)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    numbers = {int(m[1]): name for name in names if (m := _VERSION.match(name))}
    return {n: fs.exists(_path(spark, os.path.join(address, name, MARK))[1]) for n, name in numbers.items()}


def replace_table(df: DataFrame, address: str) -> str:
    """Put ``df`` in force at ``address``, and return its version's folder.  It may read the table that is in force
    there.  Of two writers at a time, one fails where both take the same number."""
    spark = df.sparkSession
    number = max(_versions(spark, address), default=0) + 1
    folder = os.path.join(address, f"version-{number:010d}")
    df.write.mode("errorifexists").parquet(folder)
    fs, mark = _path(spark, os.path.join(folder, MARK))
    if not fs.createNewFile(mark):
        raise FileExistsError(f"{folder} was put in force by another writer")
    return folder


def read_in_force(spark: SparkSession, address: str) -> DataFrame:
    """The table in force at ``address``."""
    marked = [n for n, is_marked in _versions(spark, address).items() if is_marked]
    if not marked:
        raise FileNotFoundError(f"no table is in force at {address}")
    return spark.read.parquet(os.path.join(address, f"version-{max(marked):010d}"))
