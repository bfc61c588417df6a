"""An append-only, exactly-once change log keyed by columns.

Batch ``n`` is written to ``<path>/batch=<n>/run=<id>``; a run counts once its
write committed (Spark's ``_SUCCESS`` marker).  A replayed batch whose run
already committed is not written again, and nothing is ever overwritten or
deleted.  Readers take one committed run per batch and, per key, one row: that
of the latest batch, or the one that ranks highest by another rule.  Rows
flagged ``_deleted`` remove their key.

After every MERGE_EVERY batches their changes are merged into one piece under
``<path>/_merged``, after as many such pieces these are merged, and so on.  A
change is rewritten once for each of these levels, and readers open less than
MERGE_EVERY pieces of each level, however many batches arrived.  A batch counts
as written only when its merges are, so a job that stops while merging repeats
them; until then readers use the pieces that are merged already.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

MERGE_EVERY = 10


class ChangeLog:
    """``rank`` says which of a key's rows holds: the one with the greatest value."""

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], schema: StructType,
        rank: Column | None = None, merge_every: int = MERGE_EVERY,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.rank = F.col("batch") if rank is None else rank
        self.merge_every = merge_every

    def _committed(self, pattern: str) -> dict[tuple[int, int], str]:
        """Folders of committed runs by the first and last batch they hold."""
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}/run=*/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
        runs: dict[tuple[int, int], str] = {}
        for folder in sorted((st.getPath().getParent().toString() for st in found), reverse=True):
            first, last = re.search(r"(?:/from=(\d+))?/batch=(\d+)/run=[^/]*$", folder).groups()
            runs[int(first or last), int(last)] = folder
        return runs

    def pieces(self, first: int = 0, last: int | None = None) -> list[str]:
        """The fewest folders that hold every change of the batches from
        ``first`` to ``last`` once."""
        runs = self._committed("batch=*") | self._committed("_merged/from=*/batch=*")
        chosen, following = [], first
        for a, b in sorted(runs, key=lambda ab: (ab[0], -ab[1])):
            if a >= following and (last is None or b <= last):
                chosen.append(runs[a, b])
                following = b + 1
        return chosen

    def write(self, df: DataFrame, batch_id: int, deleted=None) -> None:
        """Write one batch's changed rows (and optional deletes) once."""
        if not self._committed(f"batch={batch_id}"):
            flag = deleted if deleted is not None else F.lit(False)
            out = df.withColumn("_deleted", flag).select(*self.schema.names, "_deleted")
            out.write.mode("errorifexists").parquet(f"{self.path}/batch={batch_id}/run={uuid.uuid4().hex}")
        span = self.merge_every
        while (batch_id + 1) % span == 0:
            self._merge(batch_id + 1 - span, batch_id)
            span *= self.merge_every

    def _merge(self, first: int, last: int) -> None:
        folder = f"_merged/from={first}/batch={last}"
        if self._committed(folder):
            return
        rows = self._latest(self._read(self.pieces(first, last)))
        if first == 0:  # nothing older is left that a delete could remove
            rows = rows.filter(~F.col("_deleted"))
        rows.write.mode("errorifexists").parquet(f"{self.path}/{folder}/run={uuid.uuid4().hex}")

    def _read(self, folders: list[str]) -> DataFrame:
        stored = StructType(self.schema.fields + [StructField("_deleted", BooleanType())])
        if not folders:
            return self.spark.createDataFrame([], stored).withColumn("batch", F.lit(0).cast("long"))
        return self.spark.read.schema(stored).parquet(*folders).withColumn(
            "batch", F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("long")
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        """The row that holds for each key, deletes included (one aggregate)."""
        values = [c for c in self.schema.names if c not in self.keys] + ["_deleted"]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.rank).alias("_v"))
        return latest.select(*self.keys, "_v.*").select(*self.schema.names, "_deleted")

    def read_all(self) -> DataFrame:
        """Every change that no merge has dropped, with its ``batch`` number; for
        merged changes it is the last batch of the merge."""
        return self._read(self.pieces())

    def current(self) -> DataFrame:
        """The row that holds for each key, deletes applied."""
        return self._latest(self.read_all()).filter(~F.col("_deleted")).drop("_deleted")
