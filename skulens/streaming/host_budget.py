"""A few hosts that together carry nearly the most codes, over arriving links.

What is kept is a sample of codes with all their hosts: the codes whose hash lies
below a bound, which falls as codes come, so that never more than SAMPLED_CODES
stay.  A code's hash doesn't depend on when or how often it comes, so neither does
the sample, and earlier lines are never read again.  Greedy choice on the sample
carries at least 63 % of what the best hosts could, less the sample's error, and
the share of the sample that it carries tells how many codes that is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skulens.operators.common import drop_scratch, materialize, scratch_path
from skulens.operators.cover import cover_edges, greedy_cover
from skulens.sources.lines import parse_link_lines
from skulens.sources.tables import read_table, site_list
from skulens.sources.versions import read_in_force, replace_table
from skulens.streaming.jobs import _run_to_end, _start, stream_table

HOSTS = 5
# Where the chosen hosts carry a fiftieth of all codes or more, this many give the
# number of codes within 3 % in 19 of 20 cases.
SAMPLED_CODES = 1 << 18
HASHES = 1 << 63
OLD_SAMPLES = 3  # kept for readers that have begun


def _add(sample: DataFrame, edges: DataFrame, most: int) -> tuple[DataFrame, str]:
    """The sample with the edges of more links, thinned to ``most`` codes, and
    the scratch table that it reads."""
    bound = sample.agg(F.min("bound")).first()[0] or HASHES - 1
    hashed = edges.select("host", "code", F.shiftrightunsigned(F.xxhash64("code"), 1).alias("h")).filter(F.col("h") < bound)
    merged, path = materialize(sample.select("host", "code", "h").union(hashed).distinct(), "host-sample")
    smallest = merged.select("h").distinct().orderBy("h").limit(most + 1).agg(F.count(F.lit(1)), F.max("h")).first()
    if smallest[0] > most:
        bound = smallest[1]
    return merged.filter(F.col("h") < bound).withColumn("bound", F.lit(bound).cast("long")), path


def start_host_budget(
    spark: SparkSession, link_lines: DataFrame, exclude: DataFrame, out_dir: str, available_now: bool = True, most: int = SAMPLED_CODES
) -> StreamingQuery:
    """Keep the sample under ``out_dir`` current.  A batch that is repeated after a
    stop adds nothing, since the sample is a set."""
    address, made = os.path.join(out_dir, "sample"), []
    try:
        read_in_force(spark, address)
    except FileNotFoundError:
        replace_table(spark.createDataFrame([], "host string, code string, h long, bound long"), address)

    def handle(batch: DataFrame, batch_id: int) -> None:
        links = parse_link_lines(batch).filter("parts = 2").select("code", "url", F.col("line_id").alias("pos"))
        sample, path = _add(read_in_force(spark, address), cover_edges(links, exclude)[0], most)
        made.append(replace_table(sample, address))
        drop_scratch(spark, path)
        if len(made) > OLD_SAMPLES:
            drop_scratch(spark, made.pop(0))

    return _start(link_lines, handle, out_dir, "append", available_now)


def read_host_budget(spark: SparkSession, out_dir: str, hosts: int = HOSTS) -> DataFrame:
    """``(host, est_covered)`` for the chosen hosts; the estimate of the codes that
    they carry together is the same on all rows, and exact until the sample is
    thinned for the first time."""
    sample = read_in_force(spark, os.path.join(out_dir, "sample"))
    chosen = greedy_cover(sample.select("host", "code", F.lit(0).alias("pos")), sample.select("code").distinct(), hosts)
    bound = sample.agg(F.min("bound")).first()[0] or HASHES
    carried = chosen.agg(F.max("covered")).first()[0] or 0
    share = 1 if bound == HASHES - 1 else bound / HASHES
    return chosen.select("host", F.lit(round(carried / share)).cast("long").alias("est_covered"))


def host_budget_stream(spark: SparkSession, root: str) -> DataFrame:
    """Five hosts that together carry nearly the most codes of all link lines."""
    out = scratch_path(spark, "host_budget")
    exclude = site_list(read_table(spark, root, "site_lists"), "exclude")
    _run_to_end(start_host_budget(spark, stream_table(spark, root, "link_lines"), exclude, out))
    return read_host_budget(spark, out)
