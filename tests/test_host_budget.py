"""Hosts chosen from a stream against the best choice; all links are made up."""

import itertools
import random

import pytest

from skulens.streaming.host_budget import read_host_budget, start_host_budget
from skulens.streaming.jobs import _run_to_end, stream_files

SCHEMA = "line_id long, line string"


def carried_by(seed=5):
    """Overlapping sets of codes for twelve hosts."""
    rnd = random.Random(seed)
    return {f"www.h{i}.example": set(rnd.sample(range(4000), rnd.randint(50, 1200))) for i in range(12)}


@pytest.mark.parametrize("most, error, backwards", [(1 << 18, 0, False), (1500, 0.05, True)])
def test_choice_and_estimate(spark, tmp_path, most, error, backwards):
    hosts = carried_by()
    lines = [f"C{code}\thttps://{host}/p/{code}" for host, codes in hosts.items() for code in codes]
    lines += lines[:500] + ["C1\tNOT_FOUND", "no tab"] + [f"C{i}\thttps://market.example/{i}" for i in range(4000)]
    random.Random(1).shuffle(lines)
    if backwards:
        lines.reverse()
    exclude = spark.createDataFrame([("www.market.example",)], "domain string")
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA).schema
    for k in range(2):  # the query stops after the first half and starts again
        spark.createDataFrame(list(enumerate(lines[k::2])), SCHEMA).repartition(3).write.mode("append").parquet(inbox)
        _run_to_end(start_host_budget(spark, stream_files(spark, inbox, schema), exclude, out, most=most))
    got = read_host_budget(spark, out).collect()
    chosen = {r["host"] for r in got}
    covered = len(set().union(*(hosts[h] for h in chosen)))
    best = max(len(set().union(*(hosts[h] for h in five))) for five in itertools.combinations(hosts, 5))
    assert len(got) == len(chosen) == 5
    assert covered >= 0.6 * best
    assert {abs(r["est_covered"] - covered) <= error * covered for r in got} == {True}


def test_no_web_links(spark, tmp_path):
    spark.createDataFrame([(1, "A\tNOT_FOUND")], SCHEMA).write.parquet(str(tmp_path / "in"))
    source = stream_files(spark, str(tmp_path / "in"), spark.createDataFrame([], SCHEMA).schema)
    _run_to_end(start_host_budget(spark, source, spark.createDataFrame([], "domain string"), str(tmp_path / "out")))
    assert read_host_budget(spark, str(tmp_path / "out")).count() == 0
