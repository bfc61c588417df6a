"""Small-memory estimates against exact answers on skewed input."""

import random

from pyspark.sql import functions as F

from skulens.operators.codes import approx_distinct_codes
from skulens.operators.links import approx_codes_per_host, approx_host_counts, count_sites
from skulens.sources.lines import parse_link_lines


def _skewed_links(spark, n=60000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        host = "hot.example" if r < 0.33 else f"h{int(rnd.paretovariate(1.2)) % 500}.example"
        code = f"C{rnd.randint(0, 20000):06d}"
        rows.append((i, f"{code}\thttps://{host}/p/{code}"))
    return parse_link_lines(spark.createDataFrame(rows, "line_id long, line string").repartition(8))


def test_heavy_hitters_guarantee(spark):
    links = _skewed_links(spark)
    exact = {r["host"]: r["hits"] for r in count_sites(links).collect()}
    total = sum(exact.values())
    est = {r["host"]: r["est_hits"] for r in approx_host_counts(links).collect()}
    for h, n in exact.items():
        if n >= 0.01 * total:
            assert h in est and abs(est[h] - n) <= 0.01 * total
        if n < 0.005 * total:
            assert h not in est


def test_codes_per_host_estimates(spark):
    links = _skewed_links(spark)
    edges = links.filter(F.col("status") == "HTTP").select("code", F.regexp_extract("url", "//([^/]*)", 1).alias("h"))
    exact = {("www." + r["h"]): r["n"] for r in edges.groupBy("h").agg(F.count_distinct("code").alias("n")).collect()}
    got = {r["host"]: r["est_codes"] for r in approx_codes_per_host(links).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        if n < 100:
            assert got[h] == n
        else:
            assert abs(got[h] - n) <= 0.05 * n


def test_distinct_codes_estimate(spark):
    rows = [(i, f"AB{(i * 7919) % 50000:06d}") for i in range(120000)]
    df = spark.createDataFrame(rows, "line_id long, raw string")
    r = approx_distinct_codes(df).collect()[0]
    assert r["rows"] == 120000
    assert abs(r["distinct_codes"] - 50000) <= 0.05 * 50000
