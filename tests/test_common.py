"""Numbering and running totals against plain Python over a sorted list."""

import random

from pyspark.sql import functions as F

from skulens.operators.common import with_global_position, with_running_total


def _rows(seed, n):
    rnd = random.Random(seed)
    # Repeated first keys (ties settled by the second key) and some null values.
    return [(rnd.randint(0, 5), f"k{i:04d}", None if rnd.random() < 0.1 else rnd.randint(0, 9)) for i in range(n)]


def test_running_total_matches_sorted_list(spark):
    for seed, n in ((1, 0), (2, 1), (3, 37), (4, 500)):
        rows = _rows(seed, n)
        df = spark.createDataFrame(rows, "a int, b string, v int").repartition(7)
        order = [F.col("a").desc(), F.col("b")]
        got = sorted((r["position"], r["b"], r["total"]) for r in with_running_total(df, order, "v", "position", "total").collect())
        want, total = [], 0
        for i, (a, b, v) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), start=1):
            total += v or 0
            want.append((i, b, total))
        assert [(p, b) for p, b, _ in got] == [(p, b) for p, b, _ in want]
        assert [t for _, _, t in got] == [t for _, _, t in want]


def test_global_position_matches_sorted_list(spark):
    rows = _rows(9, 300)
    df = spark.createDataFrame(rows, "a int, b string, v int").repartition(5)
    got = sorted((r["position"], r["b"]) for r in with_global_position(df, [F.col("a"), F.col("b")]).collect())
    want = [(i, b) for i, (_, b, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])), start=1)]
    assert got == want
