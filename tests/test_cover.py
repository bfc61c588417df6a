"""Greedy host cover against a plain-Python greedy, and the threshold variant."""

import random

from pyspark.sql import functions as F

from skulens.operators import cover as V
from tests import models


def _edges(spark, edges):
    return spark.createDataFrame(edges, "host string, code string, pos long")


def _random_edges(seed):
    rnd = random.Random(seed)
    hosts = [f"h{i}" for i in range(rnd.randint(3, 25))]
    codes = [f"c{i}" for i in range(rnd.randint(5, 80))]
    edges = set()
    for c in codes:
        for h in rnd.sample(hosts, rnd.randint(1, min(4, len(hosts)))):
            edges.add((h, c, rnd.randint(0, 50)))
    return sorted(edges), codes


def test_greedy_matches_model_on_random_graphs(spark):
    for seed in range(6):
        edges, codes = _random_edges(seed)
        e = _edges(spark, edges).groupBy("host", "code").agg(F.min("pos").alias("pos"))
        universe = spark.createDataFrame([(c,) for c in codes], "code string")
        got = [(r["host"], r["new_codes"]) for r in V.greedy_cover(e, universe).orderBy("round").collect()]
        assert got == models.greedy(edges), seed


def test_ties_go_to_first_seen_and_budget(spark):
    edges = [("b", "x", 1), ("b", "y", 1), ("a", "z", 0), ("a", "w", 0), ("c", "x", 5), ("d", "q", 9)]
    universe = spark.createDataFrame([(c,) for c in "xyzwqv"], "code string")
    rounds = V.greedy_cover(_edges(spark, edges), universe).orderBy("round").collect()
    assert [(r["host"], r["new_codes"], r["covered"], r["universe"]) for r in rounds] == [
        ("a", 2, 2, 6), ("b", 2, 4, 6), ("d", 1, 5, 6)
    ]
    two = V.greedy_cover(_edges(spark, edges), universe, max_rounds=2).collect()
    assert len(two) == 2


def test_cover_edges_exclusion_and_uncovered(spark):
    # Made-up links; the user:pw pair is an invented example of user info in a URL.
    links = spark.createDataFrame(
        [("A1", "https://www.big.example/a", 1), ("A1", "https://shop.example/a", 2), ("B2", "https://big.example/b", 3),
         ("C3", "NOT_FOUND", 4), ("D4", "https://www.big.example/d", 5), ("E5", "http://user:pw@host.example/", 6)],
        "code string, url string, pos long",
    )
    exclude = spark.createDataFrame([("www.big.example",)], "domain string")
    edges, universe = V.cover_edges(links, exclude)
    assert sorted((r["host"], r["code"]) for r in edges.collect()) == [("www.shop.example", "A1"), ("www.user", "E5")]
    assert universe.count() == 5
    un = {r["code"]: (r["first_line_id"], r["reason"]) for r in V.uncovered(links, exclude).collect()}
    assert un == {"B2": (3, "excluded_only"), "C3": (4, "no_link"), "D4": (5, "excluded_only")}


def test_approx_cover_is_a_cover_and_small(spark):
    for seed in range(3):
        edges, codes = _random_edges(100 + seed)
        e = _edges(spark, edges).groupBy("host", "code").agg(F.min("pos").alias("pos"))
        universe = spark.createDataFrame([(c,) for c in codes], "code string")
        rounds = V.approx_greedy_cover(e, universe).collect()
        chosen = {r["host"] for r in rounds}
        carried = {c for h, c, _ in edges}
        covered = {c for h, c, _ in edges if h in chosen}
        assert covered == carried
        assert sum(r["new_codes"] for r in rounds) == len(carried)
        assert len(chosen) <= 2 * len(models.greedy(edges)) + 1


def _assert_greedy(spark, edges, codes, label):
    e = _edges(spark, edges).groupBy("host", "code").agg(F.min("pos").alias("pos"))
    universe = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [(r["host"], r["new_codes"]) for r in V.greedy_cover(e, universe).orderBy("round").collect()]
    assert got == models.greedy(edges), label


def test_small_candidate_windows(spark, monkeypatch):
    for k in (2, 3, 5):
        monkeypatch.setattr(V, "CANDIDATES_PER_PASS", k)
        for seed in (11, 12):
            edges, codes = _random_edges(seed)
            _assert_greedy(spark, edges, codes, (k, seed))


def test_hosts_that_share_most_codes(spark):
    rnd = random.Random(5)
    codes = [f"c{i}" for i in range(400)]
    edges = [(f"h{h}", c, rnd.randint(0, 50)) for h in range(40) for c in codes if rnd.random() < 0.6]
    edges += [(f"only{i}", f"own{i}", 60 + i) for i in range(20)]
    _assert_greedy(spark, edges, codes + [f"own{i}" for i in range(20)], "shared")
