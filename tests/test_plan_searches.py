"""Search work lists: both ways of pairing codes with domains give every pair."""

from skulens.operators import codes as C


def test_plan_searches_paths_agree(spark, monkeypatch):
    codes = spark.createDataFrame([("AB1234", 1), ("cd-5678", 2), ("Ø-99999", 3)], "code string, first_line_id bigint")
    domains = spark.createDataFrame([(1, "shop.example"), (2, "www.store.test")], "priority int, domain string")
    want = sorted((c, d, p, f"site:{d} {c}") for c in ("AB1234", "cd-5678", "Ø-99999") for p, d in ((1, "shop.example"), (2, "www.store.test")))
    inline = sorted(tuple(r) for r in C.plan_searches(codes, domains).collect())
    monkeypatch.setattr(C, "MAX_INLINE_DOMAINS", 1)
    joined = sorted(tuple(r) for r in C.plan_searches(codes, domains).collect())
    assert inline == want
    assert joined == want


def test_plan_searches_without_domains(spark):
    codes = spark.createDataFrame([("AB1234", 1)], "code string, first_line_id bigint")
    domains = spark.createDataFrame([], "priority int, domain string")
    assert C.plan_searches(codes, domains).count() == 0
