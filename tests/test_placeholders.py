"""Placeholders and match counts on small rows; codes, links and errors are made up."""

from skulens.operators import search as S


def test_placeholders_and_counts(spark):
    codes = spark.createDataFrame([("AB-1", 1), ("CD-2", 2), ("EF-3", 3)], "code string, first_line_id long")
    schema = "code string, rank int, href string, title string, snippet string, error string, site string, fetched_at timestamp"
    hits = spark.createDataFrame(
        [("AB-1", 1, "http://x/ab1", None, None, None, None, None), ("AB-1", 1, "http://x/ab1", None, None, None, None, None),
         ("AB-1", 2, "http://x/", "no", None, None, None, None), ("CD-2", None, None, None, None, "timed out", "s", None)], schema)
    links = spark.createDataFrame([("AB-1", "u"), ("AB-1", "u"), ("ZZ-9", "v")], "code string, url string")
    assert sorted(map(tuple, S.with_placeholders(codes, links, hits).collect())) == [
        ("AB-1", "u", "FOUND"), ("AB-1", "u", "FOUND"), ("CD-2", "ERROR: timed out", "ERROR"), ("EF-3", "NOT_FOUND", "NOT_FOUND")
    ]
    assert sorted(map(tuple, S.link_counts(codes, hits).collect())) == [("AB-1", 2), ("CD-2", 0), ("EF-3", 0)]


def test_broad_links_and_counts_agree_on_failed_searches(spark):
    """Made-up results: a failed search of a code without letters or digits, which
    every result matches, and of one that its title holds."""
    codes = spark.createDataFrame([("--", 1), ("A1", 2), ("B2", 3)], "code string, first_line_id long")
    hits = spark.createDataFrame(
        [("--", None, None, "timeout"), ("A1", None, "about a-1", "cut off"), ("A1", "http://x.test/", None, None), ("B2", None, None, "timeout")],
        "code string, href string, title string, error string",
    ).selectExpr("*", "cast(null as string) as site", "cast(null as string) as snippet", "cast(null as int) as rank", "timestamp'2024-01-01' as fetched_at")
    rows = S.broad_link_file(codes, hits).collect()
    assert sorted((r["code"], r["url"], r["matches"]) for r in rows) == [("--", "", 1), ("A1", "", 1), ("B2", "ERROR: timeout", 0)]
    counted = {r["code"]: r["matches"] for r in S.link_counts(codes, hits).collect()}
    assert counted == {r["code"]: r["matches"] for r in rows}
