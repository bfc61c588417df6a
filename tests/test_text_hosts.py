"""Code canonicalisation, text predicates and host rules against Python models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skulens.functions import hosts as H
from skulens.functions.text import clean, contains_word, strip
from skulens.operators.codes import canonicalize_codes, code_filter_report, filter_codes
from tests import models

# Edge rows for code lists (invented codes, dirty on purpose).
RAW_CODES = [
    "  ab 1234 ", "11-22-XL", "a--bcdef", "ABCDEF", "AB CDEF", "12345", "", "AB1234-567-XL", "AB1234-567-S",
    "ab1234-567", "AB1234-567", "Ø-99999", 'XY12/"', "AB\t123456", "\xa0CD123456\x1c", "\r\nEF654321\r",
    "ÄÖÜäöüß", "12 34 56", "x" * 300, "000000", "000000", "  ", "　GH765432 ",
]


def _codes_df(spark, raws):
    return spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "line_id long, raw string")


def test_canonicalize_matches_model(spark):
    got = {r["line_id"]: r.asDict() for r in canonicalize_codes(_codes_df(spark, RAW_CODES)).collect()}
    for i, raw in enumerate(RAW_CODES):
        want = models.canonical(raw)
        row = got[i]
        assert {k: row[k] for k in want} == want, raw


def test_canonicalize_is_idempotent(spark):
    first = canonicalize_codes(_codes_df(spark, RAW_CODES)).select("line_id", F.col("code").alias("raw"))
    again = canonicalize_codes(first).select("line_id", "code")
    assert sorted(again.collect()) == sorted(canonicalize_codes(_codes_df(spark, RAW_CODES)).select("line_id", "code").collect())


def test_filter_codes_first_seen_and_case(spark):
    rows = {r["code"]: r["first_line_id"] for r in filter_codes(_codes_df(spark, RAW_CODES)).collect()}
    assert rows["AB1234-567"] == 7 and rows["ab1234-567"] == 9
    assert "ABCDEF" not in rows and "12345" not in rows and "" not in rows
    assert rows["AB-CDEF"] == 4 and rows["000000"] == 19


def test_filter_codes_is_a_fixpoint(spark):
    once = filter_codes(_codes_df(spark, RAW_CODES)).orderBy("first_line_id")
    relisted = once.select(F.col("first_line_id").alias("line_id"), F.col("code").alias("raw"))
    again = filter_codes(relisted)
    assert sorted(r["code"] for r in again.collect()) == sorted(r["code"] for r in once.collect())


def test_report_laws(spark):
    r = code_filter_report(_codes_df(spark, RAW_CODES)).collect()[0]
    assert r["original"] == len(RAW_CODES)
    assert r["original"] == r["letters_only"] + r["removed_short"] + r["kept"]
    assert r["final_unique"] == filter_codes(_codes_df(spark, RAW_CODES)).count()
    assert r["duplicates"] == r["kept"] - r["final_unique"]


def test_strip_all_unicode_space(spark):
    df = spark.createDataFrame([(models.STRIP + "a b" + models.STRIP,)], "s string")
    assert df.select(strip(F.col("s"))).first()[0] == "a b"


_ALPHABET = st.sampled_from(list("ab1_-.é٣ /xX") + ["é", "٣"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(_ALPHABET, max_size=12), st.text(_ALPHABET, min_size=1, max_size=4)), min_size=1, max_size=30))
def test_boundary_and_clean_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, w string")
    got = df.select(
        contains_word(F.col("t"), F.col("w")).alias("b"), clean(F.col("t")).alias("ct")
    ).collect()
    for (t, w), r in zip(pairs, got):
        assert r["b"] == models.boundary(t, w), (t, w)
        assert r["ct"] == models.clean(t)


# Link URLs with every oddity the host rules must survive (invented hosts; the
# user:pw user info is made up for the test).
URLS = [
    "https://www.a.example/p/1", "http://a.example/x", "HTTP://A.EXAMPLE/x", "https://A.Example:8080/p",
    "http://user:pw@b.example/p", "http:///x", "https://c_d.example/p q|r", "http://[bad", "//e.example/p",
    "ftp://f.example/", "NOT_FOUND", "ERROR: timeout", "https://www.g.example?x=1", "https://h.example#frag",
    "", "https://WWW.I.EXAMPLE/",
]


def test_host_rules_match_model(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string")
    net = H.netloc(F.col("url"))
    got = df.select("url", net.alias("n"), H.strip_www(net).alias("s"), H.count_host(F.col("url"), net).alias("c"),
                    H.cover_host(net).alias("v"), H.gap_host(net).alias("g")).collect()
    for r in got:
        u = r["url"]
        n = models.netloc(u)
        http = u.startswith("http://") or u.startswith("https://")
        assert r["n"] == n
        assert r["s"] == (n.lower()[4:] if n.lower().startswith("www.") else n.lower())
        assert r["c"] == (models.www(n.lower()) if n and http else None)
        assert r["v"] == models.www(n.lower().split(":")[0])
        assert r["g"] == ("" if n == "" else models.www(n.lower()))
