"""Automaton search against a look at every code and page; all rows made up."""

import random
import re

import pyarrow as pa
import pytest

from skulens.operators.many_codes import STRETCH, _cut, checked_pairs, containment_search


def clean(text):
    return re.sub("[^a-z0-9]", "", (text or "").lower())


@pytest.mark.parametrize("codes_per_automaton", [10_000, 7])
def test_equals_all_pairs(spark, codes_per_automaton):
    rnd = random.Random(4)
    codes = ["".join(rnd.choices("AB1-", k=rnd.randint(1, 6))) for _ in range(60)] + ["--", "A-B1", "ab1", "AB1"]
    pages = [(i, rnd.choice([None, "http://b1.test/a-B"]), "".join(rnd.choices("ab1 <>-é", k=rnd.randint(0, 60)))) for i in range(50)]
    pages += [(90, "http://a.test/ab1", None), (91, "", "")]
    want = sorted(
        (c, i, clean(c) in clean(url)) for c in set(codes) for i, url, html in pages
        if html is not None and (clean(c) in clean(url) or clean(c) in clean(html))
    )
    found = containment_search(
        spark.createDataFrame([(c,) for c in codes], "code string"),
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), codes_per_automaton,
    )
    assert sorted(map(tuple, found.collect())) == want


def test_codes_longer_than_a_stretch(spark):
    begin = "a1" * STRETCH
    codes = [begin, begin + "x", begin + "y", begin[:STRETCH], "b2", "c3"]
    pages = [(1, "", begin + "x"), (2, begin + "y", "b2"), (3, begin[:STRETCH], ""), (4, "", begin[: STRETCH - 1])]
    found = containment_search(
        spark.createDataFrame([(c,) for c in codes], "code string"), spark.createDataFrame(pages, "page_id long, url string, html string"), 2
    )
    assert sorted(map(tuple, found.collect())) == sorted((c, i, c in url) for c in codes for i, url, html in pages if c in url or c in html)


def test_a_page_sends_only_stretches_that_may_begin_a_code():
    page = pa.RecordBatch.from_pydict({"page_id": [7], "url": ["shopab12cd"], "html": ["x" * 9_000 + "ab1299" + "y" * 9_000 + "zab"]})
    (sent,) = _cut(["ab1", "q"])([page])
    assert sent.to_pylist() == [
        {"page_id": 7, "in_url": True, "head": "ab1", "stretch": "ab12cd"},
        {"page_id": 7, "in_url": False, "head": "ab1", "stretch": "ab1299" + "y" * (STRETCH - 6)},
    ]


def test_no_codes(spark):
    pages = spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string")
    assert containment_search(spark.createDataFrame([], "code string"), pages).count() == 0


def test_a_difference_is_reported(spark):
    rows = spark.createDataFrame([("a", 1, True), ("b", 2, False)], "code string, page_id long, in_url boolean")
    assert checked_pairs(rows, rows).count() == 2
    with pytest.raises(ValueError, match="1 code and page pairs differ"):
        checked_pairs(rows, rows.limit(1))
