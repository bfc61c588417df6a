"""The log of product images over arriving documents, and merges of change logs."""

import json
import os
import random

import pytest

from skulens.operators.images import upsert_product_images
from skulens.streaming import jobs as S
from skulens.streaming import product_log as P
from skulens.streaming.changelog import ChangeLog

DOCS = "doc_id bigint, path string, body string"


def _documents(n):
    """Documents made up for the test: items of a few products with a few images, some broken."""
    rng = random.Random(5)
    docs = []
    for i in range(n):
        items = [{"sku": rng.choice(["ab-1", "AB-1", "cd-2", "ef-3"]), "images": [f"u{rng.randrange(12)}" for _ in range(rng.randrange(4))]}
                 for _ in range(rng.randrange(4))]
        docs.append((i, f"{i}.json", "[{" if i % 7 == 3 else json.dumps([*items, 5, {"sku": "ab-1", "images": ["", None]}])))
    return docs


def _expected(docs):
    seen, rows = {}, {}
    for doc_id, _, body in sorted(set(docs)):
        for item in json.loads(body) if body != "[{" else []:
            for url in item["images"] if isinstance(item, dict) else []:
                sku = item["sku"].upper()
                if url and url not in seen.setdefault(sku, []):
                    seen[sku].append(url)
                    rows.setdefault((sku, doc_id), []).append(url)
                    rows[sku, doc_id, "total"] = len(seen[sku])
    return {k: (v, rows[*k, "total"]) for k, v in rows.items() if len(k) == 2}


def test_late_and_repeated_documents_with_merges(spark, tmp_path):
    docs = _documents(14)
    arriving = docs + docs[:3]
    random.Random(1).shuffle(arriving)
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (arriving[:8], arriving[8:]):  # the second run goes on where the first stopped
        for row in part:
            spark.createDataFrame([row], DOCS).coalesce(1).write.mode("append").parquet(inbox)
        source = S.stream_files(spark, inbox, spark.createDataFrame([], DOCS).schema)
        S._run_to_end(P.start_product_image_log(spark, source, out, merge_every=3))
    got = {(r.sku, r.doc_id): (r.added, r.total) for r in P.read_product_image_log(spark, out).collect()}
    assert got == _expected(docs)
    assert len(P._log(spark, out).pieces()) <= 5  # of 17 batches
    products = {r.sku: r.images for r in P.read_products(spark, out).collect()}
    assert products == {r.sku: r.images for r in upsert_product_images(spark.createDataFrame(docs, DOCS)).collect()}
    early = {r.sku: r.images for r in P.read_products(spark, out, up_to=6).collect()}
    assert early == {r.sku: r.images for r in upsert_product_images(spark.createDataFrame(docs[:7], DOCS)).collect()}


def test_a_job_that_stops_while_merging_loses_nothing(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "k string, v long").schema
    log = ChangeLog(spark, str(tmp_path / "log"), ["k"], schema, merge_every=2)
    merge = ChangeLog._merge

    def stop(self, first, last):
        # An unfinished merge leaves a folder without the mark of a finished write.
        os.makedirs(f"{self.path}/_merged/from={first}/batch={last}/run=stopped")
        raise RuntimeError("stopped")

    want = {}
    for n in range(9):
        batch = spark.createDataFrame([("a", n), (f"k{n % 3}", n), (f"only{n}", n)], schema)
        gone = batch.v % 4 == 3
        want.update({"a": n, f"k{n % 3}": n, f"only{n}": n})
        if n % 4 == 3:
            want = {k: v for k, v in want.items() if v != n}
            monkeypatch.setattr(ChangeLog, "_merge", stop)
            with pytest.raises(RuntimeError):
                log.write(batch, n, deleted=gone)
            assert dict(map(tuple, log.current().collect())) == want
            monkeypatch.setattr(ChangeLog, "_merge", merge)
        log.write(batch, n, deleted=gone)
        assert dict(map(tuple, log.current().collect())) == want
    assert len(log.pieces()) == 2


def test_no_documents(spark, tmp_path):
    assert P.read_product_image_log(spark, str(tmp_path)).collect() == []
    assert P.read_products(spark, str(tmp_path)).collect() == []
