"""Operators on whole tables: shards, mixes, vectors and components."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skulens.llm.components import connected_components
from skulens.llm.embedding_dedup import linked_vectors, recall
from skulens.llm.mixing import mix_documents
from skulens.llm.sharding import document_shards, shard_by_size


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (7, 7), (200, 201), (200, 201)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_shards_have_equal_sizes_and_gapless_slots(spark, data_root):
    rows = document_shards(spark, os.path.join(data_root, "sf0.1")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16))
    assert sizes.max() - sizes.min() <= 2 * (0.001 * sizes.mean() + rows["size"].max())
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, 10, "copy" if i % 2 else f"t{i}", 5) for i in range(1000)] + [(None, None, None, 5)]
    got = shard_by_size(spark.createDataFrame(rows, "id long, size long, text string, shard int"), "size", "text", "id", shards=4).toPandas()
    assert len(got) == 1001
    assert got.groupby("shard")["size"].sum().between(2400, 2600).all()
    assert shard_by_size(spark.createDataFrame([], "id long, size long, text string"), "size", "text", "id").count() == 0


def test_mix_meets_all_targets(spark):
    rows = [(i, "web" if i % 5 else None, "en" if i % 3 else "de", 10) for i in range(6000)] + [(9000, "web", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {"source": {"web": 0.5, "": 0.5}, "lang": {"en": 0.25, "de": 0.75}}
    mixed = mix_documents(docs, ("source", "lang"), targets=targets).toPandas()
    assert len(mixed) == len(rows) and mixed["probability"].max() == pytest.approx(1.0)
    for column, shares in targets.items():
        expected = (mixed["probability"] * mixed["n_tokens"]).groupby(mixed[column].fillna("")).sum()
        drawn = mixed[mixed["sampled"]].groupby(mixed[column].fillna(""))["n_tokens"].sum()
        for value, share in shares.items():
            assert expected[value] / expected.sum() == pytest.approx(share, abs=0.002)
            assert drawn[value] / drawn.sum() == pytest.approx(share, abs=0.05)
    assert mixed.set_index("doc_id").loc[9000, "sampled"]
    again = mix_documents(docs.repartition(7), ("source", "lang"), targets=targets).filter("sampled").count()
    assert again == mixed["sampled"].sum()


def test_a_small_combination_takes_nothing_from_the_others(spark):
    rows = [(i, "web", "en", 1000) for i in range(2000)] + [(9000, "letters", "la", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {"source": {"web": 0.99, "letters": 0.01}, "lang": {"en": 0.99, "la": 0.01}}
    mixed = mix_documents(docs, ("source", "lang"), targets=targets, size=1.0).toPandas().set_index("doc_id")
    assert mixed["sampled"].mean() > 0.97 and (mixed["sampled"] == (mixed["copies"] > 0)).all()
    tokens = mixed["copies"] * mixed["n_tokens"]
    assert tokens.sum() == pytest.approx(2_000_020, rel=0.02)
    assert tokens[9000] / tokens.sum() == pytest.approx(0.01, rel=0.05)


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((60, 16))
    near = np.repeat(centres, 12, axis=0) + random.standard_normal((720, 16)) * 0.08
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(near)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] + [1.0] * 15, 1), (1004, rows[0][1], None), (1005, rows[0][1], 0), (1006, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = linked_vectors(vectors).cache()
    got = {r["vec_id"]: r for r in found.collect()}
    good = [r for r in rows + odd if r[0] < 1000 or r[0] == 1005]
    x = np.array([v for _, v, _ in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([label for *_, label in good])
    close = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    real = dict(zip([i for i, *_ in good], close.sum(axis=1), strict=True))
    assert all(got[i]["n_links"] <= n for i, n in real.items())
    assert sum(got[i]["n_links"] for i in real) >= 0.9 * close.sum()
    assert recall(vectors, found, every=10) >= 0.9
    for i in (1000, 1001, 1002, 1003, 1004, 1006):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert found.filter(F.col("n_links") > 0).count() > 0


def test_tight_groups_keep_their_links_with_each_other(spark):
    random = np.random.default_rng(3)
    first = np.eye(16)[0]
    second = 0.95 * first + np.sqrt(1 - 0.95**2) * np.eye(16)[1]
    near = np.repeat([first, second], 10, axis=0) + random.standard_normal((20, 16)) * 0.002
    same = [(100 + i, [1.0] * 16, 2) for i in range(600)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(near)] + same
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (19, 0) for i in range(20)} | {i: (599, 100) for i in range(100, 700)}
