"""Stages of the corpus pipeline on odd rows: ids that are null or repeat, columns of
the stages' own names, and no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skulens.operators.common import materialize


def test_null_and_repeated_ids(spark):
    good = [" ".join(f"{name}{i}" for i in range(12)) for name in ("river", "stone", "cloud", "field")]
    rows = [
        (None, good[0]), (None, good[1]), (None, "too short"),
        (7, good[2]), (7, good[2]), (7, "too short"), (7, good[3]),
        (8, good[1]), (9, good[3]),
    ]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.keep_one_of_each_group):
        docs, _ = materialize(stage(spark, docs, ""), "stage")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    got = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert got == sorted([(None, good[0]), (7, good[2]), (7, good[3]), (8, good[1])], key=str)


@pytest.mark.parametrize("n", [0, 40])
def test_columns_of_any_name_pass_unchanged(spark, n):
    names = ["row", "judged", "secrets", "tokens", "topic", "drawn"]
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.concat(F.lit("word"), F.col("id") * 40 + i)), " ")
    docs = spark.range(n).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"),
        F.lit(0).cast("long").alias("n_chars"), *[F.concat(F.lit(name), "id").alias(name) for name in names],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = materialize(stage(spark, docs, ""), "stage")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names, "copies"]
    got = docs.collect()
    assert bool(got) == bool(n)
    assert all(r[name] == f"{name}{r['doc_id']}" for r in got for name in names)
