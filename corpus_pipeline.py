"""From raw documents to token ids of a training mix.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the tables.  Its result is stored as Parquet and read
again for the next stage.

Every row is a document of its own, also where ids are null or repeat: it is
judged by its own text, and of exact copies under one id one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.columns import free_name
from skulens.llm.mixing import MIX_SIZE, length_topic, mix_documents, token_count
from skulens.llm.ngram_join import near_duplicates
from skulens.llm.piece_tokens import default_model, encode_texts
from skulens.llm.quality_rules import judge_quality
from skulens.llm.secret_scan import find_secrets, redacted
from skulens.operators.common import materialize
from skulens.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a last column that numbers the
    rows.  Rows are told apart by id and text; the rules judge equal ones alike."""
    judged, row = free_name(docs, "judged"), free_name(docs, "row")
    keyed = docs.withColumn(judged, F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text", "lang").cast("string")))
    kept = judge_quality(keyed, judged).filter("kept").select(judged)
    return keyed.join(kept, judged, "left_semi").select(*docs.columns, F.monotonically_increasing_id().alias(row))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one
    without an id only where the whole group has none.  The last column of
    ``docs`` numbers its rows and goes."""
    row = docs.columns[-1]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    groups = near_duplicates(docs, row).join(docs.select(row, "doc_id"), row)
    kept = groups.groupBy("component_id").agg(first).select(f"first.{row}")
    return docs.join(kept, row, "left_semi").select(docs.columns[:-1])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts blotted out."""
    secrets = free_name(docs, "secrets")
    clean = find_secrets(docs, spans_column=secrets).withColumn("text", redacted(F.col("text"), F.col(secrets)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that gives rare sources, languages and kinds of text more weight;
    ``copies`` says how often it holds each document."""
    tokens, topic, drawn = (free_name(docs, name) for name in ("tokens", "topic", "drawn"))
    sized = docs.withColumn(tokens, token_count("text")).withColumn(topic, length_topic(tokens))
    keyed = sized.withColumn(drawn, F.xxhash64("doc_id", "text"))  # else all without an id are drawn together
    mixed = mix_documents(keyed, ("source", "lang", topic), tokens, drawn, size=MIX_SIZE)
    return mixed.filter("sampled").select(*docs.columns, "copies")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the text they stand for, and how often the
    mix holds them."""
    named = docs.withColumn("_document", F.struct("doc_id", "copies"))
    coded = encode_texts(named, default_model(), "_document")
    return coded.select(
        "_document.doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.col("decoded").alias("text"), "_document.copies"
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mix", draw_mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
