"""Samples that follow target shares of source, language and topic at once,
by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators.common import drop_scratch, materialize
from skulens.sources.tables import table_path

# Default targets: each value's share of the tokens to this power, which moves
# weight from frequent values to rare ones; 1 would keep the shares.
EXPONENT = 0.9
# Fitting ends when every share is within this factor of its target.
TOLERANCE = 0.001
MAX_SWEEPS = 50
# Tokens of the training mix as a share of the corpus.
MIX_SIZE = 1.0
_BITS = 1 << 53


def token_count(text: str) -> Column:
    """Words of a text, the unit of the weights; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_topic(tokens: str) -> Column:
    """A topic for corpora without one: the kind of text its length suggests."""
    return F.when(F.col(tokens) < 100, "note").when(F.col(tokens) < 1000, "article").otherwise("long read")


def _targets(cells: DataFrame, margin: str, given: Mapping[str, float] | None) -> DataFrame:
    """Target share of the tokens for each value of one margin."""
    total = F.col("tokens")
    shares = cells.groupBy(margin).agg(F.sum(total).cast("double").alias("tokens")).filter("tokens > 0")
    if given is not None:
        known = F.create_map(*[F.lit(x) for item in given.items() for x in item])
        shares = shares.withColumn("wish", F.coalesce(F.element_at(known, F.col(margin)), F.lit(0.0)))
    else:
        shares = shares.withColumn("wish", F.pow("tokens", F.lit(EXPONENT)))
    whole = shares.agg(F.sum("wish").alias("all"))
    return shares.join(F.broadcast(whole)).select(margin, (F.col("wish") / F.col("all")).alias("target"))


def fitted_cells(
    cells: DataFrame, margins: Sequence[str], targets: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """``cells`` (one row for each combination of the margins, with its
    ``tokens``) with a ``weight``: the share of the sample it should have.

    Each sweep scales the weights to the targets of one margin after the
    other, until all fit.  Targets that the combinations can't meet together
    leave the last sweep's weights.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for m in margins:  # each combination carries its targets, so that no sweep looks them up
        fitted = fitted.join(_targets(cells, m, targets.get(m)).withColumnRenamed("target", f"target{m}"), m)
    fitted, before = materialize(fitted, "fitted-cells")
    for _ in range(MAX_SWEEPS):
        fitted = fitted.withColumn("miss", F.lit(0.0))
        for m in margins:
            now = fitted.groupBy(m).agg(F.sum("weight").alias("now"), F.max(f"target{m}").alias("target"))
            scale = now.select(m, F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("scale"))
            fitted = (
                fitted.join(scale, m)
                .withColumn("weight", F.col("weight") * F.col("scale"))
                .withColumn("miss", F.greatest("miss", F.when(F.col("scale") > 0, F.abs(F.log("scale"))).otherwise(0.0)))
                .drop("scale")
            )
        fitted, path = materialize(fitted, "fitted-cells")
        drop_scratch(fitted.sparkSession, before)
        before = path
        if (fitted.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return fitted.drop("miss", *[f"target{m}" for m in margins])


def mix_documents(
    docs: DataFrame,
    margins: Sequence[str],
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
    targets: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 1,
    size: float | None = None,
) -> DataFrame:
    """``docs`` with ``weight`` (how much of its tokens a document should give
    compared with an even sample), ``probability``, ``sampled`` and ``copies``
    (how often the sample holds the document).

    Tokens are summed for each combination of the ``margins``, the sums are
    fitted to the ``targets`` (shares by value for each margin; by default
    EXPONENT sets them), and each document is wanted in proportion to its
    combination's fitted share over its real one.  ``size`` is the sample's
    share of all tokens.  Where a combination has too few documents for it, all
    are drawn and ``copies`` says how often each is repeated, so a small
    combination takes nothing from the others.  Without a ``size`` the sample
    is the largest one that repeats no document.  The draw depends on the id and ``seed`` alone: a second run draws the same
    documents, and rows that repeat an id are drawn together.

    A null margin is a value of its own, named by an empty string in
    ``targets``; values that given targets leave out get nothing.  Documents
    without tokens have no weight to fit and are always drawn.
    """
    targets = targets or {}
    keys = [f"_{m}" for m in margins]
    keyed = docs.drop("weight", "probability", "sampled", "copies").withColumns(
        {k: F.coalesce(F.col(m).cast("string"), F.lit("")) for k, m in zip(keys, margins, strict=True)}
    )
    cells, _ = materialize(
        keyed.filter(F.col(tokens_column) > 0).groupBy(*keys).agg(F.sum(tokens_column).alias("tokens")), "cells"
    )
    fitted = fitted_cells(cells, keys, {f"_{m}": t for m, t in targets.items()})
    total = cells.agg(F.sum("tokens").alias("all"))
    ratio = fitted.join(F.broadcast(total)).select(*keys, (F.col("weight") * F.col("all") / F.col("tokens")).alias("weight"))
    ratio, _ = materialize(ratio, "cell-weights")
    if size is None:
        most = ratio.agg(F.max("weight").alias("most"))
        chances = ratio.join(F.broadcast(most)).withColumn("_wanted", F.col("weight") / F.col("most")).drop("most")
    else:
        chances = ratio.withColumn("_wanted", F.col("weight") * F.lit(float(size)))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(_BITS)) / F.lit(float(_BITS))
    empty = F.coalesce(F.col(tokens_column), F.lit(0)) <= 0
    return (
        keyed.join(chances, keys, "left")
        .withColumn("weight", F.when(empty, 1.0).otherwise(F.coalesce("weight", F.lit(0.0))))
        .withColumn("_wanted", F.when(empty, 1.0).otherwise(F.coalesce("_wanted", F.lit(0.0))))
        .withColumn("probability", F.least("_wanted", F.lit(1.0)))
        .withColumn("sampled", draw < F.col("probability"))
        .withColumn("copies", F.floor("_wanted") + (draw < F.col("_wanted") - F.floor("_wanted")).cast("long"))
        .drop("_wanted", *keys)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance in a training mix that favours rare
    sources, languages and kinds of text, and how often the mix holds it."""
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", "source", "lang", token_count("text").alias("n_tokens")
    )
    return mix_documents(docs.withColumn("topic", length_topic("n_tokens")), ("source", "lang", "topic"), size=MIX_SIZE)
