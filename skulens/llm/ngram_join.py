"""Near-duplicate documents by a Jaccard join over word shingles.

Shingles are ordered globally, rare ones first, and this order is cut into
fragments.  A pair's overlap is counted in each fragment on its own and summed
over the fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.components import connected_components
from skulens.llm.words import Words, chunks, list_array, mix, sequence_hashes, split_words
from skulens.operators.common import drop_scratch, materialize
from skulens.sources.tables import table_path

FRAGMENTS = 10  # ranges of the global order: shingles of 2 or 3 documents, of 4 to 7, and so on
# While blocks hold more open pairs than this for each of their rows, they are
# first joined through one more member.
PAIRS_PER_ROW = 8
# The first look counts shingles of this share of the space; a document whose
# unshared shingles there already exceed what a partner allows needs no more.
FIRST_LOOK = 0.4


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in ascending order."""
    single = words.hashes(lower=True)
    whole = sequence_hashes(single, size).view(np.int64)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(whole[a : b - size + 1])
        elif b > a:
            yield sequence_hashes(single[a:b], int(b - a)).view(np.int64)
        else:
            yield np.empty(0, dtype=np.int64)


def _profiles(size: int):
    """Maps (id, text) to the size and two check sums of each shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for s in _shingle_sets(split_words(part.column("text")), size):
                    u = s.view(np.uint64)
                    rows.append((len(s), int(u.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(u + np.uint64(1))).view(np.int64)) if len(s) else 0))
                n, a, b = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                    names=["id", "n", "sum", "xor"],
                )

    return run


def _sets(size: int, share: float):
    """Maps (id, text) to the shingles below ``share`` of the hash range."""
    bound = int((share - 0.5) * 2.0**64) if share < 1 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = list(_shingle_sets(split_words(part.column("text")), size))
                if bound is not None:
                    sets = [s[: np.searchsorted(s, bound)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), list_array(sets, pa.int64())], names=["id", "shingles"]
                )

    return run


def _needed(n: str, percent: int) -> Column:
    """Fewest shared shingles that a set of ``n`` needs to have a partner."""
    return F.floor((F.col(n) * percent + 99) / 100)


def _cuts(ordered: str) -> Column:
    """Where each fragment starts in a list of ``(docs, shingle)`` in global order."""
    starts = f"transform(sequence(0, {FRAGMENTS - 1}), i -> size(filter({ordered}, x -> x.docs < shiftleft(2, i))))"
    return F.expr(f"array_append({starts}, size({ordered}))")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``(a, b)`` pairs whose sets are similar enough: partial
    overlaps are counted fragment by fragment, then summed per pair."""
    cut = F.expr(f"transform(sequence(0, {FRAGMENTS - 1}), i -> slice(shingles, cuts[i] + 1, cuts[i + 1] - cuts[i]))")
    pieces = sets.select("id", "n", F.posexplode(cut).alias("fragment", "piece")).filter(F.size("piece") > 0)
    left = pieces.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("piece").alias("piece_a"))
    right = pieces.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("piece").alias("piece_b"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("piece_a", "piece_b")).cast("long").alias("part"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("part").alias("both"))
        .filter(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
        .select("a", "b")
    )


def _may_link(other: str, percent: int) -> Column:
    """Whether two documents that share a shingle can be similar enough if it is
    the first they share: from its places in both orders on, each must have as
    many shared shingles left as the overlap needs.  A pair that links passes at
    its first common shingle, so no link is lost."""
    needed = F.ceil(percent * (F.col("n") + F.col(f"{other}_n")) / (100 + percent))
    left = F.least(F.col("shared") - F.col("at"), F.col(f"{other}_shared") - F.col(f"{other}_at"))
    return left >= needed


def _stars(placed: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of one member of each block with those of other components.  It is
    the member with the fewest shingles of its own, as it resembles the others
    most; each turn picks another of those."""
    own = (F.col("n") - F.col("shared")).alias("own")
    hub = F.min(F.struct(own, F.xxhash64("id", F.lit(turn)).alias("draw"), "id", "n", "shared", "at", "component")).alias("hub")
    hubs = placed.groupBy("shingle").agg(hub).select(
        "shingle", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("id", "n", "shared", "at", "component")]
    )
    return (
        placed.join(hubs, "shingle").filter("component <> hub_component").filter(_may_link("hub", percent))
        .select(F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b")).distinct()
    )


def _open_blocks(blocks: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Rows of the blocks that still hold several components, with the number of
    documents in the block and of pairs between different components that are
    worth a look: those of documents that could link with one of their size."""
    placed = blocks.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    able = F.col("shared") - F.col("at") >= F.ceil(2 * percent * F.col("n") / (100 + percent))
    parts = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("part"), F.count_if(able).alias("able"))
    open_ = parts.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("part").alias("docs"),
        F.expr("(sum(able) * sum(able) - sum(able * able)) div 2").alias("pairs"),
    )
    return placed.join(open_.filter("parts > 1").drop("parts"), "shingle")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    A document's set holds its distinct shingles of ``size`` words, A-Z
    lower-cased; a shorter text is one shingle.  Two documents link when their
    intersection is at least ``percent`` of their union; ``component_id`` is
    the smallest id reachable by links, the document's own included.

    1. Documents with equal sets form a class, and only its smallest id goes on.
    2. A class with too many shingles that no other document has can't have a
       partner and leaves (exact: those shingles count against every partner).
    3. The rest are ordered rare shingles first; partners must share one of
       the first few.  For each such shingle, all its documents are compared
       with the one that has the fewest shingles of its own, which joins large
       groups without comparing all pairs.  This is repeated with other members
       while many documents are still apart and links are found.
    4. Documents that share such a shingle and are still in different
       components are then compared with each other.

    A null or empty text has no shingles and links with nothing.  Every row gets
    a row.  One without an id gets a null component and links with nothing; rows
    that repeat an id count as one document and are expected to repeat its text.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles, _ = materialize(texts.mapInArrow(_profiles(size), "id long, n long, sum long, xor long"), "profiles")
    keys = ["n", "sum", "xor"]
    classes = profiles.filter("n > 0 and id is not null").groupBy(*keys).agg(F.min("id").alias("id"))

    shingles = "id long, shingles array<long>"
    first = texts.mapInArrow(_sets(size, FIRST_LOOK), shingles).select("id", F.explode("shingles").alias("shingle"))
    alone = (
        first.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("id"))
        .filter("docs = 1").groupBy("id").agg(F.count(F.lit(1)).alias("alone"))
    )
    open_ = (
        classes.join(alone, "id", "left")
        .filter(F.col("n") - F.coalesce("alone", F.lit(0)) >= _needed("n", percent))
        .select("id", "n")
    )
    open_, open_path = materialize(open_, "open-classes")
    sets = texts.join(open_.select("id"), "id", "left_semi").mapInArrow(_sets(size, 1), shingles)
    each = sets.select("id", F.explode("shingles").alias("shingle"))
    each, each_path = materialize(each, "shingles")
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    ordered = (
        each.join(common, "shingle")
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("s"))
        .join(open_, "id")
        .withColumn("spare", F.size("s") - _needed("n", percent) + 1)
        .filter("spare > 0")
        .select("id", "n", F.size("s").alias("shared"), _cuts("s").alias("cuts"), F.col("s.shingle").alias("shingles"), F.col("spare").cast("int").alias("spare"))
    )
    ordered, ordered_path = materialize(ordered, "ordered-sets")

    drop_scratch(spark, each_path)

    first_few = F.slice("shingles", F.lit(1), F.col("spare"))
    blocks = ordered.select("id", "n", "shared", F.posexplode(first_few).alias("at", "shingle"))
    placed, links, stale = blocks.withColumn("component", F.col("id")), None, []
    while True:
        stars = _stars(placed, percent, len(stale))
        found, path = materialize(_linked(stars, ordered, percent), "star-links")
        stale.append(path)
        links = found if links is None else links.union(found)
        components = connected_components(links)
        placed, path = materialize(_open_blocks(blocks, components, percent), "open-blocks")
        stale.append(path)
        rows, pairs = placed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("pairs") / F.col("docs")), F.lit(0))).first()
        if pairs <= PAIRS_PER_ROW * rows or found.isEmpty():
            break
    right = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "shared", "at", "component")])
    across = (
        placed.join(right, "shingle").filter("component < other_component").filter(_may_link("other", percent))
        .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    )
    components = connected_components(links.union(_linked(across, ordered, percent)))
    for path in (open_path, ordered_path, *stale):
        drop_scratch(spark, path)

    return (
        profiles.join(classes.withColumnRenamed("id", "smallest"), keys, "left")
        .join(components.withColumnRenamed("node", "smallest"), "smallest", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "smallest", "id")).alias("component_id"),
        )
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near
    duplicates (five words, similarity of 0.75 or more)."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
