"""Near-duplicate vectors through a neighbour graph that improves itself.

NN-descent: a neighbour of a neighbour is likely a neighbour.  The graph starts
from vectors that lie close to each other in a few random orders; each round
compares the neighbours of every vector with each other and keeps the best.
Equal vectors go through the search as one.

Links above the threshold join groups.  A list that holds links only may have
had no room for more, so the groups of such vectors search again, for
neighbours outside their own group, until no list is full of links.  Within a
group all vectors are compared, so the counts of links are exact there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.components import connected_components
from skulens.operators.common import materialize
from skulens.sources.tables import table_path

NEIGHBOURS = 6  # length of a vector's list while the graph is refined
ORDERS = 6  # random orders that the graph starts from
STRETCH = 256  # vectors of an order that are compared with each other
BITS = 24  # random planes whose sides make the order
MAX_ROUNDS = 6
# A round ends the refinement when it adds links above the threshold for fewer
# vectors than this share of all.
LEAST_GAIN = 0.001
BLOCK = 512  # vectors of a group that are compared as one matrix

_PAIR = "a long, b long, likeness double"


def _unit(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Vectors of length 1 as packed doubles; those that link with nothing leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for v in batch.column("vector").to_pylist():
                x = np.array(v if v and None not in v else [np.nan], dtype=np.float64)
                scale = np.abs(x).max()
                if np.isfinite(scale) and scale > 0:
                    x = x / scale
                    packed.append((x / np.sqrt(x @ x)).tobytes())
                else:
                    packed.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], names=["id", "label", "unit"]
            )

    rows = vectors.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector")
    )
    return rows.mapInArrow(run, "id long, label string, unit binary").filter("unit is not null")


def _matrix(units: pd.Series | list[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(u) for u in units])


def _best(ids: np.ndarray, groups: np.ndarray, likeness: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` most similar vectors of other groups for each row of a
    square matrix."""
    likeness[groups[:, None] == groups] = -2
    count = min(count, len(ids) - 1)
    if count < 1:
        return pd.DataFrame({"a": ids[:0], "b": ids[:0], "likeness": likeness[:0, 0]})
    near = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    best = pd.DataFrame(
        {"a": np.repeat(ids, count), "b": ids[near].ravel(), "likeness": np.take_along_axis(likeness, near, axis=1).ravel()}
    )
    return best[best["likeness"] > -2]


def _first_graph(units: DataFrame, number: int, grouped: bool) -> DataFrame:
    """Neighbours within stretches of one random order.  Vectors are sorted by
    the sides of random planes they lie on; ties are cut like other rows.  Of a
    group that is ``grouped`` already, one vector stands for those on the same
    sides, another one in each order, so that a large group fills no stretch."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            places = np.zeros(len(rows), dtype=np.int64)
            sizes = rows["unit"].str.len().to_numpy()
            for size in np.unique(sizes):
                x = _matrix(rows["unit"][sizes == size])
                planes = np.random.default_rng(number).standard_normal((x.shape[1], BITS))
                places[sizes == size] = (x @ planes > 0) @ (1 << np.arange(BITS))
            yield rows.assign(place=places)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), STRETCH):
                for _, part in rows.iloc[start : start + STRETCH].groupby(["label", rows["unit"].str.len()]):
                    x = _matrix(part["unit"])
                    yield _best(part["id"].to_numpy(), part["component"].to_numpy(), x @ x.T, NEIGHBOURS)

    columns = units.select("id", "label", "unit", "component")
    placed = columns.mapInPandas(place, "id long, label string, unit binary, component long, place long")
    if grouped:
        one = F.min(F.struct(F.xxhash64(F.lit(number), "id").alias("turn"), "id", "unit")).alias("one")
        placed = placed.groupBy("label", "component", "place").agg(one).select("one.id", "label", "one.unit", "component", "place")
    ordered = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    return ordered.mapInPandas(compare, _PAIR)


def _shortened(pairs: DataFrame) -> DataFrame:
    """Each vector's best neighbours: a list holds NEIGHBOURS at most."""
    lists = pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness")).groupBy("a").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("likeness", "b")), False), 1, NEIGHBOURS).alias("near")
    )
    return lists.select("a", F.explode("near").alias("x")).select("a", "x.b", "x.likeness")


def _neighbours_of_neighbours(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Compare the vectors on each list with each other and with its owner."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for members in rows["members"]:
                ids, groups = np.array([m["id"] for m in members]), np.array([m["component"] for m in members])
                x = _matrix([m["unit"] for m in members])
                found.append(_best(ids, groups, x @ x.T, NEIGHBOURS))
            if found:
                yield pd.concat(found)

    ends = graph.select("a", F.col("b").alias("id")).union(graph.select("a", "a").distinct())
    member = F.struct("id", "unit", "component")
    gathered = ends.join(units.select("id", "unit", "component"), "id").groupBy("a").agg(F.collect_list(member).alias("members"))
    return gathered.select("members").mapInPandas(compare, _PAIR)


def _neighbours(units: DataFrame, threshold: float, grouped: bool) -> DataFrame:
    """The best neighbours of every vector outside its ``component``."""
    start = _first_graph(units, 0, grouped)
    for number in range(1, ORDERS):
        start = start.union(_first_graph(units, number, grouped))
    graph, _ = materialize(_shortened(start), "neighbours")
    total, linked = units.count(), graph.filter(F.col("likeness") >= threshold).count()
    for _ in range(MAX_ROUNDS):
        graph, _ = materialize(_shortened(graph.union(_neighbours_of_neighbours(graph, units))), "neighbours")
        before, linked = linked, graph.filter(F.col("likeness") >= threshold).count()
        if linked - before <= LEAST_GAIN * total:
            break
    return graph


def _groups(units: DataFrame, threshold: float) -> DataFrame:
    """``(id, component)`` of the vectors that have a link."""
    searching, links, groups = units.withColumn("component", F.col("id")), None, None
    while True:
        found = _neighbours(searching, threshold, links is not None).filter(F.col("likeness") >= threshold)
        links = found.select("a", "b") if links is None else links.union(found.select("a", "b"))
        groups = connected_components(links).withColumnRenamed("node", "id")
        full = found.groupBy("a").agg(F.count(F.lit(1)).alias("links")).filter(F.col("links") >= NEIGHBOURS)
        crowded = full.select(F.col("a").alias("id")).join(groups, "id").select("component").distinct()
        searching, _ = materialize(units.join(groups.join(crowded, "component"), "id"), "crowded-vectors")
        # A group that is alone under its label has nothing left to find.
        if searching.groupBy("label").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").isEmpty():
            return groups


def _count_links(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """For every member of a group, how many rows with another vector of it are
    similar enough.
    Groups are cut into blocks, and pairs of blocks are compared as matrices
    that give counts only."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for left, right in zip(rows["left"], rows["right"], strict=True):
                ids = np.array([m["id"] for m in left])
                others, copies = np.array([m["id"] for m in right]), np.array([m["copies"] for m in right])
                close = _matrix([m["unit"] for m in left]) @ _matrix([m["unit"] for m in right]).T >= threshold
                yield pd.DataFrame({"id": ids, "links": (close & (ids[:, None] != others)) @ copies})

    members = units.join(groups, "id")
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    cut = (
        members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .groupBy("component", "block").agg(F.collect_list(F.struct("id", "unit", "copies")).alias("members"))
    )
    cut, _ = materialize(cut, "vector-blocks")
    left = cut.select("component", F.col("members").alias("left"))
    right = cut.select("component", F.col("members").alias("right"))
    return left.join(right, "component").select("left", "right").mapInPandas(compare, "id long, links long").groupBy("id").agg(
        F.sum("links").alias("others")
    )


def linked_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", threshold: float = 0.93
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of one label link when their cosine is at least ``threshold``.
    ``n_links`` counts the others that a vector links with, ``component_id`` is
    the smallest id reachable by links, and the vector with that id is kept.
    All links are real; the graph may miss some, which :func:`recall` measures.

    Vectors that are null, zero, or hold a null or a number that isn't finite
    link with nothing, nor does one without a label or with another length.
    Equal vectors link like others.  Ids must not repeat; a null id is a row of
    its own.  Other columns are ignored.
    """
    units, _ = materialize(_unit(vectors, id_column, vector_column, label_column), "unit-vectors")
    same = ["label", "unit"]
    distinct, _ = materialize(units.groupBy(*same).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    groups = _groups(distinct, threshold)
    judged = distinct.join(groups, "id", "left").join(_count_links(distinct, groups, threshold), "id", "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    links, _ = materialize(units.join(judged, same).select("id", "n_links", "component"), "vector-links")
    rows = vectors.select(F.col(id_column).cast("long").alias("id")).join(links, "id", "left")
    component = F.coalesce("component", "id")
    return rows.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def recall(vectors: DataFrame, found: DataFrame, every: int = 100, threshold: float = 0.93) -> float:
    """Share of the links of each ``every``-th vector that ``found`` counts,
    against comparing these vectors with all rows (``vec_id``, ``embedding`` and
    ``label``)."""
    units, _ = materialize(_unit(vectors, "vec_id", "embedding", "label"), "unit-vectors")
    asked = units.filter(F.col("id") % every == 0).groupBy("label").agg(F.collect_list(F.struct("id", "unit")).alias("asked"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for asked_, part in zip(rows["asked"], rows["part"], strict=True):
                ids, others = np.array([m["id"] for m in asked_]), np.array([m["id"] for m in part])
                close = _matrix([m["unit"] for m in asked_]) @ _matrix([m["unit"] for m in part]).T >= threshold
                yield pd.DataFrame({"id": ids, "links": (close & (ids[:, None] != others)).sum(axis=1)})

    parts = units.groupBy("label", F.pmod(F.xxhash64("id"), F.lit(64)).alias("p")).agg(F.collect_list(F.struct("id", "unit")).alias("part"))
    real = parts.join(asked, "label").select("asked", "part").mapInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    both = real.join(found.select(F.col("vec_id").alias("id"), "n_links"), "id").agg(F.sum("links"), F.sum("n_links")).first()
    return both[1] / both[0] if both[0] else 1.0


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector's number of near duplicates under its label, their
    group, and which one of the group to keep."""
    return linked_vectors(spark.read.parquet(table_path(folder, "embeddings")))
