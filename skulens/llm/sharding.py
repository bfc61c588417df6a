"""Shards of nearly equal size by histogram sort: exact byte counts below
candidate keys narrow the boundaries down, then rows are exchanged once."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators.common import materialize, with_global_position
from skulens.sources.tables import table_path

SHARDS = 16
# A boundary may miss its exact place by this share of a shard's bytes.
TOLERANCE = 0.001
# The key is 128 bits long; each round looks at the next 12 of them.
_DIGIT = 12
_DIGITS = tuple((word, shift) for word in ("_k1", "_k2") for shift in (52, 40, 28, 16, 4, 0))
_TOP = -(1 << 63)


def _digit(number: int) -> Column:
    """One digit of the key; the last digit of each word has 4 bits."""
    word, shift = _DIGITS[number]
    width = _DIGIT if shift else 4
    return F.shiftrightunsigned(F.col(word).bitwiseXOR(F.lit(_TOP)), shift).bitwiseAND((1 << width) - 1).cast("int")


@dataclass
class _Boundary:
    """Where a shard ends: ``wanted`` bytes lie before it, ``before`` of them
    before the keys that start with ``prefix``."""

    wanted: float
    before: int = 0
    prefix: list[int] = field(default_factory=list)
    open: bool = True

    def key(self) -> tuple[int, int]:
        """The smallest key with the prefix, as two signed words."""
        words = {"_k1": 0, "_k2": 0}
        for (word, shift), digit in zip(_DIGITS, self.prefix, strict=False):
            words[word] |= digit << shift
        return words["_k1"] + _TOP, words["_k2"] + _TOP

    def narrow(self, bins: list[tuple[int, int, int]], slack: float) -> None:
        """Go on with the bin in which the wanted place lies, unless one of its
        edges is near enough or it has a single row."""
        for digit, size, rows in bins:
            if self.before + size >= self.wanted or digit == bins[-1][0]:
                break
            self.before += size
        self.prefix.append(digit)
        early, late = self.wanted - self.before, self.before + size - self.wanted
        if min(early, late) <= slack or rows == 1 or len(self.prefix) == len(_DIGITS):
            self.open = False
            if late < early:
                self.step_over()

    def step_over(self) -> None:
        """Move to the next prefix of the same length."""
        at = len(self.prefix) - 1
        while at >= 0:
            width = _DIGIT if _DIGITS[at][1] else 4
            if self.prefix[at] + 1 < 1 << width:
                self.prefix[at] += 1
                return
            self.prefix[at] = 0
            at -= 1
        self.prefix = [(1 << (_DIGIT if shift else 4)) - 1 for _, shift in _DIGITS]


def _boundaries(keyed: DataFrame, size: str, shards: int, tolerance: float) -> list[tuple[int, int]]:
    total = keyed.agg(F.sum(size)).first()[0] or 0
    each = total / shards
    found = [_Boundary(each * i) for i in range(1, shards)] if total else []
    for level in range(len(_DIGITS)):
        prefixes = sorted({tuple(b.prefix) for b in found if b.open})
        if not prefixes:
            break
        group = F.lit(None).cast("int")
        for number, prefix in enumerate(prefixes):
            inside = F.lit(True)
            for at, digit in enumerate(prefix):
                inside = inside & (_digit(at) == digit)
            group = F.when(inside, F.lit(number)).otherwise(group)
        counts = (
            keyed.withColumn("_group", group).filter("_group is not null")
            .groupBy("_group", _digit(level).alias("_digit")).agg(F.sum(size), F.count(F.lit(1)))
            .collect()  # at most 4096 bins for each open boundary
        )
        bins: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
        for number, digit, amount, rows in sorted(counts):
            bins.setdefault(prefixes[number], []).append((digit, amount, rows))
        for b in found:
            if b.open:
                b.narrow(bins[tuple(b.prefix)], tolerance * each)
    return sorted(b.key() for b in found)


def shard_by_size(
    rows: DataFrame, size_column: str, group_column: str, id_column: str, shards: int = SHARDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place within the
    shard without gaps, so that the sizes of all shards are nearly equal.

    Rows are ordered by a hash of ``group_column``, then by one of
    ``id_column``: equal groups lie together, and only a group on a boundary is
    cut.  Each round sums the sizes of all rows by the next bits of the key
    around every boundary, until one is within ``tolerance`` of a shard's size,
    or a single row is left.  Rows equal in group and id can't be parted.
    A null size counts as 0, and null groups and ids as values of their own.
    An empty table gives an empty table; columns named ``shard`` and ``slot``
    are replaced.
    """
    keyed, _ = materialize(
        rows.drop("shard", "slot")
        .withColumn("_k1", F.xxhash64(group_column))
        .withColumn("_k2", F.xxhash64(F.lit("id"), F.col(id_column)))
        .withColumn("_size", F.coalesce(F.col(size_column), F.lit(0)).cast("long")),
        "keyed-rows",
    )
    shard = F.lit(0)
    for k1, k2 in _boundaries(keyed, "_size", shards, tolerance):
        after = (F.col("_k1") > k1) | ((F.col("_k1") == k1) & (F.col("_k2") >= k2))
        shard = shard + after.cast("int")
    dealt = keyed.withColumn("shard", shard)
    placed = with_global_position(dealt, [F.col("_k1"), F.col("_k2")], "_place")
    before = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (
        placed.join(F.broadcast(before), "shard")  # one row for each shard
        .withColumn("slot", (F.col("_place") - F.col("_first")).cast("long"))
        .drop("_k1", "_k2", "_size", "_place", "_first")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, for 16 shards with nearly the
    same number of bytes, one line end for each text included."""
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return shard_by_size(docs, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
