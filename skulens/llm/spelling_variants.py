"""Groups of words that differ by one letter, with the usual form of each.

Words one edit apart share their first or their second half, and their letter
counts lie at a squared distance of at most 2.  So the words of two adjacent
lengths that share a half make a block, one matrix product per block gives the
distances of all its pairs, and only pairs that pass are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators.common import bounded_broadcast, materialize
from skulens.sources.tables import table_path

SHORTEST_WORD = 7
LEAST_COUNT = 2
TIMES_MORE = 10  # how many times as frequent as a word its usual form is at least
BLOCK_WORDS = 4096  # larger blocks are cut into tiles, and each pair of tiles is a task's row
STRIPE = 1024  # rows of a block whose distances are computed at a time
LETTERS = 64  # letters are counted by code point modulo this; a shared count loses no pair


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST_WORD) -> DataFrame:
    """``(id, word)`` for every run of Latin letters (A-Z, a-z, U+00C0 to U+00FF)
    of at least ``shortest`` in the whole texts, A-Z lower-cased.  A null text has
    none."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    capitals = "".join(map(chr, range(65, 91)))
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, capitals.lower())).otherwise(F.col("word"))
    return docs.select(id_column, F.explode(runs).alias("word")).withColumn("word", word)


def _pairs_of_block(counts: np.ndarray, tiles: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with a squared distance of at most 2; ``tiles`` keeps those
    of different tiles."""
    norms = np.einsum("ij,ij->i", counts, counts)
    left, right = [], []
    for at in range(0, len(counts), STRIPE):
        part = slice(at, at + STRIPE)
        close = norms[part, None] + norms - 2 * (counts[part] @ counts.T) <= 2
        i, j = np.nonzero(close)
        i += at
        pick = i < j if tiles is None else (i < j) & (tiles[i] != tiles[j])
        left.append(i[pick])
        right.append(j[pick])
    return np.concatenate(left), np.concatenate(right)


def _one_edit(a: np.ndarray, b: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced letter or,
    where ``more`` is set, by one inserted letter; and the place of the first
    difference.  Rows are code points, filled up with zeros."""
    differ = a != b
    first = differ.argmax(axis=1)
    shifted = (a[:, :-1] != b[:, 1:]) & (np.arange(a.shape[1] - 1) >= first[:, None])
    return np.where(more, ~shifted.any(axis=1), differ.sum(axis=1) == 1), first


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps blocks to their near words, each pair in both directions."""
    for batch in batches:
        members = batch.column("members")
        offsets = members.offsets.to_numpy()
        words, n, tile = (members.values.field(k) for k in range(3))
        codes = np.array(words.to_pylist(), dtype=np.str_).view(np.uint32).reshape(len(words), -1)
        codes = np.pad(codes, ((0, 0), (0, 1)))
        lengths = (codes != 0).sum(axis=1)
        cells = np.flatnonzero(codes)
        row = cells // codes.shape[1]
        counts = np.bincount(row * LETTERS + codes.ravel()[cells] % LETTERS, minlength=len(words) * LETTERS)
        counts = counts.reshape(-1, LETTERS).astype(np.float32)
        tile, split = tile.to_numpy(), batch.column("split").to_pylist()
        shorter, second = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shorter", "second"))
        left, right, block = [], [], []
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            i, j = _pairs_of_block(counts[a:b], tile[a:b] if split[k] else None)
            left.append(i + a)
            right.append(j + a)
            block.append(np.full(len(i), k))
        left, right, block = (np.concatenate(x) for x in (left, right, block))
        swap = lengths[left] > lengths[right]
        left, right = np.where(swap, right, left), np.where(swap, left, right)
        fits = lengths[left] == shorter[block]  # two longer words belong to the next block
        left, right, block = left[fits], right[fits], block[fits]
        for at in range(0, len(left), 1 << 18):
            i, j, k = (x[at : at + (1 << 18)] for x in (left, right, block))
            near, first = _one_edit(codes[i], codes[j], lengths[i] != lengths[j])
            near &= ~second[k] | (first < shorter[k] // 2)  # words that share both halves count by the first
            i, j = i[near], j[near]
            both, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
            yield pa.RecordBatch.from_arrays([words.take(both), words.take(other), n.take(other)], names=["word", "near", "near_n"])


def _near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``(word, n)`` one edit apart."""
    halves = ", ".join(
        f"struct({length} as shorter, {second} as second, {side}(word, ({length}) div 2) as half)"
        for length in ("length(word)", "length(word) - 1")
        for second, side in (("false", "left"), ("true", "right"))
    )
    key = ["shorter", "second", "half"]
    keyed = words.selectExpr("word", "n", f"inline(array({halves}))").filter(F.col("shorter") >= shortest)
    # At most one row for each BLOCK_WORDS / 4 words of the table.
    large = keyed.groupBy(*key).count().filter(F.col("count") > BLOCK_WORDS).select(*key, F.ceil(F.col("count") / BLOCK_WORDS).alias("tiles"))
    tiled = (
        keyed.join(bounded_broadcast(large), key, "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles").cast("int") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    blocks = (
        tiled.groupBy(*key, "low", "high").agg(F.collect_list(F.struct("word", "n", "tile")).alias("members"))
        .filter(F.size("members") > 1)
        .select("shorter", "second", F.expr("low < high").alias("split"), "members")
    )
    return blocks.mapInArrow(_near_in_blocks, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word by following ``(word, form)``.  Each
    round doubles the steps taken.  A form is TIMES_MORE times as frequent as its
    word, so there are no circles and few rounds."""
    roots, _ = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined, _ = materialize(roots.join(further, "root", "left"), "spelling-roots")
        if joined.filter("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(
    occurrences: DataFrame, word_column: str = "word", shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT, times: int = TIMES_MORE
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of at
    least ``shortest`` letters that ``occurrences`` holds ``least`` times or more.

    Two words are near if one inserted, deleted or replaced letter tells them
    apart; ``n_near`` counts a word's near words.  Its ``form`` is the most
    frequent of them (the first in code-point order among equals) if that stands
    at least ``times`` as often, else null.  ``root`` is where the forms lead in
    the end, the word itself if it has none.  Nulls and other columns are ignored.

    Blocks are cut into tiles of about BLOCK_WORDS words, so no task holds more
    than two tiles of a half that very many words share.
    """
    words = (
        occurrences.select(F.col(word_column).alias("word")).filter(F.length("word") >= shortest)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    )
    words, _ = materialize(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = _near_words(words, shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    judged, _ = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_spellings(letter_runs(spark.read.parquet(table_path(folder, "documents"))))
