"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a stretch in which words q apart are equal.  Its equal
part is long enough to hold a whole aligned block of about q/4 to q/2 words, and
that block stands again q words later.  So for each block size, a power of two,
every block is compared with the window in which its copies can start, all
distances at once: the sum of squared differences is a convolution, computed
exactly in a prime field.  Where it is zero, the distance is a period, and the
run is followed from there to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.llm.words import Words, chunks, sequence_hashes, split_words

SHORTEST_RUN = 12  # words; a run also holds its period at least twice

PRIME = 998_244_353  # 119 * 2**23 + 1: has roots of unity for every window used
GENERATOR = 3
# Two more primes below 2**31 and a base for each, for hashes of whole stretches.
STRETCH_PRIMES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_299_709_123))
CELLS = 1 << 20  # window cells that are transformed at a time


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    out = np.ones(max(n, 1), dtype=np.uint64)
    have, step = 1, base % prime
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(step) % np.uint64(prime)
        have, step = have + more, step * step % prime
    return out


@lru_cache(maxsize=64)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half, PRIME)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for x below twice the prime: a negative
    difference wraps to a large number, so the smaller one is right."""
    return np.minimum(x, x - np.uint64(PRIME))


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    p, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_reduced(a + b), (a + p - b) * _twiddles(half, False) % p], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def _restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`."""
    p, half, size = np.uint64(PRIME), 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % p
        rows = np.stack([_reduced(a + b), _reduced(a + p - b)], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % p


class Blocks:
    """Word numbers (below PRIME) of several texts, in which copies of blocks
    are looked for up to ``reach`` words after the end."""

    def __init__(self, ids: np.ndarray, reach: int):
        self.ids = np.concatenate([ids.astype(np.uint64), np.zeros(reach, dtype=np.uint64)])
        self.squares = np.concatenate([[np.uint64(0)], np.cumsum(self.ids * self.ids % np.uint64(PRIME))])

    def matches(self, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """``(block, distance)`` for each of the numbered blocks of ``size``
        words that stands again ``low`` to ``high`` words later.  Modulo the
        prime a sum of squares can be zero by chance, so a match is certain only
        after a look at the words."""
        p, width, found, ids, squares = np.uint64(PRIME), 4 * size, [], self.ids, self.squares
        distances = np.arange(low, high + 1)
        for at in range(0, len(blocks), max(1, CELLS // width)):
            start = blocks[at : at + max(1, CELLS // width)] * size
            window = ids[start[:, None] + low + np.arange(width)]
            block = np.zeros_like(window)
            block[:, -np.arange(size)] = ids[start[:, None] + np.arange(size)]  # reversed, so that the product correlates
            both = _restore(_transform(window) * _transform(block) % p)[:, : len(distances)]
            there = start[:, None] + distances
            own = squares[start + size] - squares[start]
            total = own[:, None] + squares[there + size] - squares[there]
            row, column = np.nonzero(total % p == both * np.uint64(2) % p)
            found.append((start[row] // size, distances[column]))
        blocks, distances = zip(*found, strict=True) if found else ([blocks[:0]], [blocks[:0]])
        return np.concatenate(blocks), np.concatenate(distances)


class Stretches:
    """Tells whether two stretches of words are equal, by two hashes of each."""

    def __init__(self, words: np.ndarray):
        self.parts = []
        for prime, base in STRETCH_PRIMES:
            power = _powers(base, len(words) + 1, prime)
            total = np.cumsum(words % np.uint64(prime) * power[:-1] % np.uint64(prime))
            self.parts.append((np.uint64(prime), power, np.concatenate([[np.uint64(0)], total]) % np.uint64(prime)))

    def equal(self, start: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` on stand again ``distance`` later."""
        same = np.ones(len(start), dtype=bool)
        for p, power, total in self.parts:
            here = (total[start + length] + p - total[start]) % p * power[distance] % p
            same &= here == (total[start + distance + length] + p - total[start + distance]) % p
        return same

    def reach(self, edge: np.ndarray, most: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """How many words right (``step`` 1) or left (-1) of ``edge`` go on being
        equal to those ``distance`` later, at most ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(edge if step > 0 else edge - middle, middle, distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _to_next(values: np.ndarray) -> np.ndarray:
    """How far on each value comes again; more than all places where it doesn't."""
    order = np.argsort(values, kind="stable")
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    out = np.full(len(values), len(values) + 1)
    out[order[again]] = order[again + 1] - order[again]
    return out


def find_runs(words: Words, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of several texts: rows of text, start, length and smallest
    period, in this order; starts count from the text's first word."""
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(words)), words.counts())
    longest = int(words.counts().max(initial=0))
    ids, stretches, found = None, None, []
    size, low, high = 2, 1, 6
    while low <= longest // 2:
        if size <= 4:
            to_next = _to_next(sequence_hashes(hashes, size))
            inner = size
        n = max(0, len(hashes) // size)
        first, last = owner[: n * size : size], owner[size - 1 : n * size : size]
        # A block comes again only if each sequence of two or four words in it does.
        near = np.concatenate([to_next <= high, np.ones(inner - 1, dtype=bool)])[: n * size].reshape(n, size)
        blocks = np.flatnonzero(near[:, : size - inner + 1].all(axis=1) & (first == last))
        if len(blocks):
            if ids is None:
                ids, stretches = Blocks(np.unique(hashes, return_inverse=True)[1], 3 * longest + 16), Stretches(hashes)
            block, q = ids.matches(blocks, size, low, high)
            inside = block * size + q + size <= words.first[first[block] + 1]
            block, q = block[inside], q[inside]
            same = stretches.equal(block * size, np.full(len(block), size), q)
            block, q = block[same], q[same]
            found.append(_follow(block, q, size, first, words.first, stretches, shortest))
        size, low, high = 2 * size, 4 * size - 1, 8 * size - 2
    runs = np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)
    runs = runs[np.lexsort(runs.T[::-1])]  # by text, start, length, then period: the smallest period counts
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[fresh]
    runs[:, 1] -= words.first[runs[:, 0]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _follow(block, q, size, text_of, first, stretches, shortest) -> np.ndarray:
    """Join neighbouring blocks of equal distance and follow each row of them to
    the ends of its run; both lie less than a block away."""
    order = np.lexsort((block, q))
    block, q = block[order], q[order]
    breaks = np.ones(len(block), dtype=bool)
    breaks[1:] = (np.diff(q) != 0) | (np.diff(block) != 1) | (text_of[block[1:]] != text_of[block[:-1]])
    at = np.flatnonzero(breaks)
    count = np.diff(np.append(at, len(block)))
    block, q = block[at], q[at]
    # The equal part of a run always holds this many whole blocks.
    enough = count >= (np.maximum(shortest, 2 * q) - q - size + 1) // size
    block, q, count = block[enough], q[enough], count[enough]
    text, start, end = text_of[block], block * size, (block + count) * size
    end = end + stretches.reach(end, np.minimum(size, first[text + 1] - q - end), q, 1)
    start = start - stretches.reach(start, np.minimum(size, start - first[text]), q, -1)
    length = end + q - start
    return np.column_stack([text, start, length, q])[length >= np.maximum(shortest, 2 * q)]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(shortest: int):
    """Maps (id, text) to the runs of each text and what is left of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                runs = find_runs(words, shortest)
                offsets = np.searchsorted(runs[:, 0], np.arange(len(words) + 1))
                left = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    kept = (text or "").encode().split()
                    if offsets[i] < offsets[i + 1]:
                        change = np.zeros(len(kept) + 1, dtype=np.int64)
                        for _, start, length, period in runs[offsets[i] : offsets[i + 1]]:
                            change[start + period] += 1
                            change[start + length] -= 1
                        kept = [w for w, inside in zip(kept, np.cumsum(change[:-1])) if not inside]
                    left.append(b" ".join(kept))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(left, pa.binary()).cast(pa.string())],
                    names=["id", "runs", "collapsed"],
                )

    return run


def collapse_periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST_RUN
) -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists the stretches of ``shortest`` words or more that hold a
    smallest period at least twice and that no neighbouring word prolongs:
    start (a word number from 0), length and period, by start, then period.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by single blanks.

    Every row is judged on its own, also where ids are null or repeat.  A null
    or empty text has no runs and is left empty.  Other columns are ignored.
    The work on a text of n words grows with n log^2 n, however it repeats.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _collapse(shortest), f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    ).withColumnRenamed("id", id_column)


def run_digest(collapsed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One flat row for each row of :func:`collapse_periodic_runs`: the number
    of runs, the longest one (the first of equals) with its exponent in
    thousandths, and SHA-256 digests of all runs and of the text that is left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.withColumn("_longest", longest).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
