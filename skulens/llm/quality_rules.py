"""Quality rules for whole texts: simple counts, and how far a text's mix of
characters and common words lies from that of its language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.words import Words, chunks, mix, sequence_hashes, split_words
from skulens.operators.common import materialize
from skulens.sources.tables import table_path

# Frequent words of each language; together they are the bins of the word histogram.
COMMON_WORDS: Mapping[str, Sequence[str]] = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "with", "it", "as", "was", "on", "be", "by", "this", "are", "from", "or", "at", "an", "a"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch", "es"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "plus", "pas", "au", "sur", "ne"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al", "lo", "como"),
}
# Character classes: white space, lower-case a-z, upper-case A-Z, digits,
# marks of sentences, other ASCII, everything else.
CHARACTER_CLASSES = 7
SYMBOLS = "#*$%&|<>"

# Largest Jensen-Shannon distance (base 2, from 0 to 1) to the language.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.36
# A text is also too far when both of its histograms are past these.
BOTH_DISTANCES = (0.14, 0.27)
# Shorter texts are too small a sample for the histogram in question.
MIN_CHARACTERS = 100
MIN_WORDS = 50


def _class_table() -> np.ndarray:
    table = np.full(256, 5, dtype=np.uint8)
    table[128:192] = 255  # inner bytes of a character
    table[192:] = 6
    for chars, number in ((b"\t\n\v\f\r ", 0), (b".,;:!?'\"()-", 4)):
        table[list(chars)] = number
    table[97:123], table[65:91], table[48:58] = 1, 2, 3
    return table


_CLASS = _class_table()
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _bins() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words in ascending order, and each one's bin."""
    names = sorted({w for words in COMMON_WORDS.values() for w in words})
    hashes = split_words(pa.array([" ".join(names)])).hashes()
    order = np.argsort(hashes)
    return hashes[order], order


def _sums(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between consecutive edges."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return np.diff(total[edges])


def _repeated_words(words: Words, single: np.ndarray, size: int) -> np.ndarray:
    """Per text, the words inside ``size``-word windows that the text has twice or more."""
    n, owner = len(single), np.repeat(np.arange(len(words), dtype=np.uint64), words.counts())
    covered = np.zeros(n + 1, dtype=np.int64)
    if n >= size:
        own = np.flatnonzero(owner[: n - size + 1] == owner[size - 1 :])
        keys = sequence_hashes(single, size)[own] + mix(owner[own] + np.uint64(1))
        order = np.argsort(keys)
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]
        twice = own[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        covered[twice] += 1
        np.subtract.at(covered, twice + size, 1)
    return _sums(np.cumsum(covered[:-1]) > 0, words.first)


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, place = _bins()
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = part.column("text")
            words = split_words(texts)
            n, single = len(words), words.hashes()
            inner = (words.data & 0xC0) == 0x80
            letters = np.concatenate([[0], np.cumsum(~inner)])
            chars = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])
            owner = np.repeat(np.arange(n), words.counts())
            folded = words.hashes(lower=True)
            at = np.minimum(np.searchsorted(known, folded), len(known) - 1)
            bins = np.where(known[at] == folded, place[at], len(known))
            common = np.bincount(owner * (len(known) + 1) + bins, minlength=n * (len(known) + 1))
            kinds = _CLASS[words.data]
            text_of = np.repeat(np.arange(n), np.diff(words.offsets))[~inner]
            classes = np.bincount(text_of * CHARACTER_CLASSES + kinds[~inner], minlength=n * CHARACTER_CLASSES)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (len(x) // n)), pa.array(x, pa.int64()))
                for x in (classes, common)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("lang"),
                    pa.array(words.counts(), pa.int64()),
                    pa.array(np.diff(chars[words.first]), pa.int64()),
                    pa.array(_sums(_SYMBOL[words.data], words.offsets), pa.int64()),
                    pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                    pa.array(_repeated_words(words, single, 5), pa.int64()),
                    *lists,
                ],
                names=["id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"],
            )


def _shares(counts: str) -> Column:
    """A histogram as shares of its sum."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / total)


def _distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two histograms of shares."""

    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _references(measured: DataFrame) -> DataFrame:
    """One row per language: the mean mix of character classes and common words
    of all its texts that are long enough, each text counting alike."""
    usable = measured.filter(
        (F.col("n_words") >= MIN_WORDS) & (F.col("word_chars") >= MIN_CHARACTERS) & F.col("lang").isNotNull()
    )
    means = [
        usable.select("lang", F.posexplode(_shares(name)).alias("bin", "share"))
        .groupBy("lang", "bin").agg(F.avg("share").alias("share"))
        .groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("bin", "share"))), lambda x: x["share"]).alias(f"{name}_of"))
        for name in ("classes", "common")
    ]
    return means[0].join(means[1], "lang")


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance, kept)`` for every row.

    A text fails the base rules with fewer than 10 words, or when over 20 % of
    its words lie in five-word windows that it repeats.  Otherwise it is kept
    unless its histogram of character classes or of common words is too far
    from the mean of its language in ``docs``.  A histogram of too small a text
    is not judged, nor is one without a reference: where the language is null
    or has no text that is long enough.  A null text has no words.  Rows that
    repeat an id are judged each on their own; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    numbers = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured, _ = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
        .mapInArrow(_measure, f"id {kind}, lang string, {numbers}, classes array<long>, common array<long>"),
        "text-measures",
    )
    judged = (
        measured.join(F.broadcast(_references(measured)), "lang", "left")  # one row for each language
        .withColumn("class_distance", F.when(F.col("word_chars") >= MIN_CHARACTERS, _distance(_shares("classes"), F.col("classes_of"))))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS, _distance(_shares("common"), F.col("common_of"))))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )
    classes, common = F.coalesce("class_distance", F.lit(0.0)), F.coalesce("word_distance", F.lit(0.0))
    far = (
        (classes > MAX_CHARACTER_DISTANCE)
        | (common > MAX_WORD_DISTANCE)
        | ((classes > BOTH_DISTANCES[0]) & (common > BOTH_DISTANCES[1]))
    )
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with what each rule counted."""
    return judge_quality(spark.read.parquet(table_path(folder, "documents")))
