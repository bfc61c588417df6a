"""Removal of passages that an earlier document has too, across a whole corpus.

Every run of ``size`` words is named by its anchor, the smallest hash among its
five-word runs, so neighbours mostly share one.  Only runs whose anchor stands
in two documents or more are compared with the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.words import Words, chunks, list_array, mix, sequence_hashes, split_words
from skulens.operators.common import materialize
from skulens.sources.tables import table_path

PASSAGE_WORDS = 13
ANCHOR_WORDS = 5


def _anchors(single: np.ndarray, size: int) -> np.ndarray:
    """The anchor of the passage at each place: the least hash of its
    ANCHOR_WORDS-word runs, cut to 48 bits, as it only picks candidates.  Fewer
    words than a passage has give none."""
    if len(single) < size:
        return np.empty(0, dtype=np.int64)
    least, reach, span = sequence_hashes(single, ANCHOR_WORDS), 1, size - ANCHOR_WORDS + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return (least >> np.uint64(16)).view(np.int64)


def _passages(words: Words, row: int, values: np.ndarray, size: int) -> np.ndarray:
    """Those of the ``values``, one for each place, at which a passage of the text starts."""
    first, end = words.first[row], words.first[row + 1]
    return values[first : max(first, end - size + 1)]


def _list_anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                anchors = _anchors(words.hashes(), size)
                lists = [np.unique(_passages(words, i, anchors, size)) for i in range(len(words))]
                yield pa.RecordBatch.from_arrays([part.column("id"), list_array(lists, pa.int64())], names=["id", "anchors"])

    return run


def _in_own_list(words: Words, values: np.ndarray, lists: pa.ListArray, size: int) -> np.ndarray:
    """The places where a passage of a text starts whose value is in that text's
    list; a null list is empty.  All texts are looked up in one search."""
    owner = np.repeat(np.arange(1, len(words) + 1, dtype=np.uint64), words.counts())
    places = np.flatnonzero(owner[: len(values)] == owner[size - 1 : size - 1 + len(values)])
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    holder = np.repeat(np.arange(1, len(words) + 1, dtype=np.uint64), lengths)
    known = np.sort(lists.flatten().to_numpy().view(np.uint64) ^ mix(holder))
    if not len(known):
        return places[:0]
    keys = values[places].view(np.uint64) ^ mix(owner[places])
    return places[known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys]


def _list_passages(size: int):
    """Hashes of the passages whose anchor is in the row's list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                single = words.hashes()
                passages = sequence_hashes(single, size).view(np.int64)
                at = _in_own_list(words, _anchors(single, size)[: len(passages)], part.column("anchors"), size)
                offsets = np.searchsorted(at, words.first).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(passages[at]))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], names=["id", "passages"])

    return run


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one blank between two."""
    owner = np.repeat(np.arange(len(words)), words.counts())[kept]
    starts, ends = words.starts[kept], words.ends[kept].copy()
    ends[:-1] += owner[:-1] == owner[1:]  # a word takes the blank after it along, unless it is the last
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[(data >= 9) & (data <= 13)] = 32
    sizes = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(words), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside])]
    ).cast(pa.string())


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                passages = sequence_hashes(words.hashes(), size).view(np.int64)
                at = _in_own_list(words, passages, part.column("earlier"), size)
                change = np.zeros(int(words.first[-1]) + 1, dtype=np.int64)
                change[at] += 1
                change[at + size] -= 1
                kept = np.cumsum(change[:-1]) == 0
                total = np.concatenate([[0], np.cumsum(~kept)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts(), pa.int64()), pa.array(np.diff(total), pa.int64()), _joined(words, kept)],
                    names=["id", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = PASSAGE_WORDS
) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row of ``docs``: the text
    without the words that lie in a passage of ``size`` words which a document
    with a smaller id has too, joined by single blanks.

    Passages are judged on the texts as they came, not on what is left of them.
    A null text has no words.  Rows that repeat an id count as one document and
    keep what only they share; a row without an id keeps everything.  Other
    columns are ignored.

    Passages are compared by 64-bit hashes.  No text is compared with another:
    the smallest id of each hash comes from an aggregate, so a passage in a
    third of all documents costs no more than others.
    """
    if size < ANCHOR_WORDS:
        raise ValueError(f"passages have {ANCHOR_WORDS} words or more")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    anchors = texts.filter("id is not null").mapInArrow(_list_anchors(size), "id long, anchors array<long>")
    anchors = anchors.select("id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1").select("anchor")
    candidates = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    candidates, _ = materialize(candidates, "shared-anchors")  # read twice below
    passages = (
        texts.join(candidates, "id", "left").mapInArrow(_list_passages(size), "id long, passages array<long>")
        .select("id", F.explode("passages").alias("passage"))
    )
    first = passages.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    earlier = (
        passages.join(first, "passage").filter("first < id")
        .groupBy("id").agg(F.collect_list("passage").alias("earlier"))
    )
    return (
        texts.join(earlier, "id", "left")
        .mapInArrow(_remove(size), "id long, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_column)
    )


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words it has, how many an earlier document has
    in the same passage, and a digest of the words that are left."""
    left = remove_repeated_passages(spark.read.parquet(table_path(folder, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
