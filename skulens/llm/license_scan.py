"""License notices in texts, also where a few characters are wrong.

A notice that may have k wrong characters is cut into k + 1 pieces: k errors
can't touch all of them, so one stands in the text unchanged.  All pieces of all
notices are looked for in one pass, and a match with bounded errors is tried only
around those found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.words import chunks
from skulens.sources.tables import table_path


class Notice(NamedTuple):
    """A license's ``label``, a ``text`` that names it, and the words in it that
    tell it from other licenses, which must be right."""

    label: str
    text: str
    distinctive: tuple[str, ...] = ()


# Short forms in which texts name their license, in lower case, words only.
SHORT_FORMS = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("2",)),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = SHORT_FORMS + (
    Notice("agpl", "gnu affero general public license", ("gnu",)),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("cc-by", "creative commons attribution 4 0 international", ("attribution", "4")),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0 universal", ("cc0",)),
    Notice("gpl", "gnu general public license", ("gnu",)),
    Notice("lgpl", "gnu lesser general public license", ("gnu",)),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("mpl-2", "mozilla public license version 2", ("2",)),
    Notice("unlicense", "free and unencumbered software"),
)
LETTERS_PER_ERROR = 10  # a notice may have one wrong character for each so many,
MOST_ERRORS = 3  # and no more than these: the time of a match grows steeply with them


def errors_allowed(text: str) -> int:
    return min(len(text) // LETTERS_PER_ERROR, MOST_ERRORS)


_SEPARATE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Place(NamedTuple):
    start: int  # characters in the text of words
    end: int
    errors: int


class NoticeFinder:
    def __init__(self, notices: Sequence[Notice]):
        self.notices, self.patterns, seeds = notices, [], {}
        for number, notice in enumerate(notices):
            padded, errors = f" {notice.text} ", errors_allowed(notice.text)
            self.patterns.append((regex.compile(f"(?b)(?:{regex.escape(padded, literal_spaces=True)}){{e<={errors}}}"), len(padded), errors))
            cuts = [len(padded) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(padded[a:b], []).append((number, b))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, uses)
        self.seeds.make_automaton()

    def places(self, text: str) -> dict[int, set[Place]]:
        """Where each notice may stand in a text of words: for every piece, the
        best match in the stretch that the notice would take there."""
        found: dict[int, set[Place]] = {}
        for last, uses in self.seeds.iter(text):
            for number, reach in uses:
                pattern, length, errors = self.patterns[number]
                start = last + 1 - reach
                m = pattern.search(text, max(0, start - errors), start + length + errors)
                if m and set(self.notices[number].distinctive) <= set(m.group().split()):
                    found.setdefault(number, set()).add(Place(m.start(), m.end(), sum(m.fuzzy_counts)))
        return found

    def find(self, text: str) -> tuple[int, list[tuple]]:
        """The number of words, and ``(label, notice, first_word, last_word,
        errors)`` of each notice found, in text order."""
        words = text.encode().translate(_SEPARATE).split()
        line = f" {b' '.join(words).decode()} "
        kept = []
        for number, places in (self.places(line) if words else {}).items():
            best: list[Place] = []
            for p in sorted(places):
                if best and p.errors and p.start < best[-1].end - 1:  # overlaps: the one with fewer errors counts
                    if p.errors >= best[-1].errors:
                        continue
                    best.pop()
                elif best and best[-1].errors and p.start < best[-1].end - 1:
                    best.pop()
                best.append(p)
            kept += [(p, number) for p in best]
        out, word, at = [], -1, 0
        for p, number in sorted(kept):
            first = p.start + (line[p.start] == " ")
            word, at = word + line.count(" ", at, first), first
            last = word + line.count(" ", first, p.end - (line[p.end - 1] == " "))
            out.append((self.notices[number].label, self.notices[number].text, word, last, p.errors))
        return len(words), out


FOUND = "array<struct<label: string, notice: string, first_word: long, last_word: long, errors: int>>"
_FOUND = pa.list_(
    pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())])
)


def _scan(notices: Sequence[Notice]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, names = NoticeFinder(notices), [f.name for f in _FOUND.value_type]
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = [finder.find(text or "") for text in part.column("text").to_pylist()]
                found = pa.array([[dict(zip(names, f)) for f in places] for _, places in rows], _FOUND)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([n for n, _ in rows], pa.int64()), found], names=["id", "n_words", "notices"]
                )

    return run


def find_notices(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """``(id, n_words, notices)`` for every row of ``docs``: each place where one
    of the ``notices`` stands, with its first and last word (counted from 0) and
    the number of characters that are wrong, missing or too many.

    Words are runs of digits, letters and characters outside ASCII; case and
    everything between words are ignored.  Places without an error are all
    listed; of overlapping ones with errors, the best.  Every row is judged on
    its own, also where ids are null or repeat; a null or empty text has no words
    and no notices.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan(notices), f"id {kind}, n_words long, notices {FOUND}").withColumnRenamed("id", id_column)


def _labels(found: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(f"{found}.label")), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of the usual short forms, the labels they stand for,
    the labels of all notices, and how well the best notice fits."""
    exact = F.filter("notices", lambda x: (x["errors"] == 0) & x["notice"].isin([n.text for n in SHORT_FORMS]))
    fit = F.transform("notices", lambda x: 1 - x["errors"] / F.length(x["notice"]))
    return (
        find_notices(spark.read.parquet(table_path(folder, "documents")))
        .withColumn("_exact", exact)
        .select(
            "doc_id",
            "n_words",
            F.size("_exact").cast("long").alias("n_base"),
            F.array_min("_exact.first_word").alias("first_word"),
            F.array_max("_exact.first_word").alias("last_word"),
            _labels("_exact").alias("base_labels"),
            _labels("notices").alias("labels"),
            F.coalesce(F.array_max(fit), F.lit(0.0)).alias("score"),
        )
    )
