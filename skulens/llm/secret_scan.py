"""Secrets in whole texts: known forms by pattern, unknown ones by the entropy
of a sliding window.  Everything is a column expression over one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.llm.columns import free_name
from skulens.sources.tables import table_path

_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, and the fewest characters of the group that make it a secret.
# Kinds are listed in the order that breaks ties between spans.
FORMS = (
    ("assign", _ASSIGNED, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
ENTROPY_KIND = "entropy"
ENTROPY_WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CANDIDATE = f"[A-Za-z0-9+/_=-]{{{ENTROPY_WINDOW},}}"
# Least entropy, in bits a character, of a window for each class of string:
# the first pattern that fits decides.
ENTROPY_CLASSES = (("^[0-9]+$", 3.3), ("^[0-9A-Fa-f]+$", 3.0), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9))
# Strings that are no secrets however mixed they look: words in one case or with
# a capital, words joined by marks, and universally unique identifiers.
ALLOWED = (
    "^[A-Za-z]?[a-z]+$",
    "^[A-Z]+$",
    "^[A-Za-z]*([+/_=-]+[A-Za-z]*)+$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
REDACTED = "[REDACTED]"

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _positions(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of the matches that ``keep`` accepts.  Matches and the text
    between them add up to the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(keep(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPAN).alias("spans"))

    def part(state: Column, some: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(
            some, start, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["parts"], F.array(s["spans"])).alias("parts"))
        )

    pairs = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts"))
    spans = F.aggregate(_in_parts(pairs), start, part, lambda s: F.flatten(s["parts"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _in_parts(items: Column) -> Column:
    """An array cut into about as many parts as each has items.  What grows with
    every item is copied at each step, so it grows within a part only."""

    def cut(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda i: F.slice(items, i, size))

    return _with_value(items, cut)


def _with_value(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _window_entropy(string: Column) -> Column:
    """Largest Shannon entropy of any window of the string.  Each step counts
    the character that enters and the one that leaves, and corrects the sum of
    ``count * log2(count)`` for these two only."""
    codes = F.transform(F.regexp_extract_all(string, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    size = F.lit(float(ENTROPY_WINDOW))

    def step(state: Column, i: Column) -> Column:
        enters = F.get(codes_of(state), i)
        leaves = F.when(i >= ENTROPY_WINDOW, F.get(codes_of(state), i - ENTROPY_WINDOW)).otherwise(F.lit(-1))
        more, less = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(0))
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(
            _weight(more + 1) - _weight(more) + _weight(less - 1) - _weight(less)
        )
        total = state["total"] + change
        counts = F.transform(
            state["counts"], lambda c, k: c + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0)
        )
        full = F.log2(size) - total / size
        best = F.when(i >= ENTROPY_WINDOW - 1, F.greatest(state["best"], full)).otherwise(state["best"])
        return F.struct(codes_of(state).alias("codes"), counts.alias("counts"), total.alias("total"), best.alias("best"))

    def codes_of(state: Column) -> Column:
        return state["codes"]

    start = F.struct(
        codes.alias("codes"), F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, step, lambda s: s["best"])


def _looks_random(string: Column, allowed: Sequence[str]) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_CLASSES):
        least = F.when(string.rlike(pattern), F.lit(bits)).otherwise(least)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | string.rlike(pattern)
    return F.when(suppressed, F.lit(False)).otherwise(_window_entropy(string) >= least)


def find_secrets(
    docs: DataFrame, text_column: str = "text", spans_column: str = "secrets", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """``docs`` with an array of ``(start, rank, end, kind)`` per row, in order
    of start and kind; positions are code points and the end is exclusive.

    The known forms of ``FORMS`` are found leftmost first and without overlap
    within a kind.  A string of 20 or more letters, digits and ``+/_=-`` is
    found too when a window of 20 characters has the entropy of its class and
    the string is not one of the ``allowed`` patterns.  Such strings are looked
    for in what the known forms leave over, so none overlaps them.  A null or
    empty text has no secrets; rows that repeat are alike; other columns stay.
    ``spans_column`` replaces a column of that name.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def form(name: str, pattern: str, group: int, least: int, rank: int) -> Column:
        return _positions(text, pattern, name, rank, lambda m: F.length(F.regexp_extract(m, pattern, group)) >= least)

    known = F.concat(*[form(*f, rank) for rank, f in enumerate(FORMS)])
    forms, rest, random_ = (free_name(docs, name) for name in ("forms", "rest", "random"))
    random = _positions(F.col(rest), _CANDIDATE, ENTROPY_KIND, len(FORMS), lambda m: _looks_random(m, allowed))
    return (
        docs.withColumn(forms, F.array_sort(known))
        .withColumn(rest, _blanked(text, F.col(forms)))
        .withColumn(random_, random)
        .withColumn(spans_column, F.array_sort(F.concat(forms, random_)))
        .drop(forms, rest, random_)
    )


def _replaced(text: Column, spans: Column, mark) -> Column:
    """The text with ``mark(at, span)`` for each of the sorted spans, where ``at``
    is the end of those before it."""

    def part(state: Column, some: Column) -> Column:
        last = F.greatest(state["at"], F.array_max(F.transform(some, lambda s: s["end"])))
        return _with_value(last, lambda end: up_to(state, some, end))

    def up_to(state: Column, some: Column, end: Column) -> Column:
        base = state["at"]
        piece = F.substring(text, base + 1, end - base)

        def step(inner: Column, span: Column) -> Column:
            at = inner["at"]
            gap = F.substring(inner["piece"], at - inner["base"] + 1, F.greatest(F.lit(0), span["start"] - at))
            return F.struct(
                F.greatest(at, span["end"]).alias("at"), inner["base"].alias("base"), inner["piece"].alias("piece"),
                F.concat(inner["text"], gap, mark(at, span)).alias("text"),
            )

        start = F.struct(base.alias("at"), base.alias("base"), piece.alias("piece"), F.lit("").alias("text"))
        done = F.aggregate(some, start, step, lambda s: s["text"])
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(done)).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(_in_parts(spans), start, part, finish)).otherwise(text)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with a blank for every character of the sorted spans."""
    return _replaced(text, spans, lambda at, span: F.repeat(F.lit(" "), F.greatest(F.lit(0), span["end"] - F.greatest(at, span["start"]))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span of :func:`find_secrets` blotted out."""
    return _replaced(text, spans, lambda at, span: F.when(span["start"] >= at, F.lit(REDACTED)).otherwise(F.lit("")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it has, a digest of
    where they are, and all places that hold a secret."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != ENTROPY_KIND)
    return found.select(
        "doc_id",
        *[_count(name).alias(f"n_{name}") for name, *_ in FORMS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
