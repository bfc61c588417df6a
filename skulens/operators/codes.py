"""Product-code lists: canonicalise, filter, de-duplicate, report, plan searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skulens.functions.text import clean, count_char, letters_only, strip
from skulens.operators.common import bounded_broadcast

MIN_CODE_LENGTH = 6


def canonicalize_codes(code_lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Canonical code and flags for every line.

    Strip; every ASCII space becomes '-'; keep the text before a second '-'.
    Flags: ``space_replaced``, ``cut``, ``letters_only`` and ``too_short``
    (fewer than 6 code points).  Idempotent on ``code``.
    """
    s = strip(F.col(raw_col))
    dashed = F.replace(s, F.lit(" "), F.lit("-"))
    code = F.substring_index(dashed, "-", 2)
    return code_lines.select(
        "line_id",
        code.alias("code"),
        s.contains(" ").alias("space_replaced"),
        (count_char(dashed, "-") >= 2).alias("cut"),
        letters_only(code).alias("letters_only"),
        (F.length(code) < MIN_CODE_LENGTH).alias("too_short"),
    )


def usable_rows(canon: DataFrame) -> DataFrame:
    return canon.filter(~F.col("letters_only") & ~F.col("too_short"))


def filter_codes(code_lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Distinct usable codes with the smallest line_id that produced each.

    Case-sensitive.  A hash aggregate with map-side combine, so a code that
    fills a third of all lines is reduced inside each task before the shuffle.
    """
    return (
        usable_rows(canonicalize_codes(code_lines, raw_col))
        .groupBy("code")
        .agg(F.min("line_id").alias("first_line_id"))
    )


def code_filter_report(code_lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """One row of filter counts.

    Aggregates per code first (the flags of a row depend only on its code and
    two row flags), then sums the per-code rows, so distinct codes are counted
    without a global distinct.
    """
    canon = canonicalize_codes(code_lines, raw_col)
    per_code = canon.groupBy("code", "letters_only", "too_short").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("space_replaced").alias("sp"),
        F.count_if("cut").alias("ct"),
    )
    kept = ~F.col("letters_only") & ~F.col("too_short")
    agg = per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("original"),
        F.coalesce(F.sum("sp"), F.lit(0)).alias("space_replaced"),
        F.coalesce(F.sum("ct"), F.lit(0)).alias("cut"),
        F.coalesce(F.sum(F.when(F.col("letters_only"), F.col("n"))), F.lit(0)).alias("letters_only"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("kept"),
        F.coalesce(F.sum(F.when(~F.col("letters_only") & F.col("too_short"), F.col("n"))), F.lit(0)).alias("removed_short"),
        F.count_if(kept).alias("final_unique"),
    )
    return agg.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("original", "space_replaced", "cut", "letters_only")],
        (F.col("kept") - F.col("final_unique")).cast("bigint").alias("duplicates"),
        *[F.col(c).cast("bigint").alias(c) for c in ("kept", "removed_short", "final_unique")],
    )


def code_sample(codes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` filtered codes by first position, with their lengths."""
    top = codes.orderBy("first_line_id").limit(n)
    w = F.row_number().over(Window.orderBy("first_line_id"))
    return top.select(w.cast("int").alias("position"), "code", F.length("code").cast("int").alias("length"))


# Largest domain list expanded inside each code row; a longer list is paired
# with the codes by a broadcast join instead.
MAX_INLINE_DOMAINS = 10_000


def plan_searches(codes: DataFrame, domains: DataFrame) -> DataFrame:
    """Every (code, search domain) pair with the query ``site:<domain> <code>``.

    A search domain list is short: after a size check its rows are written
    into the plan as literals and each code row expands into its queries with
    one ``explode``, so there is no join and no shuffle.  A list above
    :data:`MAX_INLINE_DOMAINS` is broadcast-joined instead when it passes the
    broadcast size check, and planned by Spark otherwise.
    """
    listed = domains.select("domain", F.col("priority").cast("int").alias("priority"))
    few = listed.limit(MAX_INLINE_DOMAINS + 1).collect()
    if len(few) <= MAX_INLINE_DOMAINS:
        entries = F.array(*[F.struct(F.lit(r["domain"]).alias("domain"), F.lit(r["priority"]).cast("int").alias("priority"))
                            for r in few]) if few else F.array().cast("array<struct<domain:string,priority:int>>")
        paired = codes.select("code", F.explode(entries).alias("_d")).select("code", "_d.domain", "_d.priority")
    else:
        paired = codes.select("code").crossJoin(bounded_broadcast(listed))
    return paired.select(
        "code",
        "domain",
        F.col("priority").cast("int").alias("priority"),
        F.concat(F.lit("site:"), F.col("domain"), F.lit(" "), F.col("code")).alias("query"),
    )


def plan_broad_searches(codes: DataFrame) -> DataFrame:
    """One plain query per usable code."""
    return codes.select("code", F.col("code").alias("query"), "first_line_id")


def code_clean_collisions(codes: DataFrame) -> DataFrame:
    """Codes that are equal once case and punctuation are ignored."""
    grouped = codes.select("code", clean(F.col("code")).alias("clean_code")).groupBy("clean_code").agg(
        F.sort_array(F.collect_set("code")).alias("codes"), F.count(F.lit(1)).alias("n")
    )
    return grouped.filter(F.col("n") >= 2).select("clean_code", "codes", F.col("n").cast("bigint"))


def approx_distinct_codes(code_lines: DataFrame, raw_col: str = "raw", lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct usable codes, and the exact usable row count.

    An HLL sketch (``hll_sketch_agg``) with ``2**lg_k`` buckets: relative
    standard error about 1.04 / sqrt(2**lg_k) (0.8 % at the default), merged
    from per-task sketches, so memory does not grow with the input.
    """
    rows = usable_rows(canonicalize_codes(code_lines, raw_col))
    return rows.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_k)).cast("bigint").alias("distinct_codes"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
