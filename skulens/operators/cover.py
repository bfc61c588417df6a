"""Host cover over a code/host incidence table.

Edges are ``(host, code, pos)``: a host carries a code, ``pos`` orders link
rows (a host's first position is its smallest ``pos``).  The universe is every
code of the link rows, placeholders included.

Exact greedy: each round takes the host with the most not-yet-covered codes,
ties to the smallest first position (then host name), until no host adds a
code.  The edge table stays distributed and shrinks every pass; several
rounds are settled per pass (see :func:`greedy_cover`), so the driver only
sees the candidate hosts of a pass and how many codes each set of them carries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.functions import hosts as H
from skulens.operators.common import bounded_broadcast, checkpoint_root, drop_scratch, materialize, with_running_total

# Candidate hosts inspected per pass, as bits of a few long columns.
CANDIDATES_PER_PASS = 248
BITS = 62
# A code is carried by some set of the candidates.  A pass brings one row for each
# such set to the driver; where there are more sets than this, half the candidates
# must do.  Sixteen can't have more.
MAX_SETS = 1 << 16


def cover_edges(links: DataFrame, exclude: DataFrame | None, order_col: str = "pos") -> tuple[DataFrame, DataFrame]:
    """Edges and universe from link rows ``(code, url, <order_col>)``.

    Edges: http(s) rows, host by the cover rule, hosts equal to an excluded
    domain dropped; one row per distinct (host, code) with its smallest order.
    """
    universe = links.select("code").distinct()
    http = links.filter(H.is_http(F.col("url"))).select(
        "code", H.cover_host(H.netloc(F.col("url"))).alias("host"), F.col(order_col).alias("pos")
    )
    if exclude is not None:
        ex = bounded_broadcast(exclude.select(F.col("domain").alias("host")).distinct())
        http = http.join(ex, "host", "left_anti")
    edges = http.groupBy("host", "code").agg(F.min("pos").alias("pos"))
    return edges, universe


def greedy_cover(edges: DataFrame, universe: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Exact greedy host cover; one row per round.

    Columns: round, host, new_codes, covered (running), universe (size).

    Each pass takes the top ``K + 1`` hosts by (uncovered codes desc, first
    position, host).  Among the top ``K`` the sequential greedy is replayed on
    the driver from the number of codes that each set of them carries.  A
    replayed pick is only accepted while it still ranks above the (K+1)-th host's original key:
    counts only fall, so no host outside the top ``K`` can overtake it.  The
    edges, the hosts' first positions and, after each pass, the edges left
    uncovered are written as tables in the shared checkpoint folder (one job
    each, lineage one pass long, safe against executor loss); a pass's table
    is deleted once the next one is written.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_universe = universe.count()
    stored, edges_path = materialize(edges.select("host", "code", "pos"), "cover-edges")
    first, first_path = materialize(stored.groupBy("host").agg(F.min("pos").alias("first_pos")), "cover-first")
    remaining, remaining_path = stored.select("host", "code"), None
    picks: list[tuple[str, int]] = []
    while max_rounds is None or len(picks) < max_rounds:
        counts = remaining.groupBy("host").agg(F.count(F.lit(1)).alias("n")).join(first, "host")
        ranked = counts.orderBy(F.col("n").desc(), F.col("first_pos").asc(), F.col("host").asc())
        top = ranked.limit(CANDIDATES_PER_PASS + 1).collect()
        top = [(r["host"], int(r["n"]), r["first_pos"]) for r in top if r["n"] > 0]
        if not top:
            break
        cands, sets = _carrier_sets(remaining, top[:CANDIDATES_PER_PASS])
        bound = top[len(cands)] if len(top) > len(cands) else None
        budget = None if max_rounds is None else max_rounds - len(picks)
        chosen = _settle(sets, cands, bound, budget)
        picks.extend(chosen)
        if bound is None:
            break  # every host was a candidate, so no host adds a code any more
        chosen_df = spark.createDataFrame([(h,) for h, _ in chosen], "host string")
        covered = remaining.join(F.broadcast(chosen_df), "host").select("code").distinct()
        remaining, previous_path = remaining.join(covered, "code", "left_anti"), remaining_path
        remaining, remaining_path = materialize(remaining, "cover-remaining")
        if previous_path:
            drop_scratch(spark, previous_path)
    for path in (edges_path, first_path, remaining_path):
        if path:
            drop_scratch(spark, path)
    return _rounds_frame(spark, picks, n_universe)


def _key(host: str, n: int, first) -> tuple:
    return (-n, first, host)


def _carrier_sets(remaining: DataFrame, cands: list) -> tuple[list, np.ndarray]:
    """The candidates used, and how many uncovered codes each set of them
    carries: the number, then one long for every BITS candidates."""
    longs = [f"c{i}" for i in range(-(-len(cands) // BITS))]
    rows = [(host, *(1 << i % BITS if i // BITS == k else 0 for k in range(len(longs)))) for i, (host, _, _) in enumerate(cands)]
    bits = remaining.sparkSession.createDataFrame(rows, "host string, " + ", ".join(f"{c} long" for c in longs))
    carriers = remaining.join(F.broadcast(bits), "host").groupBy("code").agg(*[F.bit_or(c).alias(c) for c in longs])
    sets = carriers.groupBy(*longs).agg(F.count(F.lit(1)).alias("n")).select("n", *longs).limit(MAX_SETS + 1).collect()
    if len(sets) > MAX_SETS:
        return _carrier_sets(remaining, cands[: max(16, len(cands) // 2)])
    return cands, np.array(sets, dtype=np.int64).reshape(len(sets), -1)


def _settle(sets: np.ndarray, cands: list, bound, budget: int | None) -> list[tuple[str, int]]:
    """Rounds that the candidates settle exactly (at least one)."""
    left = sets[:, 0].copy()
    carried = np.column_stack([sets[:, 1 + i // BITS] >> i % BITS & 1 for i in range(len(cands))])
    gains = left @ carried
    out: list[tuple[str, int]] = []
    while gains.any() and (budget is None or len(out) < budget):
        best = min(range(len(cands)), key=lambda i: _key(cands[i][0], int(gains[i]), cands[i][2]))
        if bound is not None and _key(cands[best][0], int(gains[best]), cands[best][2]) > _key(*bound):
            break
        out.append((cands[best][0], int(gains[best])))
        hit = carried[:, best] > 0
        gains = gains - left[hit] @ carried[hit]
        left[hit] = 0
    return out


def _rounds_frame(spark, picks: list[tuple[str, int]], n_universe: int) -> DataFrame:
    rows, covered = [], 0
    for i, (host, n) in enumerate(picks, start=1):
        covered += n
        rows.append((i, host, n, covered, n_universe))
    return spark.createDataFrame(rows, "round int, host string, new_codes bigint, covered bigint, universe bigint")


def uncovered(links: DataFrame, exclude: DataFrame | None, order_col: str = "pos") -> DataFrame:
    """Universe codes with no edge after exclusion (so no cover host carries them).

    reason: 'no_link' when none of the code's rows is http(s), else
    'excluded_only'.
    """
    edges, _ = cover_edges(links, exclude, order_col)
    per_code = links.groupBy("code").agg(
        F.min(order_col).alias("first_line_id"), F.max(H.is_http(F.col("url"))).alias("any_http")
    )
    with_edge = edges.select("code").distinct()
    return per_code.join(with_edge, "code", "left_anti").select(
        "code",
        F.col("first_line_id").cast("bigint"),
        F.when(F.col("any_http"), "excluded_only").otherwise("no_link").alias("reason"),
    )


def approx_greedy_cover(edges: DataFrame, universe: DataFrame, epsilon: float = 0.25) -> DataFrame:
    """Bucketed greedy: a cover with few hosts in few passes.

    A level has a ceiling ``t`` at least the largest uncovered count left;
    every host with at least ``t / (1 + eps)`` uncovered codes is a candidate,
    each uncovered code goes to its best candidate (most codes, then first
    position, then host), and a candidate keeping at least ``t / (1 + eps)``
    codes is chosen.  The best candidate keeps all its codes, so every pass
    chooses a host.  A level repeats while some host still reaches its floor;
    then ``t`` drops to the largest count left, so empty levels cost nothing.
    Every chosen host covers within ``1 + eps`` of the best possible gain at
    that time, the usual bound for bucketed greedy.

    Chosen hosts stay on the executors, and rounds (pass, then gain, first
    position, host) and running coverage are numbered without gathering rows.
    The edges, the shrinking uncovered edges and each pass's picks are written
    as tables in the shared checkpoint folder, so lineage stays one pass long;
    a pass's uncovered edges are deleted once the next pass is written.
    Columns as :func:`greedy_cover`.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_universe = universe.count()
    stored, edges_path = materialize(edges.select("host", "code", "pos"), "approx-cover-edges")
    first, first_path = materialize(stored.groupBy("host").agg(F.min("pos").alias("first_pos")), "approx-cover-first")
    remaining, remaining_path = stored.select("host", "code"), None
    picks: list[DataFrame] = []
    t = None
    step = 0
    while True:
        counts = remaining.groupBy("host").agg(F.count(F.lit(1)).alias("n")).join(first, "host").cache()
        top = counts.agg(F.max("n")).first()[0]
        if not top:
            counts.unpersist()
            break
        if t is None or top < t / (1 + epsilon):
            t = float(top)
        floor = t / (1 + epsilon)
        best = (
            remaining.join(counts.filter(F.col("n") >= floor), "host")
            .groupBy("code")
            .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("first_pos"), F.col("host"))).alias("b"))
            .select("code", F.col("b.host").alias("host"))
            .cache()
        )
        gains = best.groupBy("host").agg(F.count(F.lit(1)).alias("new_codes")).join(first, "host")
        chosen = gains.filter(F.col("new_codes") >= floor).withColumn("pass", F.lit(step))
        step += 1
        chosen, _ = materialize(chosen, "approx-cover-picks")
        covered = best.join(chosen.select("host"), "host").select("code")
        remaining, previous_path = remaining.join(covered, "code", "left_anti"), remaining_path
        remaining, remaining_path = materialize(remaining, "approx-cover-remaining")
        if previous_path:
            drop_scratch(spark, previous_path)
        best.unpersist()
        counts.unpersist()
        picks.append(chosen)
    for path in (remaining_path, first_path, edges_path):
        if path:
            drop_scratch(spark, path)
    if not picks:
        return spark.createDataFrame([], "round int, host string, new_codes bigint, covered bigint, universe bigint")
    chosen_all = picks[0]
    for p in picks[1:]:
        chosen_all = chosen_all.unionByName(p)
    order = [F.col("pass"), F.col("new_codes").desc(), F.col("first_pos"), F.col("host")]
    numbered = with_running_total(chosen_all, order, "new_codes", "round", "covered")
    return numbered.select(
        F.col("round").cast("int"), "host", F.col("new_codes").cast("bigint"), "covered", F.lit(n_universe).cast("bigint").alias("universe")
    )
