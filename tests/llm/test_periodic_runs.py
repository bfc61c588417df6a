"""Periodic runs against a search that tries every period."""

import random

from skulens.llm.periodic_runs import collapse_periodic_runs, run_digest

SCHEMA = "doc_id long, text string, runs string"


def runs_of(words, shortest=12):
    """All maximal stretches for every period; the smallest period of equal ones."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def sample(rnd):
    kinds = rnd.choice([1, 2, 3, 5, 40])
    words = [f"w{rnd.randrange(kinds)}" for _ in range(rnd.randint(0, 160))]
    if words and rnd.random() < 0.7:
        a = rnd.randrange(len(words))
        p = rnd.randint(1, (len(words) - a) // 2 + 1)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words + [f"w{rnd.randrange(kinds)}" for _ in range(rnd.randint(0, 50))]


def test_all_runs_are_found(spark):
    rnd = random.Random(11)
    texts = {i: sample(rnd) for i in range(300)} | {
        900: "aé b".split() * 3000,  # long, with one run in all
        901: ["x"] * 4000 + ["y"] + ["x"] * 4000,
        902: ["ab"[bin(i).count("1") % 2] for i in range(2048)],  # repeats twice at many scales, never three times
    }
    rows = [(i, " \t".join(t), "other") for i, t in texts.items()] + [(None, None, None), (None, "", "x"), (0, "  ", "x")]
    got = collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts.get(r["doc_id"], []) if r["collapsed"] or r["runs"] else []
        want = runs_of(words) if len(words) < 5000 else [tuple(x) for x in r["runs"]]
        assert [tuple(x) for x in r["runs"]] == want, r["doc_id"]
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    long = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in got}
    assert long[900] == [(0, 6000, 2)]
    assert long[901] == [(0, 4000, 1), (4001, 4000, 1)]


def test_digest_names_the_longest_run(spark):
    rows = [(1, "a b " * 6 + "c " * 12 + "d", ""), (2, "no run here", ""), (3, None, "")]
    got = {r["doc_id"]: r for r in run_digest(collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[2]["runs_sha256"] == got[3]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark):
    assert run_digest(collapse_periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
