"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from skulens.llm import spelling_variants
from skulens.llm.spelling_variants import document_spellings, group_spellings, letter_runs

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def near(a, b):
    """Whether one inserted, deleted or replaced letter tells two words apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[w] = [form, n, len(others), counts.get(form)]
    out = set()
    for w, (form, n, n_near, form_n) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out.add((w, form, root, n, n_near, form_n))
    return out


def sample():
    rnd, counts = random.Random(7), Counter()
    for _ in range(40):
        word = "".join(rnd.choices("abéÿß", k=rnd.randint(6, 12)))
        for n in (3000, 300, 30, 3):
            counts[word] += n // rnd.choice([1, 1, 2])
            i = rnd.randrange(len(word))
            word = word[:i] + rnd.choice(["", "a", "b" + word[i]]) + word[i + 1 :]
    return counts | {"aaaaaaa": 5, "aaaaaaaa": 5, "aaaaaaaaa": 50, "abababab": 2, "babababa": 2, "oncewordonly": 1}


def spread(spark, counts):
    rows = spark.createDataFrame(list(counts.items()) + [(None, 3)], "word string, n int")
    return rows.selectExpr("word", "explode(sequence(1, n)) as form")


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    counts = sample()
    words = spread(spark, counts)
    want = expected(counts)
    assert len({r[2] for r in want}) < len(want)  # some forms lead on
    got = group_spellings(words)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 3)  # nearly every block is cut into tiles
    assert sorted(map(tuple, group_spellings(words).collect()), key=str) == sorted(want, key=str)


def test_words_of_texts(spark, tmp_path):
    rows = [(1, "Straße STRASSENBAHN straßenbahn, Überfall-ÜBERFALL_überfall"), (2, None), (3, ""), (4, "Tramways×tramways÷tram4ways")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["word"]) for r in letter_runs(docs).collect())
    # Only A-Z are lower-cased, and the two signs inside the range count as letters.
    assert got == {
        (1, "strassenbahn"): 1, (1, "straßenbahn"): 1, (1, "Überfall"): 2, (1, "überfall"): 1, (4, "tramways×tramways÷tram"): 1
    }
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert [r["word"] for r in document_spellings(spark, str(tmp_path)).collect()] == ["Überfall"]


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
