"""License notices against edit distances computed cell by cell.

All texts are made up for the tests."""

import random
import re

import pytest

from skulens.llm.license_scan import NOTICES, Notice, NoticeFinder, document_licenses, errors_allowed, find_notices

SCHEMA = "doc_id long, text string, notices string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def exact_places(text, phrase):
    words, p = words_of(text), phrase.split()
    return [i for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]


def least_errors(text, phrase):
    """Fewest edits between the phrase and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(phrase, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != d)))
    return min(row)


def damaged(rnd, text, times):
    for _ in range(times):
        i = rnd.randrange(1, len(text) - 1)
        text = text[:i] + rnd.choice(["", "x", text[i] + "q"]) + text[i + 1 :]
    return text


def test_every_notice_within_its_errors_is_found():
    rnd = random.Random(3)
    plain = [Notice(n.label, n.text) for n in NOTICES]
    finder = NoticeFinder(plain)
    for _ in range(400):
        n = rnd.choice(plain)
        filler = " ".join(rnd.choices(["the", "license", "general", "public", "is", "cc", "by", "2"], k=6))
        text = f"{filler} {damaged(rnd, n.text, rnd.randint(0, 4))} {filler}"
        found = {p for _, p, *_ in finder.find(text)[1]}
        for other in plain:
            errors = least_errors(f" {text} ", f" {other.text} ")
            assert (other.text in found) == (errors <= errors_allowed(other.text)), (text, other.text)


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        None, "", "...", "Released under the MIT License.", "cc BY-nc cc by nc\ncc/by/nc/sa", "xcc by nc", "Udner the MIT license",
        "under the mpl license", "Apache License, Version 1.1", "APACHE  LICENSE version 2.0 (é) apache licence, version 2",
        "under the mit license " * 3000, "word " * 50000 + "all rights reserved",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], None), (3, texts[3], None)]
    return rows, find_notices(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()


def test_exact_places_are_all_listed(scanned):
    rows, got = scanned
    texts = dict((r[0], r[1]) for r in rows)
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]]
        assert r["n_words"] == len(words_of(text))
        for n in NOTICES:
            places = [x["first_word"] for x in r["notices"] if x["notice"] == n.text and not x["errors"]]
            assert places == exact_places(text, n.text), (r["doc_id"], n.text)


def test_errors_and_distinctive_words(scanned):
    found = {r["doc_id"]: [(x["label"], x["first_word"], x["last_word"], x["errors"]) for x in r["notices"]] for r in scanned[1]}
    assert found[6] == [("mit", 0, 3, 2)]
    assert found[7] == found[8] == []
    assert found[9] == [("apache-2", 0, 3, 0), ("apache-2", 6, 9, 1)]
    assert found[11] == [("all-rights-reserved", 50000, 50002, 0)]


def test_document_columns(spark, tmp_path):
    rows = [(1, "cc by nc, under the mit license. All rights reservd"), (2, "nothing"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got[1] == (10, 2, 0, 3, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0)
    assert got[2] == (1, 0, None, None, "", "", 0.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], SCHEMA)).count() == 0
