"""Allow and block rules for URLs, looked up in a sorted array of digests.

The array holds the 64-bit xxhash of every rule in ascending order.  It is a
file that each executor maps into memory once for all its workers; the rules'
full strings lie beside it, and a hit counts only if they agree.
"""

from __future__ import annotations

import os
import re
import struct
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.sources.tables import table_path

# (host and path prefix, verdict); a rule holds for subdomains too.
DEFAULT_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
UNLISTED = "allow"  # the verdict for a URL that no rule fits
# Largest digest file, strings included, that is sent to the executors.
MAX_FILE_BYTES = 1 << 30

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HEAD = struct.Struct("<QQQ")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    found = _URL.search(url) if url else None
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write the digest file: how many rules, path lengths and string bytes it
    has, sorted digests, where each string ends, the distinct lengths of the
    rules' paths, then the strings, each after a letter for its verdict.  The
    last of several rules with one string holds."""
    items = {rule: verdict for rule, verdict in rules}
    if any(v not in ("allow", "block") or "/" not in r for r, v in items.items()):
        raise ValueError("a rule is a host with a path that starts with /, and allows or blocks")
    ordered = sorted((xxhash.xxh64_intdigest(r.encode()), (v[0] + r).encode()) for r, v in items.items())
    strings = b"".join(s for _, s in ordered)
    lengths = sorted({len(r) - r.index("/") for r in items})
    size = _HEAD.size + 16 * len(ordered) + 8 * len(lengths) + len(strings)
    if size > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {size} bytes; at most {MAX_FILE_BYTES} are sent to the executors")
    with open(path, "wb") as f:
        f.write(_HEAD.pack(len(ordered), len(lengths), len(strings)))
        f.write(np.array([d for d, _ in ordered], "<u8").tobytes())
        f.write(np.cumsum([len(s) for _, s in ordered]).astype("<u8").tobytes())
        f.write(np.array(lengths, "<u8").tobytes())
        f.write(strings)


class RuleArray:
    """A digest file mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            n, m, size = _HEAD.unpack(f.read(_HEAD.size))
        whole = np.memmap(path, np.uint8, "r")
        numbers = whole[_HEAD.size : _HEAD.size + 16 * n + 8 * m].view("<u8")
        self.digests, self.ends, self.lengths = numbers[:n], numbers[n : 2 * n], numbers[2 * n :].tolist()
        self.strings = whole[len(whole) - size :]

    def string(self, at: int) -> str:
        """Verdict letter and rule at one place of the array."""
        start = int(self.ends[at - 1]) if at else 0
        return self.strings[start : int(self.ends[at])].tobytes().decode()

    def judge(self, urls: list[tuple[str, str]]) -> tuple[list[str | None], list[str]]:
        """The longest rule that fits each host and path, and its verdict.

        Candidates are the host and each of its parent domains, joined to the
        path's beginning in every length that a rule has.  All candidates of
        the batch are looked up by one binary search.
        """
        owner, keys = [], []
        for i, (host, path) in enumerate(urls):
            starts = [path[:n] for n in self.lengths if len(path) >= n] if host else []
            at = 0 if starts else -1
            while at >= 0:
                keys.extend(host[at:] + s for s in starts)
                owner.extend([i] * len(starts))
                at = host.find(".", at) + 1 or -1
        rules: list[str | None] = [None] * len(urls)
        verdicts = [UNLISTED] * len(urls)
        if not keys or not len(self.digests):
            return rules, verdicts
        wanted = np.fromiter((xxhash.xxh64_intdigest(k.encode()) for k in keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == wanted)
        for hit in hits.tolist():
            at, key, i = int(first[hit]), keys[hit], owner[hit]
            while at < len(self.digests) and self.digests[at] == wanted[hit]:
                kept = self.string(at)
                if kept[1:] == key:  # else two strings share the digest
                    if rules[i] is None or len(key) > len(rules[i]):
                        rules[i], verdicts[i] = key, "allow" if kept[0] == "a" else "block"
                    break
                at += 1
        return rules, verdicts


@lru_cache(maxsize=4)
def _array(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def _judge(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _array(name)
        for batch in batches:
            parts = [host_and_path(u) for u in batch.column("url").to_pylist()]
            rule, verdict = rules.judge(parts)
            columns = [[h for h, _ in parts], [p for _, p in parts], rule, verdict]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.string()) for c in columns]],
                names=["id", "host", "path", "rule", "verdict"],
            )

    return run


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    A rule such as ``example.com/en/`` fits the host and its subdomains, where
    the path starts with the rule's; the longest rule wins, and a URL without
    one is allowed.  A null URL, or one without ``://``, has an empty host and
    path and fits no rule.  An empty list of rules allows all.  Rows are judged
    one by one, so repeated rows stay; other columns are left out.
    """
    spark, kind = pages.sparkSession, pages.schema[id_column].dataType.simpleString()
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = os.path.basename(folder) + ".digests"
    write_rules(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))  # copied to every executor
    judged = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).mapInArrow(
        _judge(name), f"id {kind}, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", id_column)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules let into the corpus, and by which rule."""
    return filter_urls(spark.read.parquet(table_path(folder, "pages")))
