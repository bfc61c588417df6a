"""Words of whole texts and their hashes, computed on Arrow buffers.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All texts of a chunk are read as one byte
array, so the work per word is a few vectorised operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in chunks of about this many bytes; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer chunk comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
            cls.down = np.cumprod(np.full(size, _BASE_INVERSE, dtype=np.uint64))


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray  # byte after its end
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z first."""
        _Powers.reach(len(self.data) + 1)
        codes = (_LOWER[self.data] if lower else self.data).astype(np.uint64)
        codes += np.uint64(1)
        codes *= _Powers.up[: len(codes)]
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * _Powers.down[self.starts])


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=n + 1, offset=8 * texts.offset)
    body = texts.buffers()[2]
    data = np.frombuffer(body if body is not None else b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, as far as they go;
    the caller leaves out positions whose words belong to two texts."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= _STEP
        total += words[i : i + n]
    return mix(total + np.uint64(size))


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece hold about CHUNK_BYTES."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per part."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
