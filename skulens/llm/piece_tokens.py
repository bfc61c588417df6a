"""SentencePiece ids of whole texts, for merge-type vocabularies.

Each text is cut before every blank that follows another character; no piece
of such a vocabulary holds a blank after another character, so the parts are
encoded on their own.  Adjacent symbols of a part stand on an agenda ordered by
the score of the piece they would form, and the best pair merges first.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from skulens.llm.words import chunks
from skulens.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a blank in pieces
# Encoded parts that a worker remembers; beyond it, the memory starts anew.
REMEMBERED_PARTS = 100_000
# Newly met parts of each Arrow batch that are compared with the library.
CHECKED_PARTS = 1000
# Longer parts keep their agenda as a heap.
LONG_PART = 64

_PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_NORMAL, _BYTE, _BPE = 1, 6, 2
_PLACE_BITS = 32


class PieceModel:
    """Encoder and decoder for the bytes of a model file."""

    def __init__(self, content: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != _BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be of merge type with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model must leave characters and blanks as they are and put a blank in front")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL]
        if any(BLANK in piece.lstrip(BLANK) for piece, _, _ in normal):
            raise ValueError("the model has pieces that reach over a blank")
        self.ids = {piece: i for piece, i, _ in normal}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.size = len(model.pieces)
        # The place of each piece by falling score, and the piece at each place.
        self.by_place = [i for _, i, _ in sorted(normal, key=lambda x: (-x[2], x[1]))]
        place = {i: k for k, i in enumerate(self.by_place)}
        # Which piece two adjacent pieces form, as the place of its score.
        self.pairs = {
            self.ids[a] * self.size + self.ids[b]: place[i]
            for piece, i, _ in normal
            for a, b in ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            if a in self.ids and b in self.ids
        }
        self.begin = model.trainer_spec.bos_id.to_bytes(4, "little")
        self.end = model.trainer_spec.eos_id.to_bytes(4, "little")
        self.known: dict[str, bytes] = {}
        self.fresh: list[tuple[str, bytes]] = []

    def merge(self, part: str) -> list[int]:
        """Ids of one part.  The agenda holds the score that each pair of
        adjacent symbols would merge at; the best goes first, the leftmost
        among equals.  A short part's agenda is a list in text order, which is
        quicker to search than a heap is to keep."""
        if len(part) > LONG_PART:
            return self.merge_long(part)
        pair_of, size, none = self.pairs.get, self.size, self.size
        symbols = [self.ids.get(c, -size) for c in part]
        if min(symbols) < 0:
            return self.merge_long(part)
        agenda = [pair_of(a * size + b, none) for a, b in zip(symbols, symbols[1:])]
        while agenda and (made := min(agenda)) < none:
            i = agenda.index(made)
            symbols[i] = merged = self.by_place[made]
            del symbols[i + 1], agenda[i]
            if i:
                agenda[i - 1] = pair_of(symbols[i - 1] * size + merged, none)
            if i < len(agenda):
                agenda[i] = pair_of(merged * size + symbols[i + 1], none)
        return symbols

    def merge_long(self, part: str) -> list[int]:
        """The same with the agenda as a heap, and with characters that the
        vocabulary lacks as bytes."""
        pair_of, size, n = self.pairs.get, self.size, len(part)
        symbols = [self.ids.get(c, -1) for c in part]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            a, b = symbols[i], symbols[i + 1]
            if a >= 0 and b >= 0 and (made := pair_of(a * size + b)) is not None:
                agenda.append(made << _PLACE_BITS | i)
        heapq.heapify(agenda)
        while agenda:
            top = heapq.heappop(agenda)
            made, i = top >> _PLACE_BITS, top & ((1 << _PLACE_BITS) - 1)
            j = after[i]
            if j >= n or symbols[i] < 0 or symbols[j] < 0 or pair_of(symbols[i] * size + symbols[j]) != made:
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = merged, _ = self.by_place[made], -2
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if symbols[k] >= 0 and (made := pair_of(merged * size + symbols[k])) is not None:
                    heapq.heappush(agenda, made << _PLACE_BITS | i)
            h = before[i]
            if h >= 0 and symbols[h] >= 0 and (made := pair_of(symbols[h] * size + merged)) is not None:
                heapq.heappush(agenda, made << _PLACE_BITS | h)
        if min(symbols) > -1:
            return symbols
        ids: list[int] = []
        for c, s in zip(part, symbols, strict=True):
            if s >= 0:
                ids.append(s)
            elif s == -1:  # a character that the vocabulary lacks
                ids.extend(self.bytes[b] for b in c.encode())
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end included, as little-endian 32-bit integers."""
        known, out = self.known, [self.begin]
        for part in _PART.findall(BLANK + text.replace(" ", BLANK)) if text else ():
            packed = known.get(part)
            if packed is None:
                ids = self.merge(part)
                packed = struct.pack(f"<{len(ids)}I", *ids)
                if len(known) >= REMEMBERED_PARTS:
                    known.clear()
                if len(part) <= 64:
                    known[part] = packed
                if len(self.fresh) < CHECKED_PARTS:
                    self.fresh.append((part, packed))
            out.append(packed)
        out.append(self.end)
        return b"".join(out)

    def check(self) -> None:
        """Compare parts met since the last call with the library."""
        texts = [part[1:].replace(BLANK, " ") for part, _ in self.fresh]
        for text, ids, (_, packed) in zip(texts, self.library.encode(texts, num_threads=1), self.fresh, strict=True):
            # the library gives no ids for an empty text, here a lone blank
            if text and ids != np.frombuffer(packed, "<u4").tolist():
                raise ValueError(f"ids differ from the library's for {text!r}")
        self.fresh.clear()

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts of packed ids."""
        return self.library.decode([np.frombuffer(x, "<u4").tolist() for x in ids]) if ids else []


@lru_cache(maxsize=2)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _coder(content: bytes, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for batch in batches:
            for part in chunks(batch, "text"):
                ids = [model.encode(text or "") for text in part.column("text").to_pylist()]
                columns = [part.column("id"), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(model.decode(ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decoded"][: len(columns)])
            model.check()

    return run


def encode_texts(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = True
) -> DataFrame:
    """``(id, ids, decoded)`` for every row: the ids of the whole text, begin
    and end included, as little-endian unsigned 32-bit integers in one binary
    value, and the text that the library decodes from them.

    A null text is encoded like an empty one, to the begin and end ids.  Rows
    are independent: repeated ids give repeated rows, and other columns are
    left out.  The model file (under a megabyte) is read once where the job
    starts and travels with the code.
    """
    with open(model_path, "rb") as f:
        content = f.read()
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _coder(content, decode), f"id {kind}, ids binary" + ", decoded string" * decode
    )
    return rows.withColumnRenamed("id", id_column)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of
    the text decoded from them."""
    coded = encode_texts(spark.read.parquet(table_path(folder, "documents")), default_model())
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
