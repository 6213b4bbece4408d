"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

Sentencepiece merges the pair whose joined piece scores highest.  With pieces scored by negative
rank that is the pair of lowest rank, the order in which byte-level BPE merges.  Each byte stands
as one letter, and the normaliser changes nothing.  The model is written directly in the
protocol-buffer format, without training.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.words import TokenMemo, joined, spread
from classkit.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Contractions, words and numbers with a leading space, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MATCHES = regex.compile(SPLIT_PATTERN).findall
_ASCII_SPACE = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
_MAY_END_SPACE = np.isin(np.arange(256), [*_ASCII_SPACE, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*_ASCII_SPACE, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTERS = {b: 0x100 + b for b in range(256)}  # the letter that stands for each byte


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float, or bytes with their length."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _letters(tokens: list[bytes]) -> list[str]:
    """Each token with a letter for every byte."""
    between = "\u0200"
    return between.join([t.decode("latin-1") for t in tokens]).translate(_LETTERS).split(between) if tokens else []


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, t.encode()) + _field(2, -float(r)) + _field(3, normal) for r, t in enumerate(_letters(tokens))]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    n = len(pieces)
    off = 2**64 - 1  # -1: the model has no such piece
    trainer = _field(3, bpe) + _field(4, n) + _field(40, n - 1) + _field(41, off) + _field(42, off) + _field(43, off)
    # No added space in front, no removed white space, no replaced spaces.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._ranks = read_ranks(path)
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model(self._ranks))
        tokens = sorted(self._ranks, key=self._ranks.get)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._ends = np.cumsum([0, *map(len, tokens)])
        # A pre-token that is a token stays whole, even where no order of merges leads to it.
        merged = self._model.encode(_letters(tokens), num_threads=1)
        self._unmerged = {t: [i] for i, t in enumerate(tokens) if merged[i] != [i]}
        self._memo = TokenMemo(self._encode_spans)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end, from 0."""
        data, text_ends = joined(texts)
        starts, ends = _uncrossed(data, text_ends)
        ids, lengths = self._memo.ids(data, starts, ends)
        return ids, np.r_[0, np.cumsum(lengths)][np.r_[0, np.searchsorted(starts, text_ends)]]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids one after another, and where each id's bytes end, from 0."""
        lengths = self._ends[ids + 1] - self._ends[ids]
        return spread(self._bytes, self._ends[ids], lengths), np.r_[0, np.cumsum(lengths)]

    def _encode_spans(self, spans: list[bytes]) -> list[bytes]:
        cut = [_pre_tokens(x.decode()) for x in spans]
        tokens = [t.encode() for found in cut for t in found]
        ids = self._model.encode(_letters(tokens), num_threads=1)
        for i, t in enumerate(tokens if self._unmerged else ()):
            ids[i] = self._unmerged.get(t, ids[i])
        flat = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        ends = np.r_[0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))] * 4
        ends = ends[np.r_[0, np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))]].tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]


def _uncrossed(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the texts that no match of ``SPLIT_PATTERN`` crosses: usually words with the space before them.

    A match runs on over a space only where white space comes before it and white space or the end
    after it.  Bytes that may end or begin a white space character beyond ASCII count as such.
    """
    space = np.flatnonzero(data == 0x20)
    crossed = _MAY_END_SPACE[data[np.maximum(space - 1, 0)]] & _MAY_BEGIN_SPACE[data[space + 1]]
    starts = np.sort(np.r_[space[~crossed], 0, text_ends[:-1]], kind="stable")  # a text may start with an empty span
    last = np.searchsorted(starts, text_ends) - 1
    ends = np.r_[starts[1:], len(data)]
    ends[last] -= 1  # without the line feed after each text
    return starts, ends


def _pre_tokens(word: str) -> list[str]:
    """Matches of ``SPLIT_PATTERN``; plain words after a space, the bulk of any text, need no pattern."""
    if word[:1] == " ":
        if word[1:].isalpha():
            return [word]
        if word[-1] in ".," and word[1:-1].isalpha():
            return [word[:-1], word[-1]]
    return _MATCHES(word)


@lru_cache(maxsize=2)
def _bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType, value) -> DataFrame:
    """``df`` with one more column, ``value(batch)``; a column of that name is replaced."""
    kept = [f for f in df.schema if f.name != name]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                piece = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*(piece[f.name] for f in kept), value(piece)], names=[*(f.name for f in kept), name])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, kind)]))


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text; null and empty texts have none.

    ``vocabulary`` is the path of a rank file that every node can open.  Each match of
    ``SPLIT_PATTERN`` is encoded on its own; names of special tokens are ordinary text.
    """

    def ids(batch: pa.RecordBatch) -> pa.Array:
        found, ends = _bpe(vocabulary).encode(batch[text_col])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))

    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), ids)


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for; null and empty lists give none."""

    def raw(batch: pa.RecordBatch) -> pa.Array:
        lists = pc.fill_null(batch[ids_col], [])
        raw, ends = _bpe(vocabulary).decode(lists.flatten().to_numpy())
        lengths = pc.list_value_length(lists).to_numpy()
        offsets = ends[np.r_[0, np.cumsum(lengths)]].astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])

    return _with_column(docs, bytes_col, T.BinaryType(), raw)


def round_trip_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = encode(docs, path).select("doc_id", "ids")
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), "ids")
    return decode(counted, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
