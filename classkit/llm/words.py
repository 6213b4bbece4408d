"""Words of many texts as numpy hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  All six are single bytes in UTF-8, so words are found without decoding.  A word's hash is
a polynomial in its bytes modulo 2**64, taken from running sums; the same sums over word hashes
give the hash of any word window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 18  # bytes hashed at once
SPACES = b" \t\n\v\f\r"
_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 2**64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, m, np.uint64)]) for m in (_MULTIPLIER, inverse))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers_up_to(1 << max(18, (size - 1).bit_length()))
    return up[:size], down[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and do not overlap."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(out):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        piece = data[base:ends[j - 1]]
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * up[:-1], out=sums[1:])
        s = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[s]) * down[s]
        i = j
    return mix(out)


def one_of(data: np.ndarray, choice: bytes) -> np.ndarray:
    """Whether each byte is one of ``choice``."""
    return np.isin(np.arange(256), list(choice))[data]


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line feed after each, and the position after each line feed."""
    raw = [b"" if x is None else x for x in texts.cast(pa.large_binary()).to_pylist()]
    return np.frombuffer(b"\n".join([*raw, b""]), np.uint8), np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)


def spread(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[starts[i]:starts[i] + lengths[i]]`` of every i, one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


class TokenMemo:
    """Token ids of text spans, each distinct span being encoded once while it is remembered.

    ``encode`` takes distinct spans as bytes and returns each one's ids as the bytes of an int32 array.
    With ``fold_case`` spans that differ in the case of A-Z alone count as one.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 500_000, fold_case: bool = False):
        self._encode, self._limit, self._codes = encode, limit, _FOLDED if fold_case else _CODES
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, spans: list[bytes]) -> None:
        found = self._encode(spans)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = len(self._flat) + np.cumsum(lengths) - lengths
        self._flat = np.concatenate([self._flat, np.frombuffer(b"".join(found), np.int32)])
        self._keys, self._starts, self._lengths = (
            np.concatenate(x) for x in zip((self._keys, self._starts, self._lengths), (keys, starts, lengths)))
        order = np.argsort(self._keys)
        self._keys, self._starts, self._lengths = self._keys[order], self._starts[order], self._lengths[order]

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans one after another, and how many each span has."""
        hashes = span_hashes(data, starts, ends, self._codes)
        order = np.argsort(hashes)
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
        first = order[new]
        keys = hashes[first]
        if len(self._keys) > self._limit:
            self._forget()
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        unknown = self._keys[at] != keys if len(self._keys) else np.ones(len(keys), bool)
        if unknown.any():
            raw, at = data.tobytes(), first[unknown]
            self._learn(keys[unknown], [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
        place = np.empty(len(order), np.int64)
        place[order] = np.searchsorted(self._keys, keys)[np.cumsum(new) - 1]
        lengths = self._lengths[place]
        return spread(self._flat, self._starts[place], lengths), lengths


class Words:
    """The words of a column of texts, null texts having none; ``separators`` are the bytes between words.

    ``data`` holds the texts' bytes with a line feed after each; word w lies in
    ``data[starts[w]:ends[w]]`` and text t has the words ``first[t]`` to ``first[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, separators: bytes = SPACES):
        self.data, text_ends = joined(texts)
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(one_of(self.data, separators), out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.r_[0, np.searchsorted(self.starts, text_ends)]
        self._codes = _FOLDED if fold_case else _CODES

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return span_hashes(self.data, self.starts, self.ends, self._codes)

    def texts(self, stays: np.ndarray) -> pa.Array:
        """Each text's words that stay, joined by one space."""
        data, texts = self.data.tobytes(), []
        for a, b in zip(self.first[:-1], self.first[1:]):
            at = a + np.flatnonzero(stays[a:b])
            texts.append(b" ".join([data[s:e] for s, e in zip(self.starts[at].tolist(), self.ends[at].tolist())]))
        return pa.array(texts, pa.binary()).cast(pa.string())


class Windows:
    """Hashes of runs of words, from the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        up, self._down = _powers(len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[:-1], out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix((self._sums[starts + length] - self._sums[starts]) * self._down[starts])


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Index of each word that begins ``length`` words of one text."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    return np.arange(room.sum()) + np.repeat(first[:-1] - np.r_[0, np.cumsum(room)[:-1]], room)


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[slice]:
    """The rows of ``texts`` in order, cut so that a slice holds about ``size`` bytes or one longer text."""
    ends, at = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield slice(at, end)
        at = end


def column(table: pa.Table, name: str) -> pa.Array:
    """A column as one array."""
    found = table[name].combine_chunks()
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def member(rows: pa.StructArray, name: str) -> pa.Array:
    """A field of struct rows, null where the row is."""
    return pc.struct_field(rows, [rows.type.get_field_index(name)])
