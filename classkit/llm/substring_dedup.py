"""Removal of long word passages that occur more than once.

A passage of ``window`` words that starts at word i of one document and word j of another holds
two equal short windows whose start positions both lie in a difference cover modulo ``period``:
for every difference of two positions there is one shift that moves both into the cover.  So only
short windows at cover positions are hashed and compared.  Around those that repeat, the full
windows are hashed and compared in turn, which settles each passage exactly up to collisions of
64-bit hashes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.chunks import Chunks, Totals
from classkit.llm.words import Windows, Words, member, window_starts
from classkit.sources.tables import read_table

WINDOW = 35
PERIOD = 21


def difference_cover(period: int) -> list[int]:
    """A smallest set of residues whose differences give every residue modulo ``period``."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)
    raise ValueError(f"no difference cover modulo {period}")


class _Passages:
    """The windows of one chunk's documents."""

    def __init__(self, texts: pa.Array, window: int, period: int, cover: np.ndarray):
        self.words = Words(texts)
        self.windows = Windows(self.words.hashes())
        self.window, self.period, self.short = window, period, window - period + 1
        first = self.words.first
        starts = window_starts(first, self.short)
        position = starts - np.repeat(first[:-1], np.maximum(np.diff(first) - self.short + 1, 0))
        self.anchors = starts[cover[position % period]]
        self.starts = window_starts(first, window)

    def anchor_keys(self) -> np.ndarray:
        return self.windows.at(self.anchors, self.short)

    def near(self, totals: Totals) -> np.ndarray:
        """Starts of the full windows that hold a repeated anchor at the reach of a shift."""
        seen = np.zeros(len(self.words.starts) + self.period + 1, np.int64)
        seen[self.anchors[totals.of(self.anchor_keys()) > 1] + 1] = 1
        seen = np.cumsum(seen)
        return self.starts[seen[self.starts + self.period] > seen[self.starts]]

    def keep(self, totals: Totals) -> np.ndarray:
        """Whether each word stays."""
        hit = self.starts[totals.of(self.windows.at(self.starts, self.window)) > 1]
        change = np.zeros(len(self.words.starts) + 1, np.int64)
        np.add.at(change, hit, 1)
        np.add.at(change, hit + self.window, -1)
        return np.cumsum(change)[:-1] == 0


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = WINDOW,
                           period: int = PERIOD) -> DataFrame:
    """Every row of ``docs`` without the words covered by a repeated window of ``window`` words.

    Adds ``kept_text`` (the words left, joined by one space), ``n_words`` and ``n_removed``; input
    columns of these names are replaced.  Windows are compared within and across documents as they
    stand in the input.  All copies go, so two equal documents of ``window`` words or more both end
    up empty.  Null, empty and shorter texts lose nothing.  Repeated rows count as further
    documents.  An empty table gives an empty result.
    """
    if not 1 <= period <= window:
        raise ValueError("period must lie between 1 and window")
    cover = np.isin(np.arange(period), difference_cover(period))
    chunks = Chunks(docs, id_col, text_col)

    def passages(rows: pa.StructArray) -> _Passages:
        return _Passages(member(rows, text_col), window, period, cover)

    def full_keys(p: _Passages, anchors: Totals) -> np.ndarray:
        return p.windows.at(p.near(anchors), window)

    def cut(rows: pa.StructArray, p: _Passages, anchors: Totals, full: Totals) -> pa.Table:
        stays, w = p.keep(full), p.words
        kept_before = np.r_[0, np.cumsum(stays)]
        removed = w.counts - np.diff(kept_before[w.first])
        return pa.table({"row": rows, "kept_text": w.texts(stays), "n_words": w.counts,
                         "n_removed": removed})

    added = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
             T.StructField("n_removed", T.LongType())]
    out = chunks.rounds(passages, [_Passages.anchor_keys, full_keys], cut, T.StructType([chunks.frame.schema["row"], *added]))
    names = [x.name for x in added]
    return out.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in names), *names)


def dedup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and the digest of the text left of every document once repeated passages are cut."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                               F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
