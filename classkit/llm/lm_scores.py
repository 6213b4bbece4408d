"""Stupid-backoff language-model scores of documents.

The counts of all n-grams are gathered from the whole corpus, single words first: each chunk of
documents sends its distinct n-grams with their counts to the tasks that own their hash ranges, and
gets the corpus totals back.  A longer n-gram is counted only where its shorter parts occur twice or
more, since only then can it do so too.  A word's score is the share of its context's occurrences that it follows; where the
n-gram is unseen, ``backoff`` times the score under a context one word shorter.  A document's own
n-grams are taken out of the totals first, since they would make every n-gram of it seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.chunks import Chunks, Totals
from classkit.llm.words import Windows, Words, member, mix, window_starts
from classkit.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 8 << 20  # larger chunks hold fewer distinct n-grams in all
_ANY_WORD = np.uint64(0x5851F42D4C957F2D)  # key that counts all words


class _Ngrams:
    """The n-grams of one chunk's texts, by their first word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.counts, self.first, self._hashes = words.counts, words.first, words.hashes()
        self._windows = Windows(self._hashes)
        self._repeated: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def starts(self, n: int) -> np.ndarray:
        """The words that begin an n-gram of ``n`` words."""
        return window_starts(self.first, n)

    def keys(self, starts: np.ndarray, n: int) -> np.ndarray:
        return self._windows.at(starts, n) if n > 1 else self._hashes[starts]

    def words(self) -> np.ndarray:
        """The keys of all words, and one more key for every word."""
        return np.concatenate([self._hashes, np.full(len(self._hashes), _ANY_WORD)])

    def repeated(self, n: int, totals: tuple[Totals, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams that occur twice or more: their first words, keys and totals."""
        if n not in self._repeated:
            starts = self.candidates(n, totals)
            keys = self.keys(starts, n)
            total = totals[n - 1].of(keys)
            self._repeated[n] = starts[total > 1], keys[total > 1], total[total > 1]
        return self._repeated[n]

    def candidates(self, n: int, totals: tuple[Totals, ...]) -> np.ndarray:
        """The first words of the n-grams whose two parts, one word shorter, occur twice or more; all words if n is 1."""
        starts = self.starts(n)
        if n > 1:
            found = np.zeros(len(self._hashes), bool)
            found[self.repeated(n - 1, totals)[0]] = True
            starts = starts[found[starts] & found[starts + 1]]
        return starts

    def longer(self, *totals: Totals) -> np.ndarray:
        """The keys of the n-grams one word longer than those counted last that can occur twice."""
        n = len(totals) + 1
        return self.keys(self.candidates(n, totals), n)

    def elsewhere(self, n: int, totals: tuple[Totals, ...]) -> np.ndarray:
        """Per word, how often the n-gram that begins there occurs in other documents."""
        out, text = np.zeros(len(self._hashes), np.int64), np.repeat(np.arange(len(self.counts)), self.counts)
        at, keys, total = self.repeated(n, totals)
        order = np.argsort(mix(keys ^ mix(text[at].astype(np.uint64))))
        keys, at = keys[order], at[order]
        text = text[at]
        new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)])
        own = np.diff(new, append=len(keys))
        out[at] = total[order] - np.repeat(own, own)
        return out


def _log_scores(ngrams: _Ngrams, totals: tuple[Totals, ...], backoff: float) -> np.ndarray:
    """Natural log of every word's score."""
    in_text = np.arange(ngrams.counts.sum()) - np.repeat(ngrams.first[:-1], ngrams.counts)  # words before it
    n_words = totals[0].of(np.array([_ANY_WORD]))[0] - np.repeat(ngrams.counts, ngrams.counts)
    context = ngrams.elsewhere(1, totals)
    score = np.log(np.maximum(context, 1) / np.maximum(n_words, 1))
    for k in range(1, len(totals)):
        whole = ngrams.elsewhere(k + 1, totals)
        score += np.where(in_text >= k, np.log(backoff), 0.0)
        seen = np.flatnonzero(whole)
        score[seen + k] = np.log(whole[seen] / context[seen])
        context = whole
    return score


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, order: int = ORDER,
                   backoff: float = BACKOFF) -> DataFrame:
    """(id, n_words, log_score, mean_log_score) per row: how well the other rows' n-grams predict its words.

    A word that no other row holds scores as if it occurred once.  Null, empty and blank texts have no
    words, log_score 0 and a null mean.  Repeated rows are further documents and so predict each
    other.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chunks = Chunks(docs, "id", "text", chunk_bytes=CHUNK_BYTES)

    def score(rows: pa.StructArray, ngrams: _Ngrams, *totals: Totals) -> pa.Table:
        text = np.repeat(np.arange(len(rows)), ngrams.counts)
        sums = np.bincount(text, _log_scores(ngrams, totals, backoff), len(rows))
        return pa.table({"id": member(rows, "id"), "n_words": ngrams.counts, "log_score": sums})

    keys = [_Ngrams.words, *[_Ngrams.longer] * (order - 1)]
    scored = chunks.rounds(lambda rows: _Ngrams(member(rows, "text")), keys, score, T.StructType([
        docs.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())]))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.try_divide("log_score", "n_words").alias("mean_log_score"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document under the counts of all others."""
    return backoff_scores(read_table(spark, tables, "documents"))
