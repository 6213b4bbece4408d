"""Phrases whose words occur together far more often than chance explains.

Words and phrases are counted per language in the whole corpus, short ones first: a longer phrase is
counted only where its parts are frequent, since a phrase is never more frequent than its parts.
The counts then lie in two orders.  By its first words a phrase meets the counts of its beginnings,
by its last words those of its endings, and in both it meets the phrases that are one word longer.
Each meeting is a merge join of sorted counts, so no table of counts has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.chunks import Chunks, Totals
from classkit.llm.stored import stored
from classkit.llm.words import Windows, Words, member, mix, one_of, span_hashes
from classkit.sources.tables import read_table

LEAST = 100  # occurrences of a phrase
LONGEST = 5  # words
LISTED = 2000  # phrases per language
_UNKNOWN = "und"
_GAPS = b" \t"
_ENDS = b".,;:!?\n\v\f\r"  # no phrase reaches over one of these
_IN_TURN = 2  # single words are counted first, then pairs, then all longer phrases at once


class _Phrases:
    """The phrases of one chunk's texts, named by their first word; ``least`` occurrences make one frequent."""

    def __init__(self, rows: pa.StructArray, least: int):
        self.words, self.least = Words(member(rows, "text"), fold_case=True, separators=_GAPS + _ENDS), least
        lang = member(rows, "lang").dictionary_encode()
        self.langs, self.lang = lang.dictionary.to_pylist(), np.repeat(np.asarray(lang.indices), self.words.counts)
        names = [x.encode() + b"\n" for x in self.langs]
        ends = np.cumsum([0, *map(len, names)])
        self._salt = span_hashes(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:])
        # Every text ends with a line feed, so no piece reaches over two texts.
        self._piece = np.cumsum(one_of(self.words.data, _ENDS))[self.words.starts]
        self._windows = Windows(self.words.hashes())
        self._known: dict[int, np.ndarray] = {}

    def keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A hash of each phrase and its language."""
        return mix(self._windows.at(starts, length) ^ self._salt[self.lang[starts]])

    def possible(self, length: int, totals: tuple[Totals, ...]) -> np.ndarray:
        """The phrases of ``length`` words in one piece whose parts, of the longest length counted before, are frequent."""
        n = max(len(self._piece) - length + 1, 0)
        starts, part = np.flatnonzero(self._piece[:n] == self._piece[length - 1:]), min(length - 1, _IN_TURN)
        if part:
            before = np.zeros(len(self._piece) + 1, np.int64)
            before[self.frequent(part, totals) + 1] = 1
            before, parts = np.cumsum(before), length - part + 1
            starts = starts[before[starts + parts] - before[starts] == parts]
        return starts

    def frequent(self, length: int, totals: tuple[Totals, ...]) -> np.ndarray:
        if length not in self._known:
            starts = self.possible(length, totals)
            self._known[length] = starts[totals[min(length - 1, _IN_TURN)].of(self.keys(starts, length)) >= self.least]
        return self._known[length]

    def named(self, length: int, totals: tuple[Totals, ...]) -> tuple[np.ndarray, np.ndarray]:
        """One start of each frequent phrase that no earlier chunk holds, and how often the phrase occurs in the corpus."""
        starts, found = self.frequent(length, totals), totals[min(length - 1, _IN_TURN)]
        keys, at = np.unique(self.keys(starts, length), return_index=True)
        place, _ = found.places(keys)
        return starts[at[found.first[place]]], found.totals[place[found.first[place]]]


def phrase_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, least: int = LEAST,
                  longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    ``phrase`` is its words in lower case (A-Z) joined by one space, ``words`` their number.  Rows with a null
    phrase add up to all words of the language.  Null texts have no words; a null language is ``und``.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit(_UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))

    def keys(lengths: range):
        return lambda p, *totals: np.concatenate([p.keys(p.possible(k, totals), k) for k in lengths])

    def count(rows: pa.StructArray, p: _Phrases, *totals: Totals) -> pa.Table:
        found = [(lang, None, 0, n) for lang, n in zip(p.langs, np.bincount(p.lang, minlength=len(p.langs)).tolist()) if n]
        raw, starts, ends = p.words.data.tobytes(), p.words.starts, p.words.ends
        for length in range(1, longest + 1):
            found_at, n = p.named(length, totals)
            for i, times in zip(found_at.tolist(), n.tolist()):
                words = [raw[a:b] for a, b in zip(starts[i:i + length].tolist(), ends[i:i + length].tolist())]
                found.append((p.langs[p.lang[i]], b" ".join(words).lower().decode(), length, times))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.string(), pa.int32(), pa.int64()))]
                        if found else [[]] * 4, names=["lang", "phrase", "words", "n"])

    in_turn = [keys(range(k, k + 1)) for k in range(1, min(longest, _IN_TURN) + 1)]
    at_once = [keys(range(_IN_TURN + 1, longest + 1))] if longest > _IN_TURN else []
    return Chunks(docs, "id", "text").rounds(lambda rows: _Phrases(rows, least), in_turn + at_once, count, T.StructType([
        T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("words", T.IntegerType()),
        T.StructField("n", T.LongType())]), least=least)


def _words(first: str, last: str) -> Column:
    """The words of ``phrase`` from number ``first`` to ``last``, one of which is an end of it."""
    return F.expr(f"substring_index(substring_index(phrase, ' ', {last}), ' ', {first} - {last} - 1)")


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, least: int = LEAST,
                 longest: int = LONGEST, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two words or more is cut in two where chance explains it best.  ``a``, ``l`` and ``r``
    count the phrase and its two parts, ``n`` all words, and ``score`` is 1000 a n / (l r), rounded down.
    A phrase that never occurs but inside one longer phrase is left out.  Ties go to the more frequent
    phrase, then by phrase.  Null and empty texts add nothing; repeated rows count each time; an empty
    table gives an empty result.
    """
    counts = stored(phrase_counts(docs, id_col, text_col, lang_col, least=least, longest=longest), "phrase-counts")
    phrases, n_words = counts.where("phrase is not null"), counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    longer = phrases.where("words > 2").select("lang", "n", F.explode(F.array(_words("1", "words - 1"), _words("2", "words"))).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    several = phrases.where("words > 1").withColumnRenamed("n", "a").join(most.hint("merge"), ["lang", "phrase"], "left")
    cuts = several.where("most is null or most < a").select(
        "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"begin": _words("1", "k"), "end": _words("k + 1", "words")})
    by_begin = phrases.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l")).hint("merge")
    by_end = phrases.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r")).hint("merge")
    scored = cuts.join(by_begin, ["lang", "begin"]).join(by_end, ["lang", "end"]).join(n_words, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= listed).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The most strongly bound phrases of each language of the documents."""
    return collocations(read_table(spark, tables, "documents"))
