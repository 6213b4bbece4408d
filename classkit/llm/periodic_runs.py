"""Stretches of a text in which the same words come round again and again, found and cut to one turn.

The words of a text go into a suffix automaton.  Its suffix links form a tree in which the path from
the state of a prefix up to the root holds all endings of that prefix.  Every state remembers where
its word sequence ended last.  The next word's access to the tree walks the path as a link-cut tree
does: in segments of one colour, the last end, recolouring them to the new end.  When the new end
lies d words after a segment's last end, and the segment holds endings of d words, the last d words
stood right before as well: a square.  Squares of one period at consecutive ends make up a run.

The automaton is complete before the walk, so its tree no longer changes.  A stack of segments on each
heavy path is then all that the access needs: it always recolours the upper part of a path, and
a word costs a number of steps that grows with the logarithm of the text.

Most texts have no runs.  Every word of a run lies in a short window that occurs twice in the run,
so only stretches covered by such windows are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.words import Windows, Words, member, mix, slices

LEAST = 12  # words of a run; it must hold two periods as well
_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


class SuffixAutomaton:
    """``ends[i]`` is the state of the first i + 1 words; ``link`` and ``length`` describe the tree of endings."""

    def __init__(self, words: list[int]):
        self.link, self.length, self.ends = [-1], [0], []
        self._word, self._to, self._more = [-1], [-1], {}  # a state's first way on, and the further ones of a few states
        last = 0
        for word in words:
            last = self._append(word, last)
            self.ends.append(last)

    def _state(self, length: int, link: int, word: int = -1, to: int = -1) -> int:
        self.length.append(length)
        self.link.append(link)
        self._word.append(word)
        self._to.append(to)
        return len(self.link) - 1

    def _append(self, word: int, last: int) -> int:
        first, to, more, link, length = self._word, self._to, self._more, self.link, self.length
        new, p = self._state(length[last] + 1, 0), last
        while p >= 0:
            if first[p] == word:
                q = to[p]
                break
            if first[p] < 0:
                first[p], to[p] = word, new
            else:
                ways = more.setdefault(p, {})
                if word in ways:
                    q = ways[word]
                    break
                ways[word] = new
            p = link[p]
        else:
            return new
        if length[q] == length[p] + 1:
            link[new] = q
            return new
        copy = self._state(length[p] + 1, link[q], first[q], to[q])
        if q in more:
            more[copy] = dict(more[q])
        while p >= 0:
            if first[p] == word:
                if to[p] != q:
                    break
                to[p] = copy
            elif more[p][word] == q:
                more[p][word] = copy
            else:
                break
            p = link[p]
        link[q] = link[new] = copy
        return new

    def heavy_paths(self) -> list[int]:
        """The path of each state: a state shares that of its parent if it has the most states below it."""
        link, order = self.link, np.argsort(self.length, kind="stable").tolist()
        below, heavy, path = [1] * len(link), [0] * len(link), [0] * len(link)
        for v in reversed(order[1:]):
            p = link[v]
            below[p] += below[v]
            if not heavy[p] or below[v] > below[heavy[p]]:
                heavy[p] = v
        for v in order[1:]:
            path[v] = path[link[v]] if heavy[link[v]] == v else v
        return path


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of every place where the same words, themselves no repetition, stand twice in a row."""
    automaton = SuffixAutomaton(words)
    link, length, path = automaton.link, automaton.length, automaton.heavy_paths()
    stacks: list[list[tuple[int, int]]] = [[] for _ in link]  # (longest ending, last end) of segments, the uppermost last
    for end, state in enumerate(automaton.ends):
        passed = []
        while state > 0:
            stack, reach = stacks[path[state]], length[state]
            cut = len(passed)
            while stack and stack[-1][0] <= reach:
                passed.append(stack.pop())
            if stack and (len(passed) == cut or passed[-1][0] < reach):
                passed.append((reach, stack[-1][1]))
            passed[cut:] = reversed(passed[cut:])
            stack.append((reach, end))
            state = link[path[state]]
        shorter = 0
        for longest, before in reversed(passed):
            if shorter < end - before <= longest:
                yield end, end - before
            shorter = longest


def runs(words: list[int], least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least`` words or more, by start, then period."""
    open_: dict[int, list[int]] = {}  # per period, the start of the latest run and its last word
    found = []

    def close(period: int) -> None:
        start, last = open_[period]
        if last - start + 1 >= least:
            found.append((start, last - start + 1, period))

    for end, period in squares(words):
        run = open_.get(period)
        if run and run[1] == end - 1:
            run[1] = end
        else:
            if run:
                close(period)
            open_[period] = [end - 2 * period + 1, end]
    for period in open_:
        close(period)
    return sorted(found)


def _stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(first word, word after the last) of the stretches that can hold a run, texts being cut at ``first``."""
    size, windows = least // 2, Windows(hashes)
    cuts = np.stack([first[:-1], first[1:]])
    while True:
        cuts = cuts[:, cuts[1] - cuts[0] >= least]
        room = cuts[1] - cuts[0] - size + 1
        stretch = np.repeat(np.arange(cuts.shape[1]), room)
        starts = np.arange(room.sum()) + np.repeat(cuts[0] - np.cumsum(room) + room, room)
        keys = mix(windows.at(starts, size) ^ mix(stretch.astype(np.uint64)))
        order = np.argsort(keys)
        same = np.r_[False, keys[order][1:] == keys[order][:-1], False]
        twice = np.zeros(len(keys), bool)
        twice[order] = (same[1:] | same[:-1])[:len(keys)]
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, starts[twice], 1)
        np.add.at(change, starts[twice] + size, -1)
        covered = np.r_[0, np.cumsum(change)[:-1] > 0, 0]
        inner = np.zeros(len(hashes) + 1, bool)
        inner[cuts] = True  # stretches that touch stay apart
        edge = np.diff(covered) != 0
        begins = np.flatnonzero(covered[1:].astype(bool) & (edge | inner))
        ends = np.flatnonzero(covered[:-1].astype(bool) & (edge | inner))
        if np.array_equal(np.stack([begins, ends]), cuts):
            return list(zip(*cuts.tolist()))
        cuts = np.stack([begins, ends])


def find_runs(docs: DataFrame, text_col: str = "text", *, least: int = LEAST) -> DataFrame:
    """``docs`` with ``runs``, the repetitions in each text, and ``collapsed``, its words without them.

    A run is a longest stretch of words in which every word equals the one ``period`` words before, with the
    smallest such period, at least two periods and ``least`` words.  Runs are (start, length, period),
    words being numbered from 0, by start, then period.  Of each run the first period stays.  Null and
    empty texts have no runs and an empty ``collapsed``.  Input columns of the result's names are
    replaced; repeated rows and an empty table stay as they are.
    """
    if least < 2:
        raise ValueError("a run has two words at least")
    added = ["runs", "collapsed"]
    kept = [c for c in docs.columns if c not in added or c == text_col]

    def search(batches):
        for batch in batches:
            texts = member(batch["row"], text_col)
            for part in slices(texts):
                words, n = Words(texts[part]), part.stop - part.start
                hashes, found = words.hashes(), [[] for _ in range(n)]
                stays = np.ones(len(hashes), bool)
                for begin, end in _stretches(hashes, words.first, least):
                    text = int(np.searchsorted(words.first, begin, side="right")) - 1
                    ids = np.unique(hashes[begin:end], return_inverse=True)[1].tolist()
                    for start, length, period in runs(ids, least):
                        stays[begin + start + period:begin + start + length] = False
                        found[text].append((int(begin + start - words.first[text]), length, period))
                yield pa.RecordBatch.from_arrays([batch["row"][part], pa.array(found, _RUNS), words.texts(stays)], names=["row", *added])

    rows = docs.select(F.struct(*kept).alias("row"))
    found = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in _RUNS.value_type.names]))
    out = rows.mapInArrow(search, T.StructType([rows.schema["row"], T.StructField("runs", found), T.StructField("collapsed", T.StringType())]))
    return out.select(*(F.col("row")[c].alias(c) for c in kept if c not in added), *added)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, least: int = LEAST) -> DataFrame:
    """Per row, the number of runs, the longest one (nulls without any), and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    found = find_runs(docs.select(id_col, F.col(text_col).alias("text")), least=least)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
