"""Finding what texts share without moving the texts to each other.

Documents are dealt into chunks of a few megabytes.  Each chunk reports its distinct 64-bit keys
(hashes of word windows, say) once, sorted and cut into key ranges; one task per range adds the
counts of all chunks and tells each chunk which of its keys occur often enough.  A very common key
costs one entry per chunk, however many documents hold it, and no pair of documents is ever formed.

A report is cut into a fixed number of ranges, so the messages grow in proportion to the chunks.
When there are more chunks than one task can add up, teams of chunks are added up first, and their
sums are exchanged over finer ranges in the same way.

Runs of sorted keys travel as differences, and all numbers byte by byte: first the lowest byte of
each, then the next.  High bytes are then long runs of zeros, which compression removes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classkit.llm.words import column

CHUNK_BYTES = 4 << 20
RANGE_BITS = 6  # a report is cut into 64 ranges
SUMMED = 256  # reports on one range that a task adds up, at most
_REPORT = "part long, owner int, keys binary, counts binary"
_ANSWER = "part long, owner int, marks binary, totals binary, first binary"


class Totals:
    """How often the reported keys occur in the corpus, for those that occur often enough.

    ``first`` marks the keys that this chunk, of all that hold them, is the first to have reported.
    """

    def __init__(self, keys: np.ndarray, totals: np.ndarray, first: np.ndarray | None = None):
        self.keys, self.totals = keys, totals.astype(np.int64)
        self.first = np.ones(len(keys), bool) if first is None else first

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the sorted ``keys`` would stand among the totals, and whether it does."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The total of each key; 1 for keys that are too rare or were not reported."""
        order, out = np.argsort(keys), np.ones(len(keys), np.int64)  # a search for sorted keys is several times as fast
        at, known = self.places(keys[order])
        out[order[known]] = self.totals[at[known]]
        return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and their counts, by sorting; np.unique hashes, which takes many times as long here."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[new], np.diff(new, append=len(keys))


def _runs(keys: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """(range, its keys) of sorted keys, a range being the keys that agree in their first ``bits`` bits."""
    part = keys >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.diff(part)) + 1
    return [(int(p[0]), run) for p, run in zip(np.split(part, cuts), np.split(keys, cuts)) if len(run)]


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _unpacked_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(raw), dtype=np.uint64)


def _report(keys: np.ndarray, counts: np.ndarray, owner: int, bits: int) -> pa.Table:
    """The distinct sorted keys of a chunk or a team and their counts, one row per key range."""
    runs = _runs(keys, bits)
    counts = np.split(counts.astype(np.uint64), np.cumsum([len(run) for _, run in runs])[:-1]) if runs else []
    return pa.table({
        "part": pa.array([part for part, _ in runs], pa.int64()),
        "owner": pa.array([owner] * len(runs), pa.int32()),
        "keys": pa.array([_packed(np.diff(run, prepend=np.uint64(0))) for _, run in runs], pa.binary()),
        "counts": pa.array([_packed(c) for c in counts], pa.binary()),
    })


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[new], np.add.reduceat(counts[order], new) if len(keys) else counts


def _added_up(reports: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of reports on one range, and their totals."""
    keys = [np.zeros(0, np.uint64), *(_unpacked_keys(x) for x in reports["keys"].to_pylist())]
    counts = [np.zeros(0, np.uint64), *(_unpacked(x) for x in reports["counts"].to_pylist())]
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _answers(reports: pa.Table, totals: Totals, least: int) -> pa.Table:
    """For each report, a mark for each of its keys that tells whether it occurs often enough, and for those keys their totals
    and whether the report is the first with it."""
    answers: list[tuple] = [()] * reports.num_rows
    free = totals.first.copy()
    for i in np.argsort(np.asarray(reports["owner"]), kind="stable").tolist():
        at, known = totals.places(_unpacked_keys(reports["keys"][i].as_py()))
        known &= totals.totals[at] >= least if len(totals.keys) else False
        at = at[known]
        answers[i] = np.packbits(known).tobytes(), _packed(totals.totals[at].astype(np.uint64)), np.packbits(free[at]).tobytes()
        free[at] = False
    columns = zip(*answers) if answers else [[]] * 3
    return pa.table([column(reports, "part"), column(reports, "owner"), *(pa.array(x, pa.binary()) for x in columns)],
                    names=["part", "owner", "marks", "totals", "first"])


def _bits(raw: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(raw, np.uint8), count=count).view(bool)


def _answered(sent: np.ndarray, answer: pa.Table, bits: int, least: int) -> Totals:
    """The totals of the distinct sorted keys ``sent``, from the answer to their report; ``least`` each if it has marks alone."""
    answer = answer.sort_by("part").to_pydict()
    runs = [run for _, run in _runs(sent, bits)]
    keys = [np.zeros(0, np.uint64), *(run[_bits(marks, len(run))] for run, marks in zip(runs, answer["marks"], strict=True))]
    if "totals" not in answer:
        return Totals(np.concatenate(keys), np.full(sum(map(len, keys)), least))
    totals = [np.zeros(0, np.uint64), *map(_unpacked, answer["totals"])]
    first = [np.zeros(0, bool), *(_bits(x, len(k)) for x, k in zip(answer["first"], keys[1:]))]
    return Totals(np.concatenate(keys), np.concatenate(totals), np.concatenate(first))


class Chunks:
    """Rows of ``docs`` in chunks, their number in proportion to the bytes of text.

    ``frame`` has (chunk, row) with every input column inside row.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, *, chunk_bytes: int = CHUNK_BYTES,
                 range_bits: int = RANGE_BITS, summed: int = SUMMED):
        size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        self.n, self.bits, self.summed = max(1, math.ceil(size / chunk_bytes)), range_bits, summed
        dealt = F.xxhash64(id_col, F.when(F.col(id_col).isNull(), F.col(text_col)))
        self.frame = docs.select(F.pmod(dealt, F.lit(self.n)).cast("int").alias("chunk"), F.struct("*").alias("row"))

    def answers(self, reports: DataFrame, least: int, owners: int | None = None, level: int = 1) -> DataFrame:
        """The answer to each row of ``reports``: which keys occur ``least`` times or more in all reports, and their totals."""
        owners, bits = owners or self.n, self.bits * (level + 1)
        if owners <= self.summed:
            return reports.groupBy("part").applyInArrow(
                lambda table: _answers(table, Totals(*_added_up(table)), least), _ANSWER)

        def add_up(table: pa.Table) -> pa.Table:
            return _report(*_added_up(table), table["team"][0].as_py(), bits)

        def pass_on(table: pa.Table, answer: pa.Table) -> pa.Table:
            return _answers(table, _answered(_added_up(table)[0], answer, bits, least), least)

        teams = reports.withColumn("team", F.shiftright("owner", self.bits)).groupBy("part", "team")
        above = self.answers(teams.applyInArrow(add_up, _REPORT), least, (owners >> self.bits) + 1, level + 1)
        above = above.select(F.shiftright("part", self.bits).alias("range"), "owner", "part", "marks", "totals", "first")
        return teams.cogroup(above.groupBy("range", "owner")).applyInArrow(pass_on, _ANSWER)

    def rounds(self, view: Callable[[pa.StructArray], Any], keys: Sequence[Callable[..., np.ndarray]],
               work: Callable[..., pa.Table], schema, *, least: int = 2) -> DataFrame:
        """Run ``work(rows, view(rows), *totals)`` on each chunk, with the corpus totals of the keys of each round.

        ``keys[r](view(rows), *totals)`` gives the keys of a chunk in round r, with repeats, from the
        ``keys[r](view(rows), *totals)`` gives the keys of a chunk in round r, with repeats.  It can leave out
        what earlier rounds have ruled out: it is told which of their keys reach ``least``, with that as their
        total.  ``work`` gets the totals themselves, from ``least`` on.  Keys are made anew in every round
        and so need not come back: an answer has one bit for each.
        """
        bits = self.bits

        def look(table: pa.Table, answer: pa.Table | None, until: int) -> tuple[pa.StructArray, Any, list[Totals]]:
            rows, totals = column(table, "row"), []
            seen = view(rows)
            for r in range(until):
                mine = answer.filter(pc.equal(answer["round"], r))
                totals.append(_answered(_distinct(keys[r](seen, *totals))[0], mine, bits, least))
            return rows, seen, totals

        def report(table: pa.Table, answer: pa.Table | None, r: int) -> pa.Table:
            _, seen, totals = look(table, answer, r)
            return _report(*_distinct(keys[r](seen, *totals)), table["chunk"][0].as_py(), bits)

        def later(r: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
            return lambda table, answer: report(table, answer, r)

        chunks = self.frame.groupBy("chunk")
        told = self.answers(chunks.applyInArrow(lambda table: report(table, None, 0), _REPORT), least).withColumn("round", F.lit(0))
        for r in range(1, len(keys)):
            marks = told.select("round", "part", "owner", "marks")
            sent = chunks.cogroup(marks.groupBy("owner")).applyInArrow(later(r), _REPORT)
            told = told.union(self.answers(sent, least).withColumn("round", F.lit(r)))

        def finish(table: pa.Table, answer: pa.Table) -> pa.Table:
            rows, seen, totals = look(table, answer, len(keys))
            return work(rows, seen, *totals)

        return chunks.cogroup(told.groupBy("owner")).applyInArrow(finish, schema)
