"""Runs of repeated words against brute force."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from classkit.llm.periodic_runs import find_runs, run_report, runs

SCHEMA = "doc_id long, text string, runs string, period int"  # two names that the operator uses itself


def brute(w: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(len(w) // 2, 0, -1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= 2 * q:
                found[i, j + q - i] = q  # a smaller period of the same stretch replaces a larger one
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items() if length >= least)


def made_up(rng: random.Random) -> list[str]:
    out = []
    while len(out) < rng.choice([0, 5, 11, 12, 40, 150]):
        turn = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghijklmnop") for _ in range(rng.randint(1, 9))]
        out += (turn * rng.randint(1, 6))[:rng.randint(1, 40)]
    return out


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(400):
        w = made_up(rng)
        assert runs([ord(c) for c in w], least) == brute(w, least)


def test_report_of_whole_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(made_up(rng)) for _ in range(150)] + [None, "", " \n", "x\n" * 12, "x " * 11, "É a\tÉ  a " * 5]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(2)
    found = run_report(table).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        w = (texts[r.doc_id] or "").split()
        all_runs = brute(w, 12)
        gone = {i for start, length, q in all_runs for i in range(start + q, start + length)}
        best = min(all_runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert r.n_runs == len(all_runs)
        assert (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in all_runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert find_runs(table).columns == ["doc_id", "text", "period", "runs", "collapsed"]
    assert run_report(table.limit(0)).collect() == []


def test_long_repetitive_texts_take_time_in_proportion():
    turn = random.Random(2).choices(range(50), k=700)
    start = time.process_time()
    assert runs(turn * 150) == [(0, 105_000, 700)]
    assert runs([1] * 100_000) == [(0, 100_000, 1)]
    assert time.process_time() - start < 10
