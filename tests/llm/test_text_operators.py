"""Operators over word windows against brute force on small rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classkit.llm import chunks
from classkit.llm.jaccard_join import near_duplicates
from classkit.llm.lm_scores import backoff_scores
from classkit.llm.substring_dedup import difference_cover, drop_repeated_passages
from classkit.llm.words import column, member

SCHEMA = "doc_id long, text string, chunk string, n_words string"  # two names that the operators use themselves


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: shared passages, copies, near copies, repeats within a text, null, blank and short ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "a b", "Word."]
    passage = [rng.choice(vocabulary) for _ in range(50)]
    texts = [None, "", " \n\t", "one", "one", "One two", "three  four\nfive six seven"]
    for i in range(25):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(1, 120))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + passage[:rng.choice([0, 34, 35, 50])] + own[at:]))
    base = [rng.choice(vocabulary) for _ in range(80)]
    for i in range(12):
        edited = list(base)
        edited[rng.randrange(80)] = f"edit{i}"
        texts += [" ".join(edited)] * (1 + i % 2)
    texts += [" ".join(base[i:] + [f"tail{j}" for j in range(i)]) for i in range(0, 40, 4)]
    texts.append(" ".join(passage * 3))
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def test_difference_cover_has_every_difference():
    for period in (1, 2, 7, 13, 21):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_go(spark, rows):
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "chunk", "kept_text", "n_words", "n_removed"]
    texts = {i: words(t) for i, t, *_ in rows}
    windows = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    for r in found.collect():
        w = texts[r.doc_id]
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_near_duplicates_equal_all_pairs(spark, rows):
    fold = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = {}
    for i, t, *_ in rows:
        w = words((t or "").translate(fold))
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), component[i]) for i, s in sets.items()]
    assert len(set(component.values())) < len(sets) - 10


def test_backoff_scores_equal_direct_counts(spark, rows):
    texts = {i: words(t) for i, t, *_ in rows}

    def grams(w):
        return Counter(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))

    total = sum((grams(w) for w in texts.values()), Counter())
    n = sum(map(len, texts.values()))
    for r in backoff_scores(spark.createDataFrame(rows, SCHEMA)).collect():
        w, others, score = texts[r.doc_id], total.copy(), 0.0
        others.subtract(grams(w))
        for p in range(len(w)):
            for k in range(min(2, p), -1, -1):
                gram = tuple(w[p - k:p + 1])
                if k == 0:
                    score += math.log(max(others[gram], 1) / max(n - len(w), 1))
                elif others[gram] > 0:
                    score += math.log(others[gram] / others[gram[:-1]])
                    break
                else:
                    score += math.log(0.4)
        assert r.n_words == len(w) and r.log_score == pytest.approx(score)
        assert (r.mean_log_score is None) == (not w)


def test_totals_and_keys_keep_their_width():
    """Two chunks with three billion of one key each, and keys that differ in high bits alone."""
    keys = np.array([5, 5 + 2**40, 5 + 2**50], np.uint64)
    counts = np.array([3 * 10**9, 1, 2], np.uint64)
    reports = pa.concat_tables([chunks._report(keys[:n], counts[:n], i, 6) for i, n in enumerate((2, 3))])
    answers = chunks._answers(reports, chunks.Totals(*chunks._added_up(reports)), 2)
    totals = chunks._answered(keys, answers.slice(1), 6, 2)
    assert totals.first.tolist() == [False, False, True]
    assert totals.of(np.append(keys, np.uint64(6))).tolist() == [6 * 10**9, 2, 2, 1]


def test_messages_grow_in_proportion_and_totals_stay_right(spark):
    """Numbers as texts, in so many chunks that their sums are exchanged over several levels."""
    def values(rows):
        return np.array([int(x) for x in member(rows, "text").to_pylist()], np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def total(rows, keys, totals):
        return pa.table({"id": member(rows, "id"), "total": totals.of(keys)})

    sent = []
    for n in (4000, 16000):
        docs = spark.range(n).select("id", (F.col("id") % (n // 4)).cast("string").alias("text"))
        few = chunks.Chunks(docs, "id", "text", chunk_bytes=100, range_bits=2, summed=4)
        found = few.rounds(values, [lambda keys: keys], total, "id long, total long")
        assert found.groupBy("total").count().collect() == [(4, n)]
        reports = few.frame.groupBy("chunk").applyInArrow(
            lambda t: chunks._report(np.sort(values(column(t, "row"))), np.ones(len(t)), t["chunk"][0].as_py(), 2), chunks._REPORT)
        sent.append(reports.count() / few.n)
    assert sent[1] <= sent[0] * 1.1


@pytest.mark.parametrize("operator", [drop_repeated_passages, near_duplicates, backoff_scores])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
