"""Bound phrases against direct counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from classkit.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"  # two names that the operator uses itself


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, with set phrases, all separators, two languages and none."""
    rng = random.Random(8)
    phrases = ["New york city", "new York", "a a a a a a", "é b", "x_y  z\tw", "never apart. never apart", "one two three four five six"]
    texts = []
    for _ in range(120):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))]
        texts.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\f", "? "]) for p in parts))
    texts += [None, "", " . ", "\n"] + [texts[0]] * 3
    return [(i, t, rng.choice(["en", "fr", None]), "old", 5) for i, t in enumerate(texts)]


def expected(rows: list[tuple], least: int, longest: int, listed: int) -> list[tuple]:
    fold = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = {}
    for (lang, *w), a in f.items():
        if len(w) < 2 or a < least:
            continue
        if any(len(v) > len(w) + 1 and v[0] == lang and b >= a and any(list(v[i:i + len(w)]) == w for i in range(1, len(v) - len(w) + 1))
               for v, b in f.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[(lang, *w[:k])] * f[(lang, *w[k:])]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[(lang, *w[:k])], f[(lang, *w[k:])]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:listed], 1))


@pytest.mark.parametrize("least, longest, listed", [(20, 5, 2000), (5, 4, 7), (8, 2, 50)])
def test_phrases_equal_direct_counts(spark, rows, least, longest, listed):
    found = collocations(spark.createDataFrame(rows, SCHEMA), least=least, longest=longest, listed=listed)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, least, longest, listed)


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts of a made-up corpus of 10**13 words."""
    from classkit.llm import phrases

    counts = [("x", None, 0, 10**13), ("x", "a", 1, 10**12 + 7), ("x", "b", 1, 10**12 + 9), ("x", "a b", 2, 10**12 + 3)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *a, **k: table)
    row = collocations(table).collect()[0]
    assert row.score == 1000 * row.a * row.n // (row.l * row.r) == 9999


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
