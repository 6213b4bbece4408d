"""The quality network on held-out texts, and the samples that models are fitted on."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from classkit.llm import quality_net
from classkit.llm.language_id import fit_languages, identify
from classkit.llm.samples import hashed_sample

SCHEMA = "doc_id long, text string, quality int, score string"  # a name that the operator uses itself


def made_up(rng: random.Random, good: bool) -> str:
    """Made-up text; a bad one has signs after many words, wherever they stand."""
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(rng.randint(5, 900))]
    return " ".join(w if good or rng.random() < 0.5 else w + rng.choice(["$$", "##"]) for w in words)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 3 > 0), int(i % 3 > 0), "old") for i in range(600)]
    rows += [(600, None, 1, "old"), (601, "", None, "old"), (602, "a" * 500_000, 7, "old"), (602, "a" * 500_000, 7, "old")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    net = quality_net.fit_quality(docs.drop("quality"), docs.where("doc_id % 5 > 0"))
    scored = quality_net.score_quality(docs, net)
    assert scored.columns == ["doc_id", "text", "quality", "score", "predicted"]
    found = scored.collect()
    assert len(found) == len(rows)
    unseen = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 600]
    assert sum(r.predicted == r.quality for r in unseen) / len(unseen) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert len({r.score for r in found if r.doc_id == 602}) == 1


def test_a_sign_at_the_end_of_a_long_text_counts():
    """Every byte lies in a chunk together with its neighbours."""
    from classkit.llm.byte_filters import windows
    import numpy as np
    import pyarrow as pa

    for n in (0, 1, 250, 251, 252, 255, 256, 257, 600):
        text = bytes(np.arange(n) % 200 + 30).decode("latin-1").encode("ascii", "replace").decode()
        x, doc, own = windows(pa.array([text, "x"]), 256, 252)
        whole = text.encode() + b"\n"
        for i in range(max(len(whole) - 4, 0)):
            assert any(whole[i:i + 5] in bytes(row) for row in x[doc == 0])
        assert own[doc == 0].min() > 0


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", None, "old")], SCHEMA)
    assert quality_net.fit_quality(docs, docs) is None
    assert quality_net.score_quality(docs, None).first().score == 0.5
    assert quality_net.score_quality(docs.limit(0), None).collect() == []


def test_samples_do_not_grow_with_partitions(spark):
    """A rare label keeps all its rows, a common one the same rows however the table is cut."""
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 5000 == 7, "rare").when(F.col("id") % 3 > 0, "common").alias("label"))
    taken = [hashed_sample(rows.repartition(n), "id", "label", 50).collect() for n in (1, 40)]
    assert taken[0] == taken[1]
    assert [r.label for r in taken[0]] == ["common"] * 50 + ["rare"] * 4


def test_a_rare_language_is_learned(spark):
    """One row in 2,000 is in a made-up language of other letters."""
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("éüö " if i % 2000 == 3 else "abc ", k=300)), "y" if i % 2000 == 3 else "x") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(40)
    found = identify(docs, fit_languages(docs.where("doc_id != 6003"), rows=60)).where("lang_pred = 'y'")
    assert sorted(r.doc_id for r in found.collect()) == [3, 2003, 4003, 6003]
