"""The corpus pipeline on rows with repeated or missing ids and missing labels."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long"


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(120))


def row(doc_id: int | None, text: str | None, lang: str | None = "x") -> tuple:
    return doc_id, "web", lang, text, len(text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: a row given three times, an id with two texts, null ids, and near copies."""
    a, b, c, d, e, f, g = map(made_up_text, range(7))
    return [*[row(1, a)] * 3, row(2, b), row(2, c), row(None, d), row(None, e), row(None, e), row(5, f), row(4, f + " more"), row(None, f),
            row(6, g)]


@pytest.mark.parametrize("lang", [None, "x"])
def test_language_stage_drops_only_texts_without_letters(spark, lang):
    docs = spark.createDataFrame([row(i, t, lang) for i, t in enumerate(["made up", "één", None, "", "12 34"])], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_language_stage_names_missing_languages(spark):
    """Made-up texts in two alphabets, every fifth without a label."""
    rng = random.Random(1)
    docs = [row(i, "".join(rng.choices("abc " if i % 2 else "éüö ", k=200)), None if i % 5 == 0 else "xy"[i % 2]) for i in range(200)]
    table = spark.createDataFrame(docs, SCHEMA)
    found = corpus_pipeline.known_language(spark, table, "")
    assert found.columns == table.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "xy"[i % 2] for i in range(200)}


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 9, 11)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_document_is_lost_on_the_way(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).where("start = 0")
    assert sorted((r.doc_id for r in found.collect()), key=str) == [1, 2, 2, 4, 6, None, None]
