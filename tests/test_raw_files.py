"""Readers of raw files on trees that the tests write."""

from __future__ import annotations

import os

import pytest
from classkit.sources import corpus


def test_empty_files_are_kept_on_request(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/a b")
    for name, text in {"a b/one+%.txt": "x\r\ny", "a b/two é.txt": "", "three": ""}.items():  # made-up mails
        with open(f"{scratch_dir}/{name}", "w", newline="") as out:
            out.write(text)
    assert [tuple(r) for r in corpus.read_corpus(spark, scratch_dir).collect()] == [("a b/one+%.txt", "x\r\ny")]
    assert sorted(tuple(r) for r in corpus.read_corpus(spark, scratch_dir, keep_empty=True).collect()) == [
        ("a b/one+%.txt", "x\r\ny"), ("a b/two é.txt", ""), ("three", "")]


def test_a_tree_with_empty_files_is_read_once(spark, scratch_dir):
    for name in ("full", "empty"):  # made-up mails
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write("x" * (name == "full"))
    plan = corpus.read_corpus(spark, scratch_dir, keep_empty=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
