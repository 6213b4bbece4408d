"""Shuffled inputs: the permutation, and what it says about a fitted model."""

from __future__ import annotations

from pyspark.sql import functions as F

from classkit.operators import permute
from classkit.operators.stays import latest_stays
from classkit.sources.tables import read_table


def test_dealt_values_are_a_repeatable_permutation(spark, monkeypatch):
    monkeypatch.setattr(permute, "ROWS_PER_BUCKET", 50)
    rows = spark.range(1000).select(F.col("id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id") * 2).alias("v"))
    first = {r.k: r.dealt.v for r in permute.with_dealt_values(rows, "k", ["v"]).collect()}
    again = {r.k: r.dealt.v for r in permute.with_dealt_values(rows.orderBy(F.desc("k")).repartition(5), "k", ["v"]).collect()}
    assert first == again and len(first) == 1000
    assert sorted(map(str, first.values())) == sorted(str(2 * k if k % 7 else None) for k in range(1000))
    assert sum(v == 2 * k for k, v in first.items()) < 20
    assert permute.with_dealt_values(rows.limit(0), "k", ["v"]).collect() == []
