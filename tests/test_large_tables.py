"""What must hold at any size: blocks, partitions, folders of part files, damaged files, repeated merges."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from classkit import storage
from classkit.operators import stay_features, stays
from classkit.operators.common import cache_sized
from classkit.plans import mail_queries, stay_queries, stream_queries
from classkit.streaming import changelog


def test_cached_partitions_follow_the_rows(spark):
    cached, rows = cache_sized(spark.range(600), "id", 10)
    assert (rows, cached.rdd.getNumPartitions()) == (600, 60)
    cached.unpersist()


def test_damaged_tables_are_errors_and_missing_ones_are_empty(spark, scratch_dir):
    assert storage.read_if_written(spark, f"{scratch_dir}/none") is None
    assert changelog.appended(spark, f"{scratch_dir}/none", "a int").collect() == []
    os.makedirs(f"{scratch_dir}/damaged")
    with open(f"{scratch_dir}/damaged/part-0.parquet", "wb") as out:
        out.write(b"made-up bytes that are no table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        changelog.appended(spark, f"{scratch_dir}/damaged", "a int").collect()


@pytest.mark.parametrize("query,table", [(stream_queries.stream_spam_rate_hourly, "mail_scores"),
                                         (stream_queries.stream_ingest_stays, "stays")])
def test_streams_read_files_and_folders_alike(spark, sf0001, scratch_dir, query, table):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    out = f"{scratch_dir}/out"
    from_folder = sorted(map(str, query(spark, scratch_dir, out).collect()))
    assert from_folder == sorted(map(str, query(spark, sf0001).collect()))
    assert from_folder == sorted(map(str, query(spark, scratch_dir, out).collect()))  # restarted


def test_merging_extracts_in_any_order(spark, sf0001, scratch_dir):
    extracts = spark.read.parquet(f"{sf0001}/stays.parquet")
    middle = extracts.selectExpr("percentile_approx(unix_micros(cast(extracted_at as timestamp)), 0.5)").first()[0]
    early = F.expr(f"unix_micros(cast(extracted_at as timestamp)) < {middle}")
    old, new = extracts.where(early), extracts.where(~early)

    def merged(*parts):
        table = None
        for part in parts:
            table = stays.merge_stays(table, part)
        return sorted(map(str, stays.current_stays(table).collect()))

    assert merged(old, new) == merged(new, old) == merged(new, old, new) == merged(extracts)
    for name, part in (("a", old), ("b", new)):
        part.write.parquet(f"{scratch_dir}/{name}/stays.parquet")
    for name in ("b", "a", "a"):
        table = stay_queries.upsert_stay_records(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/current")
        old.limit(3).write.parquet(f"{scratch_dir}/current/table-9-stopped-before-{name}", mode="ignore")  # as a stopped merge leaves it
    assert sorted(map(str, table.collect())) == merged(extracts)


def test_unseen_indicators(spark):
    """An indicator value above all fitted ones takes no slot, or its own when kept."""
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer

    rows = spark.createDataFrame([(0,), (1,), (2,)], "x int")
    for keep, want in ((False, [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]),
                       (True, [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 1.0]])):
        model = OneHotEncoder(inputCols=["x"], outputCols=["v"], handleInvalid="keep" if keep else "error").fit(rows)
        known = SQLTransformer(statement=f"SELECT *, {stay_features._known_indicator('x', 3, keep)} AS known FROM __THIS__")
        test = known.transform(spark.createDataFrame([(0,), (1,), (2,), (100,)], "x int"))
        assert [r["v"].toArray().tolist() for r in model.setInputCols(["known"]).transform(test).orderBy("x").collect()] == want


def test_mail_texts_are_not_shuffled(spark, sf0001):
    for query in (mail_queries.hash_term_counts, mail_queries.text_feature_rows, mail_queries.duplicate_contents,
                  mail_queries.split_leakage):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan()
        leaves = [line for line in plan.toString().splitlines() if "Exchange" in line]
        assert leaves and not any("content" in line for line in leaves)
