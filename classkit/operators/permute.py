"""A repeatable random permutation of rows that no single task has to hold."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classkit.functions.hashing import unit_hash

ROWS_PER_BUCKET = 100_000


def _placed(rows: DataFrame, key: str, seed: str, buckets: int) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2, ... in an order that only the keys and the seed decide.

    Rows are dealt into buckets by their hash and numbered in each; the sizes of the buckets before
    it, one small row each, say where a bucket starts.
    """
    spot: Column = unit_hash(F.coalesce(F.col(key).cast("string"), F.lit("")), seed)
    spread = rows.withColumn("_spot", spot).withColumn("_bucket", F.floor(F.col("_spot") * buckets))
    sizes = spread.groupBy("_bucket").agg(F.count("*").alias("_n"))
    starts = sizes.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("_bucket").orderBy("_spot", key)) - 1
    return spread.withColumn("_nth", nth).join(starts, "_bucket").withColumn("place", F.col("_start") + F.col("_nth")).drop(
        "_spot", "_bucket", "_n", "_nth", "_start")


def with_dealt_values(rows: DataFrame, key: str, columns: list[str], out: str = "dealt") -> DataFrame:
    """``rows`` with ``out``, a struct of another row's ``columns``; each row's values go to exactly one row.

    ``key`` must be unique.  The same rows get the same values whatever their order or partitions.
    """
    buckets = max(1, math.ceil(rows.count() / ROWS_PER_BUCKET))
    giving = _placed(rows.select(key, F.struct(*columns).alias(out)), key, "giving", buckets).select("place", out)
    return _placed(rows, key, "taking", buckets).join(giving, "place").drop("place")
