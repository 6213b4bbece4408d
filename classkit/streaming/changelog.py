"""Keyed tables kept as a per-batch changelog.

A streaming aggregation in update mode emits, for each key it touched in a
micro-batch, the key's full new value.  ``write_batch`` stores those rows in
``<table>/batch=<id>``, overwriting the folder, so replaying a batch after a
failure writes the same rows again.  ``current`` reads the table as it stands:
per key, the row of the latest batch.

After every so many batches the writer merges: it stores the table as it then stands beside the
batches, in ``<table>-merged``, and names it in ``<table>-merges`` once it is complete.  Readers take
the last merged table and only the batches after it.  Older batches stay, but nothing reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import storage
from classkit.operators.common import first_per_key


MERGE_EVERY = 50  # batches; together they should hold about as many rows as the table


def batch_writer(table: str, key: list[str], merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            _merge(batch.sparkSession, table, key, batch_id)

    return write


def _merge(spark: SparkSession, table: str, key: list[str], batch_id: int) -> None:
    """Store the latest row per key after ``batch_id``.  A merge that stops half way is never named."""
    rows = _written(spark, table)
    if rows is None:
        return
    folder = f"{batch_id}-{uuid.uuid4().hex}"
    first_per_key(rows, key, [F.col("batch").desc()]).write.parquet(f"{table}-merged/{folder}")
    done = spark.createDataFrame([(batch_id, folder)], "batch long, folder string")
    done.coalesce(1).write.mode("append").parquet(f"{table}-merges")


def _written(spark: SparkSession, table: str) -> DataFrame | None:
    """The last merged table and the batches after it, with the batch that wrote each row; None if there is neither."""
    batches = storage.read_if_written(spark, table)
    merges = storage.read_if_written(spark, f"{table}-merges")
    last = merges.orderBy(F.desc("batch"), "folder").first() if merges is not None else None
    if last is None:
        return batches
    merged = spark.read.parquet(f"{table}-merged/{last['folder']}")
    return merged if batches is None else merged.unionByName(batches.where(F.col("batch") > last["batch"]))


def current(spark: SparkSession, table: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Latest row per key across all written batches."""
    df = _written(spark, table)
    if df is None:  # no micro-batch has written yet
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema).drop("batch")
    latest = first_per_key(df, key, [F.col("batch").desc()])
    return latest.drop("batch")


def appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of an append-only per-batch table (empty with ``schema`` when nothing was written)."""
    df = storage.read_if_written(spark, table)
    return spark.createDataFrame([], schema) if df is None else df.drop("batch")


def run_to_end(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has read everything."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
