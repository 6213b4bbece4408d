"""Streaming upsert of stay extracts into the current stay table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.streaming import changelog


CURRENT_SCHEMA = ("stay_id bigint, latest struct<extracted_at:timestamp_ntz,stay_days:int,albumin:double>, "
                  "seen array<timestamp_ntz>, batch long")


def upsert(stays: DataFrame, out_dir: str, checkpoint: str):
    """Per stay: the version with the latest ``extracted_at`` and the set of extract times seen.

    A row older than the stored version loses the ``max`` and changes nothing
    but the set (which it can only join if its time is new).  The set is
    bounded by the versions of one stay.
    """
    current = stays.groupBy("stay_id").agg(
        F.max(F.struct("extracted_at", "stay_days", "albumin")).alias("latest"),
        F.collect_set("extracted_at").alias("seen"),
    )
    return (current.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(f"{out_dir}/current", ["stay_id"]))
            .option("checkpointLocation", checkpoint))


def current_stays(spark: SparkSession, out_dir: str) -> DataFrame:
    table = changelog.current(spark, f"{out_dir}/current", ["stay_id"], CURRENT_SCHEMA)
    return table.select(
        "stay_id", F.col("latest.extracted_at").alias("extracted_at"), F.size("seen").cast("long").alias("versions"),
        F.col("latest.stay_days").alias("stay_days"), F.col("latest.albumin").alias("albumin"),
    )
