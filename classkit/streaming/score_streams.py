"""Hourly spam counts over stored mail scores read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.streaming import changelog

UNIQUE_SCHEMA = "run_id string, mail_id string, scored_at timestamp_ntz, margin double"


def unique_scores(scores: DataFrame, out_dir: str, checkpoint: str):
    """First stage: drop null/NaN margins and rows repeated in (run_id, mail_id, scored_at) (file sink)."""
    valid = scores.where(F.col("margin").isNotNull() & ~F.isnan("margin")).select(
        "run_id", "mail_id", "scored_at", "margin")
    return (valid.dropDuplicates(["run_id", "mail_id", "scored_at"]).writeStream.format("parquet")
            .outputMode("append").option("path", f"{out_dir}/unique").option("checkpointLocation", checkpoint))


def hourly(spark: SparkSession, out_dir: str, checkpoint: str):
    """Second stage: per run and UTC hour, rows and rows with a positive margin.

    No watermark: every row counts however late it arrives; the state is one
    row per (run, hour).
    """
    unique = spark.readStream.schema(UNIQUE_SCHEMA).parquet(f"{out_dir}/unique")
    counts = unique.groupBy("run_id", F.window("scored_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("margin") > 0).cast("long")).alias("spam"))
    return (counts.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(f"{out_dir}/hourly", ["run_id", "window_start"]))
            .option("checkpointLocation", checkpoint))


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    table = changelog.current(spark, f"{out_dir}/hourly", ["run_id", "window_start"],
                              "run_id string, window_start timestamp_ntz, n bigint, spam bigint, batch long")
    return table.select("run_id", "window_start", "n", "spam", F.round(F.col("spam") / F.col("n"), 6).alias("spam_share"))
