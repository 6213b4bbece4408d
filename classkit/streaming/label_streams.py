"""Streaming upsert of label lines into a one-label-per-id table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.operators import labels as label_ops
from classkit.streaming import changelog


def upsert(lines: DataFrame, out_dir: str, checkpoint: str):
    """Per mail id: smallest and largest valid label and the line count (order-independent)."""
    valid = label_ops.parse_label_lines(lines).where(F.col("valid"))
    per_id = valid.groupBy("mail_id").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("lines"))
    return (per_id.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(f"{out_dir}/labels", ["mail_id"]))
            .option("checkpointLocation", checkpoint))


def quarantine(lines: DataFrame, out_dir: str, checkpoint: str):
    """Invalid lines with their reason, appended through a file sink."""
    bad = label_ops.parse_label_lines(lines).where(~F.col("valid")).select("file_name", "line_no", "line", "reason")
    return (bad.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/quarantine")
            .option("checkpointLocation", checkpoint))


def label_table(spark: SparkSession, out_dir: str) -> DataFrame:
    table = changelog.current(spark, f"{out_dir}/labels", ["mail_id"],
                              "mail_id string, lo int, hi int, lines bigint, batch long")
    conflict = F.col("lo") != F.col("hi")
    return table.select("mail_id", F.when(~conflict, F.col("lo")).alias("label"), conflict.alias("conflict"))
