"""Streaming mail jobs: ingest, dedupe by content, and scoring of arriving mail files."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.functions import text
from classkit.operators import mail as mail_ops
from classkit.streaming import changelog

MAIL_SCHEMA = ("path string, file_name string, mail_id string, modification_time timestamp_ntz, "
               "length bigint, content string")


def ingest(files: DataFrame, out_dir: str, checkpoint: str):
    """Append each newly seen path to ``<out>/mails`` (null content to ``<out>/quarantine``).

    ``dropDuplicates`` keeps every seen path in the state store, so a path
    arriving again, in the same or a later batch, yields nothing; no
    watermark is used because late files must still be kept.
    """
    fresh = mail_ops.with_mail_ids(files.dropDuplicates(["path"])).withColumn(
        "file_name", text.file_name(F.col("path")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("content").isNotNull()).select(
            "path", "file_name", "mail_id", "modification_time", "length", "content"
        ).write.mode("overwrite").parquet(f"{out_dir}/mails/batch={batch_id}")
        batch.where(F.col("content").isNull()).select("path", F.lit("null_content").alias("reason")).write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    return fresh.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)


def mail_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.appended(spark, f"{out_dir}/mails", MAIL_SCHEMA)


def dedupe_paths(files: DataFrame, out_dir: str, checkpoint: str):
    """First stage of content dedupe: one row per distinct path with non-null content,
    carrying its modification time and a SHA-256 digest of the text (file sink, exactly once)."""
    rows = files.where(F.col("content").isNotNull()).select(
        "path", "modification_time", text.content_digest(F.col("content")).alias("digest"))
    return (rows.dropDuplicates(["path"]).writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/unique_paths").option("checkpointLocation", checkpoint))


def dedupe_groups(spark: SparkSession, out_dir: str, checkpoint: str):
    """Second stage: per digest, the copy with the smallest (modification_time, path) and the
    number of distinct paths, kept as a per-batch changelog."""
    unique = spark.readStream.schema("path string, modification_time timestamp_ntz, digest string").parquet(
        f"{out_dir}/unique_paths")
    groups = unique.groupBy("digest").agg(
        F.min(F.struct("modification_time", "path")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return (groups.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(f"{out_dir}/groups", ["digest"]))
            .option("checkpointLocation", checkpoint))


def unique_mails(spark: SparkSession, out_dir: str) -> DataFrame:
    groups = changelog.current(spark, f"{out_dir}/groups", ["digest"],
                               "digest string, first struct<modification_time:timestamp_ntz,path:string>, copies bigint, batch long")
    return groups.select(F.col("first.path").alias("path"), "copies")


def score(files: DataFrame, model: LinearSVCModel, out_dir: str, checkpoint: str):
    """Score each newly seen path once with a model trained before the stream started."""
    from classkit.plans.text_job import score_mails

    fresh = files.select("path", "content").dropDuplicates(["path"])

    def write(batch: DataFrame, batch_id: int) -> None:
        score_mails(batch, model).write.mode("overwrite").parquet(f"{out_dir}/predictions/batch={batch_id}")

    return fresh.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)


def predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.appended(spark, f"{out_dir}/predictions", "path string, margin double, prediction int")
