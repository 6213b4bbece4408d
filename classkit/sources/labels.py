"""Headerless ``id,label`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.operators import labels as label_ops


def read_label_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as ``file_name, line`` (LF, CR LF and CR end a line)."""
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid ``(mail_id, label)`` pairs, with ``conflict`` true when an id has both labels."""
    valid = label_ops.valid_label_lines(read_label_lines(spark, root))
    pairs = valid.select("mail_id", "label").distinct()
    status = label_ops.label_status(valid).select("mail_id", "conflict")
    return pairs.join(status, "mail_id", "inner").select("mail_id", "label", "conflict")
