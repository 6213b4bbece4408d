"""Which labels to look at again: mails that a spam model sees otherwise than their label says."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import presets, storage
from classkit.functions import hashing, text
from classkit.operators import mail as mail_ops
from classkit.operators import models
from classkit.operators import text_features as tf
from classkit.operators.common import cache_sized
from classkit.plans import text_job


def suspect_mail_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``path, label, margin, suspect`` of every mail whose label comes from a label line; suspects are written for review.

    See ``cross_fitted``.  The suspects lie in ``out_dir``/suspects, the clearest contradictions first.
    """
    out = out_dir or storage.new_run_dir(spark, "suspect_mail_labels")
    scored = cross_fitted(*text_job.mail_tables(spark, folder))
    against = F.when(F.col("label") == 1, F.col("margin") <= 0).otherwise(F.col("margin") > 0)
    scored.withColumn("suspect", against).write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    scored.where("suspect").orderBy(F.desc(F.abs("margin")), "path").write.parquet(f"{out}/suspects")
    return scored


def cross_fitted(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``path, label, margin``, each mail scored by a model that saw neither it nor a copy of it.

    Mails are cut into folds by the digest of their text, so equal texts share one and get equal margins.
    Each fold is scored by a linear SVM trained on the others, all with the regularisation that ranks
    the held-out mails best.
    """
    digest = text.content_digest(F.coalesce("content", F.lit(""))).alias("digest")
    counted = tf.hash_counts(tf.tokenize(files.select("path", "content", digest))).select("path", "digest", tf.FEATURES_COL)
    labelled, _ = mail_ops.label_mails(counted.dropDuplicates(["path"]), lines)
    rows = labelled.where(F.col("path").contains("TRAIN_")).select(
        "path", F.col("label").cast("double").alias("label"), tf.FEATURES_COL,
        hashing.fold_index(F.col("digest"), presets.TEXT_FOLDS).alias("fold"))
    cached, _ = cache_sized(rows, "path", text_job.TRAIN_ROWS_PER_PARTITION)
    value = presets.TEXT_REG_GRID[text_job.tune_text(cached).best_index]
    folds = []
    for k in range(presets.TEXT_FOLDS):
        model = text_job.fit_single(cached.where(F.col("fold") != k), value)
        folds.append(model.transform(cached.where(F.col("fold") == k)))
    scored = reduce(DataFrame.union, folds)
    return scored.select("path", F.col("label").cast("int").alias("label"), models.margin().alias("margin"))
