"""Mail and label queries of the spam job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import presets, storage
from classkit.functions import hashing, text
from classkit.operators import labels as label_ops
from classkit.operators import mail as mail_ops
from classkit.operators import text_features as tf
from classkit.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_files")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_label_lines")


def labelled_mails(spark: SparkSession, folder: str, columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Distinct mail files with their labels, and the dropped paths with reasons."""
    files = mail_ops.distinct_files(_files(spark, folder), ["path", *columns])
    return mail_ops.label_mails(files, _lines(spark, folder))


def counted_mails(spark: SparkSession, folder: str) -> DataFrame:
    """``path, features`` per distinct mail file.  Texts are counted where they are read, so only the
    sparse counts are shuffled; rows equal in path are copies."""
    return count_files(_files(spark, folder))


def count_files(files: DataFrame) -> DataFrame:
    """``counted_mails`` of any ``path, content`` rows."""
    counted = tf.hash_counts(tf.tokenize(files.select("path", "content")))
    return counted.select("path", tf.FEATURES_COL).dropDuplicates(["path"])


def labelled_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Hashed term counts of the labelled mails, and the dropped paths with reasons."""
    return mail_ops.label_mails(counted_mails(spark, folder), _lines(spark, folder))


def split_mails(spark: SparkSession, folder: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Labelled mails with their repeatable ``split``."""
    labelled, _ = labelled_mails(spark, folder, columns)
    return mail_ops.with_split(labelled)


# -- ids, ingest, labels -----------------------------------------------------

def mail_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct path: ``has_id`` and the text ``mail_id`` after the last ``TRAIN_``."""
    paths = _files(spark, folder).select("path").distinct()
    return mail_ops.with_mail_ids(paths).select("path", "has_id", "mail_id")


def ingest_mail_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean mail table and the null-content quarantine; return the mail table."""
    out = out_dir or storage.new_run_dir(spark, "mail_corpus")
    mails, quarantined = mail_ops.ingest_corpus(_files(spark, folder))
    mails.write.mode("overwrite").parquet(f"{out}/mails")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/mails")


def ingest_mail_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the label table, the invalid-line quarantine and the conflicting ids; return the label table."""
    out = out_dir or storage.new_run_dir(spark, "mail_labels")
    lines = _lines(spark, folder)
    label_ops.resolved_labels(lines).write.mode("overwrite").parquet(f"{out}/labels")
    label_ops.invalid_label_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    label_ops.conflicting_labels(lines).write.mode("overwrite").parquet(f"{out}/conflicts")
    return spark.read.parquet(f"{out}/labels")


def bad_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    return label_ops.invalid_label_lines(_lines(spark, folder))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    return label_ops.conflicting_labels(_lines(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    return label_ops.label_balance(_lines(spark, folder))


def attach_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``path, mail_id, label`` of every labelled mail; the dropped paths and their
    reasons are written beside it (``<run>/dropped``)."""
    out = out_dir or storage.new_run_dir(spark, "attach_labels")
    labelled, dropped = labelled_mails(spark, folder)
    dropped.write.mode("overwrite").parquet(f"{out}/dropped")
    return labelled.select("path", "mail_id", "label")


def unlabeled_mails(spark: SparkSession, folder: str) -> DataFrame:
    _, dropped = labelled_mails(spark, folder)
    return dropped


def orphan_labels(spark: SparkSession, folder: str) -> DataFrame:
    return mail_ops.orphan_labels(_files(spark, folder), _lines(spark, folder))


def duplicate_contents(spark: SparkSession, folder: str) -> DataFrame:
    return mail_ops.duplicate_contents(_files(spark, folder))


# -- tokens and term counts --------------------------------------------------

def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    files = mail_ops.distinct_files(_files(spark, folder), ["path", "content"])
    return tf.tokenize(files).select("path", "tokens")


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(spark, folder)


def hash_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``path, slot, count``: raw token counts in 1000 hashed slots, one row per occupied slot."""
    return tf.term_count_rows(counted_mails(spark, folder), ["path"])


def token_stats(spark: SparkSession, folder: str) -> DataFrame:
    tokens = F.col("tokens")
    return _tokens(spark, folder).select(
        "path",
        F.size(tokens).cast("long").alias("tokens"),
        F.size(F.filter(tokens, lambda t: t == "")).cast("long").alias("empty_tokens"),
        F.size(F.array_distinct(tokens)).cast("long").alias("distinct_tokens"),
    )


def top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens: counts are partial aggregates, and
    the top-k is a per-partition take-ordered merged on one task (k rows each)."""
    exploded = _tokens(spark, folder).select("path", F.explode("tokens").alias("token")).where(F.col("token") != "")
    per_mail = exploded.groupBy("token", "path").agg(F.count(F.lit(1)).alias("_c"))
    counts = per_mail.groupBy("token").agg(F.sum("_c").alias("n"), F.count(F.lit(1)).alias("mails"))
    top = counts.orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("token").asc())))
    return ranked.select(F.col("rank").cast("int"), "token", "n", "mails")


# -- splits ------------------------------------------------------------------

def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    return split_mails(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def preview(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """First ``k`` labelled mails of each split by path (two take-ordered top-k, no group in one task)."""
    df = split_mails(spark, folder).select("split", "path", "label")
    parts = [df.where(F.col("split") == s).orderBy("path").limit(k) for s in ("train", "test")]
    return parts[0].unionByName(parts[1])


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    df = split_mails(spark, folder)
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    counts = df.agg(
        F.sum((is_train & (F.col("label") == 1)).cast("long")).alias("tr1"),
        F.sum((is_train & (F.col("label") == 0)).cast("long")).alias("tr0"),
        F.sum((is_test & (F.col("label") == 1)).cast("long")).alias("te1"),
        F.sum((is_test & (F.col("label") == 0)).cast("long")).alias("te0"),
        F.sum(is_test.cast("long")).alias("test_rows"),
    )
    majority = F.when(F.coalesce("tr1", F.lit(0)) > F.coalesce("tr0", F.lit(0)), F.lit(1)).otherwise(F.lit(0))
    test_rows = F.coalesce("test_rows", F.lit(0))
    wrong = F.when(majority == 1, F.coalesce("te0", F.lit(0))).otherwise(F.coalesce("te1", F.lit(0)))
    return counts.select(
        majority.alias("majority_label"),
        test_rows.alias("test_rows"),
        F.round(F.when(test_rows > 0, wrong / test_rows), 6).alias("test_error"),
    )


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """How many test mails have a byte-equal text in train (grouped by a SHA-256 of the text)."""
    digest = text.content_digest(F.coalesce(F.col("content"), F.lit("")))
    files = _files(spark, folder).select("path", digest.alias("_d")).distinct()
    df = mail_ops.with_split(mail_ops.label_mails(files, _lines(spark, folder))[0])
    groups = df.groupBy("_d").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("tr"),
        F.sum((F.col("split") == "test").cast("long")).alias("te"),
    )
    shared = (F.col("tr") > 0) & (F.col("te") > 0)
    totals = groups.agg(
        F.sum(shared.cast("long")).alias("shared_texts"),
        F.sum(F.when(F.col("tr") > 0, F.col("te")).otherwise(0)).alias("test_rows"),
        F.sum("te").alias("_te"),
    )
    return totals.select(
        F.coalesce("shared_texts", F.lit(0)).cast("long").alias("shared_texts"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.round(F.when(F.col("_te") > 0, F.col("test_rows") / F.col("_te")).otherwise(F.lit(0.0)), 6).alias("test_share"),
    )


def assign_folds(spark: SparkSession, folder: str, folds: int = presets.TEXT_FOLDS) -> DataFrame:
    train = split_mails(spark, folder).where(F.col("split") == "train")
    return train.select("path", hashing.fold_index(F.col("path"), folds).alias("fold"))


def text_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``path, split, label, slot, count`` for every labelled mail and occupied slot."""
    df = mail_ops.with_split(labelled_counts(spark, folder)[0])
    return tf.term_count_rows(df, ["path", "split", "label"])


def text_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the long-form feature table of the spam model and return it."""
    out = out_dir or storage.new_run_dir(spark, "text_features")
    text_feature_rows(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def spam_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per token of the labelled mails: spam and other mails that contain it, and its chi-squared statistic.

    Each mail's distinct tokens are taken where it is read; the two class totals are the only values
    that pass through the driver.
    """
    words = F.array_remove(F.array_distinct("tokens"), "").alias("tokens")
    files = tf.tokenize(_files(spark, folder).select("path", "content")).select("path", words).dropDuplicates(["path"])
    is_spam, is_ham = (F.count(F.when(F.col("label") == value, 1)) for value in (1, 0))
    spam, ham = labelled_mails(spark, folder)[0].agg(is_spam, is_ham).first()
    tokens = mail_ops.label_mails(files, _lines(spark, folder))[0].select("label", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(is_spam.alias("spam_mails"), is_ham.alias("ham_mails"))
    s, h = F.col("spam_mails").cast("double"), F.col("ham_mails").cast("double")
    total = float(spam + ham)
    divisor = F.lit(float(spam) * ham) * (s + h) * (total - s - h)
    return counts.withColumn("chi2", F.when(divisor != 0, total * F.pow(s * ham - h * spam, 2) / divisor))
