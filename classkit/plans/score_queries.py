"""Queries judging stored scoring runs of the deployed mail and stay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import presets
from classkit.operators import calibration
from classkit.operators import labels as label_ops
from classkit.operators import metrics
from classkit.operators import scores as score_ops
from classkit.operators import stays as stay_ops
from classkit.sources.tables import read_table

CLASSES = list(range(presets.NUM_STAY_CLASSES))


def _stay_pairs(spark: SparkSession, folder: str) -> DataFrame:
    latest = stay_ops.latest_stays(read_table(spark, folder, "stays"))
    return score_ops.stay_outcomes(read_table(spark, folder, "stay_scores"), latest)


def _mail_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    labels = label_ops.resolved_labels(read_table(spark, folder, "mail_label_lines"))
    return score_ops.mail_outcomes(read_table(spark, folder, "mail_scores"), labels)


def predict_from_margins(spark: SparkSession, folder: str) -> DataFrame:
    preds, _ = score_ops.stay_predictions(read_table(spark, folder, "stay_scores"))
    return preds


def unusable_stay_scores(spark: SparkSession, folder: str) -> DataFrame:
    _, unusable = score_ops.stay_predictions(read_table(spark, folder, "stay_scores"))
    return unusable


def select_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return _stay_pairs(spark, folder)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(_stay_pairs(spark, folder), by=["run_id"])


def confusion_matrix_square(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: one row per actual class 0-3 and one zero-filled column per predicted class."""
    return metrics.confusion_square(confusion_matrix(spark, folder), CLASSES, by=["run_id"])


def precision_recall_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precision_recall(_stay_pairs(spark, folder), CLASSES, by=["run_id"])


def evaluate_stay_runs(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy(_stay_pairs(spark, folder), by=["run_id"]).select("run_id", "n", "accuracy")


def evaluate_mail_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored mail run: scored labelled mails, accuracy of ``margin > 0`` and exact ROC AUC,
    all from one pass over the scored mails."""
    return metrics.accuracy_and_auc(_mail_outcomes(spark, folder), "margin", "label", 0.0, by=["run_id"])


def approx_auc_binned(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """AUC per run from a curve of at most ``bins`` margin thresholds (quantile sketch)."""
    return metrics.binned_area_under_roc(_mail_outcomes(spark, folder), "margin", "label", by=["run_id"], bins=bins)


def compare_mail_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of stored mail runs, on how many mails both, one or neither is right.

    Mails with the same runs and outcomes are counted together first, so pairs are made once per
    combination of outcomes and not per mail.
    """
    right = (F.col("margin") > 0) == (F.col("label") == 1)
    runs = _mail_outcomes(spark, folder).groupBy("mail_id").agg(
        F.sort_array(F.collect_list(F.struct("run_id", right.alias("right")))).alias("runs"))
    alike = runs.groupBy("runs").agg(F.count("*").alias("n")).select("n", "runs", F.explode("runs").alias("a"))
    pairs = alike.select("n", "a", F.explode(F.filter("runs", lambda r: r["run_id"] > F.col("a.run_id"))).alias("b"))
    a, b = F.col("a.right"), F.col("b.right")
    cases = {"both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b}
    return pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("mails"), *[F.sum(F.when(case, F.col("n")).otherwise(0)).alias(name) for name, case in cases.items()])


def calibrate_mail_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored mail run and distinct margin, the probability that such a mail is spam."""
    return calibration.isotonic_probabilities(_mail_outcomes(spark, folder), "margin", "label", "run_id")
