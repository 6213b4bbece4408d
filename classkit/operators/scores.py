"""Stored scoring runs: usable margins, predicted classes, and labels to judge them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classkit import presets
from classkit.operators.common import first_per_key


def usable_margins(margins: Column, classes: int = presets.NUM_STAY_CLASSES) -> Column:
    """Exactly ``classes`` values, none null or NaN."""
    bad = F.exists(margins, lambda m: m.isNull() | F.isnan(m))
    return margins.isNotNull() & (F.size(margins) == classes) & ~bad


def argmax_class(margins: Column) -> Column:
    """Index of the largest margin, the lowest index on ties."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("int")


def stay_predictions(stay_scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(predictions, unusable)``.

    ``predictions``: one row per usable (run_id, stay_id) with ``prediction``
    and ``top_margin``, from its latest ``scored_at`` (lowest prediction on
    ties).  ``unusable``: the dropped score rows with a reason.
    """
    ok = usable_margins(F.col("margins"))
    usable = stay_scores.where(ok).select(
        "run_id", "stay_id", "scored_at",
        argmax_class(F.col("margins")).alias("prediction"),
        F.array_max("margins").alias("top_margin"),
    )
    latest = first_per_key(usable, ["run_id", "stay_id"],
                           [F.col("scored_at").desc(), F.col("prediction").asc(), F.col("top_margin").desc()])
    reason = (
        F.when(F.col("margins").isNull(), F.lit("null_margins"))
        .when(F.size("margins") != presets.NUM_STAY_CLASSES, F.lit("wrong_length"))
        .otherwise(F.lit("null_or_nan_margin"))
    )
    unusable = stay_scores.where(~ok | F.col("margins").isNull()).withColumn("reason", reason)
    return latest.select("run_id", "stay_id", "prediction", "top_margin"), unusable


def stay_labels(latest_stays: DataFrame) -> DataFrame:
    """``stay_id, label``: class of stay_days of each stay's latest version (null stay_days left out)."""
    from classkit.operators.stays import stay_class

    return latest_stays.where(F.col("stay_days").isNotNull()).select(
        "stay_id", stay_class(F.col("stay_days")).cast("double").alias("label")
    )


def stay_outcomes(stay_scores: DataFrame, latest_stays: DataFrame) -> DataFrame:
    """``run_id, stay_id, prediction, label`` (doubles) for scored stays that have a label."""
    preds, _ = stay_predictions(stay_scores)
    joined = preds.join(stay_labels(latest_stays), "stay_id", "inner")
    return joined.select("run_id", "stay_id", F.col("prediction").cast("double").alias("prediction"), "label")


def mail_outcomes(mail_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """``run_id, mail_id, margin, label`` per scored labelled mail.

    Null and NaN margins are dropped first; each (run_id, mail_id) counts once
    with its latest ``scored_at`` (largest margin on ties).  Ids match labels as text.
    """
    valid = mail_scores.where(F.col("margin").isNotNull() & ~F.isnan("margin"))
    latest = first_per_key(valid, ["run_id", "mail_id"], [F.col("scored_at").desc(), F.col("margin").desc()])
    return latest.join(labels.select("mail_id", "label"), "mail_id", "inner").select(
        "run_id", "mail_id", "margin", "label"
    )
