"""Evaluation as DataFrames: accuracy, exact and binned ROC AUC, confusion counts, per-class precision/recall.

Everything is an aggregate with map-side partial results; no scores are
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction",
             by: list[str] | None = None, digits: int = 6) -> DataFrame:
    """``n``, ``accuracy`` and ``error = 1 - accuracy`` (per ``by`` group when given)."""
    keys = by or []
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("_acc"),
    )
    return agg.select(*keys, "n", F.round("_acc", digits).alias("accuracy"),
                      F.round(1 - F.col("_acc"), digits).alias("error"))


def accuracy_of_counts(counts: DataFrame, digits: int = 6) -> DataFrame:
    """``accuracy`` of the rows behind the ``label, prediction, n`` of ``confusion_counts``."""
    right = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    share = right / F.sum("n")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.round(share, digits).alias("accuracy"),
                      F.round(1 - share, digits).alias("error"))


def _negatives_below(per_score: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_neg_below``: negatives of the same group at strictly lower ``order``.

    A distributed prefix sum: the (group, score) table is range-partitioned,
    each partition takes a running sum locally, and the totals of earlier
    partitions of the same group (a table of partitions x groups, small) are
    added as offsets.  No group has to fit in one task.
    """
    ranged = per_score.repartitionByRange(*keys, order).withColumn("_pid", F.spark_partition_id())
    part = Window.partitionBy("_pid", *keys)
    local = part.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One window pass gives each row its running sum and its partition's total.  The result
    # is written once to the shared checkpoint folder, so the partition ids read by the
    # offsets branch and by the rows are the same materialised values.
    from classkit.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(per_score.sparkSession)
    ranged = ranged.withColumn("_local_below", F.coalesce(F.sum("_neg").over(local), F.lit(0))).withColumn(
        "_part_neg", F.sum("_neg").over(part)).checkpoint(eager=True)
    totals = ranged.select("_pid", *keys, "_part_neg").distinct()
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_neg").over(earlier), F.lit(0))).drop("_part_neg")
    return ranged.join(offsets, ["_pid", *keys], "inner").withColumn(
        "_neg_below", F.col("_local_below") + F.col("_offset")
    )


def _auc_from_counts(per_score: DataFrame, keys: list[str], order: str, extra=()) -> DataFrame:
    """AUC from per-(group, score) counts; ``extra`` adds aggregates over the same rows."""
    below = _negatives_below(per_score, keys, order)
    summed = below.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
        *extra,
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return summed.withColumn("auc", auc)


def area_under_roc(df: DataFrame, score: str, label: str, by: list[str] | None = None,
                   digits: int | None = 6) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties count one half.

    The mid-rank statistic over every distinct score, with no binning: counts
    per (group, score) are aggregated first (partial hash aggregate), then each
    score's positives are paired with the negatives below it through a
    distributed prefix sum.  Null when a class is absent.
    """
    keys = by or []
    per_score = df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("_neg"),
    )
    out = _auc_from_counts(per_score, keys, "_s")
    auc = F.round("auc", digits) if digits is not None else F.col("auc")
    return out.select(*keys, "positives", "negatives", auc.alias("auc"))


def accuracy_and_auc(df: DataFrame, score: str, label: str, threshold: float = 0.0,
                     by: list[str] | None = None, digits: int = 6) -> DataFrame:
    """Per group: ``n``, accuracy of predicting 1 when ``score > threshold``, and exact ROC AUC.

    Both come from one table of counts per (group, distinct score): a score
    above the threshold gets its positives right, any other its negatives.
    """
    keys = by or []
    per_score = df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("_neg"),
    )
    correct = F.sum(F.when(F.col("_s") > F.lit(threshold), F.col("_pos")).otherwise(F.col("_neg"))).alias("_correct")
    out = _auc_from_counts(per_score, keys, "_s", extra=[correct])
    n = F.col("positives") + F.col("negatives")
    return out.select(*keys, n.alias("n"), F.round(F.col("_correct") / n, digits).alias("accuracy"),
                      F.round("auc", digits).alias("auc"))


def bucket_of(value, edges, stride: int):
    """Number of sorted ``edges`` that are <= ``value``, by a two-level search.

    The first pass counts every ``stride``-th edge (coarse), the second scans
    at most ``stride`` edges of the one block that can hold the answer, so a
    row costs about ``2 * sqrt(len(edges))`` comparisons instead of ``len(edges)``.
    """
    coarse = F.filter(edges, lambda e, i: (i % stride == 0) & (e <= value))
    block = F.greatest(F.size(coarse) - 1, F.lit(0))
    window = F.slice(edges, block * stride + 1, stride)
    return block * stride + F.size(F.filter(window, lambda e: e <= value))


def binned_area_under_roc(df: DataFrame, score: str, label: str, by: list[str] | None = None,
                          bins: int = 1000, relative_error: float = 0.0005) -> DataFrame:
    """ROC AUC from a curve of at most ``bins`` score thresholds per group.

    Rows are first counted per (group, distinct score) with a partial
    aggregate.  Thresholds are approximate quantiles of the scores
    (``percentile_approx``, a mergeable sketch, one small row per group), each
    distinct score is placed in its threshold bucket by a two-level search,
    and the trapezoid rule runs over the bucketed curve (ties inside a bucket
    count one half).  Memory per group is O(bins), independent of the rows.
    """
    keys = by or []
    frame = df if keys else df.withColumn("_all", F.lit(1))
    group = keys or ["_all"]
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    accuracy_param = int(1 / relative_error)
    edges = frame.groupBy(*group).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(F.col(score), probs, accuracy_param))).alias("_edges")
    )
    per_score = frame.groupBy(*group, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("_neg"),
    )
    stride = max(1, int(bins ** 0.5))
    # One row of at most ``bins`` thresholds per group: a bounded table joined on the group key.
    bucketed = per_score.join(edges, group, "inner").withColumn("_b", bucket_of(F.col("_s"), F.col("_edges"), stride))
    counted = bucketed.groupBy(*group, "_b").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    out = _auc_from_counts(counted, group, "_b")
    return out.select(*keys, (F.col("positives") + F.col("negatives")).alias("n"), "auc")


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None) -> DataFrame:
    """Long form: one row per (group, label, prediction) that occurs, with ``n``."""
    keys = by or []
    return df.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def confusion_square(long_form: DataFrame, classes: list[int], by: list[str] | None = None) -> DataFrame:
    """Square form: one row per (group, actual class) and one column per predicted class, zero-filled."""
    keys = by or []
    class_array = F.array(*[F.lit(float(c)) for c in classes])
    if keys:
        frame = long_form.select(*keys).distinct().select(*keys, F.explode(class_array).alias("label"))
    else:
        frame = long_form.sparkSession.range(1).select(F.explode(class_array).alias("label"))
    pivoted = long_form.groupBy(*keys, "label").pivot("prediction", [float(c) for c in classes]).agg(F.sum("n"))
    out = frame.join(pivoted, keys + ["label"], "left")
    for c in classes:
        name = str(float(c))
        out = out.withColumn(f"pred_{c}", F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast("long")).drop(name)
    return out


def precision_recall(pairs: DataFrame, classes: list[int], label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None, digits: int = 6) -> DataFrame:
    """Per group and class: ``tp``, ``precision`` and ``recall`` (null on a zero denominator)."""
    keys = by or []
    aggs = []
    for c in classes:
        is_label = F.col(label) == float(c)
        is_pred = F.col(prediction) == float(c)
        aggs += [
            F.sum((is_label & is_pred).cast("long")).alias(f"tp_{c}"),
            F.sum(is_pred.cast("long")).alias(f"pp_{c}"),
            F.sum(is_label.cast("long")).alias(f"ap_{c}"),
        ]
    wide = pairs.groupBy(*keys).agg(*aggs)
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("stay_class"), F.col(f"tp_{c}").alias("tp"),
                 F.col(f"pp_{c}").alias("pp"), F.col(f"ap_{c}").alias("ap"))
        for c in classes
    ])).alias("_c")
    long = wide.select(*keys, per_class).select(*keys, "_c.*")
    return long.select(
        *keys, "stay_class", "tp",
        F.round(F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")), digits).alias("precision"),
        F.round(F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")), digits).alias("recall"),
    )


def holdout_report(scored: DataFrame, out_path: str | None = None, split: str = "split",
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``train_rows``, ``test_rows`` and ``test_error`` (share of test rows predicted wrongly).

    One aggregate over the scored rows; written to ``out_path`` when given.
    """
    is_test = F.col(split) == "test"
    agg = scored.agg(
        F.sum((F.col(split) == "train").cast("long")).alias("train_rows"),
        F.sum(is_test.cast("long")).alias("test_rows"),
        F.sum((is_test & (F.col(label) != F.col(prediction))).cast("long")).alias("_wrong"),
    )
    report = agg.select(
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.round(F.when(F.col("test_rows") > 0, F.col("_wrong") / F.col("test_rows")), 6).alias("test_error"),
    )
    if out_path:
        report.write.mode("overwrite").parquet(out_path)
        return report.sparkSession.read.parquet(out_path)
    return report


def fixed_report(spark: SparkSession, train_rows: int, accuracy_row: DataFrame) -> DataFrame:
    """The hold-out report of a job as a table of its own, so that the frames behind it can be released."""
    found = accuracy_row.first()
    return spark.createDataFrame([(train_rows, found["n"], found["error"])], "train_rows long, test_rows long, test_error double")
