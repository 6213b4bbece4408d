"""Linear SVMs: binary and one-vs-rest fits, fold-based tuning, scoring and weight tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LinearSVCModel, OneVsRest, OneVsRestModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import presets
from classkit.operators import svm_fits


def linear_svc(max_iter: int, reg_param: float = 0.0, label: str = "label", features: str = "features") -> LinearSVC:
    """Hinge loss with L2 penalty, standardised features and an intercept."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param, labelCol=label, featuresCol=features,
                     standardization=True, fitIntercept=True)


def one_vs_rest(svc: LinearSVC, label: str = "label", features: str = "features",
                parallelism: int = presets.OVR_PARALLELISM) -> OneVsRest:
    return OneVsRest(classifier=svc, labelCol=label, featuresCol=features, parallelism=parallelism)


def require_classes(df: DataFrame, label: str, classes: Sequence[float], fold: str | None = None,
                    folds: int | None = None) -> None:
    """Fail before fitting when a class has no training rows (in any training fold).

    The check is one small aggregate (folds x classes counts).
    """
    keys = [fold, label] if fold else [label]
    seen = {tuple(r) for r in df.groupBy(*keys).count().select(*keys).collect()}
    if fold:
        for k in range(folds or 0):
            train_classes = {lab for (f, lab) in seen if f != k}
            missing = [c for c in classes if float(c) not in train_classes]
            if missing:
                raise ValueError(f"classes {missing} have no rows when fold {k} is held out")
    else:
        present = {lab for (lab,) in seen}
        missing = [c for c in classes if float(c) not in present]
        if missing:
            raise ValueError(f"classes {missing} have no training rows")


@dataclass
class TuningResult:
    """Mean validation metric per grid value (grid order), the best index and the refitted model."""

    avgMetrics: list[float]
    best_index: int
    bestModel: object


def tune_by_folds(make_estimator, grid: Sequence[float], evaluator, train: DataFrame, fold_col: str, folds: int,
                  parallelism: int = presets.TUNING_PARALLELISM) -> TuningResult:
    """k-fold grid search, fold by fold, with the fits of one fold's grid values in flight at once.

    ``make_estimator(value)`` builds the estimator for one grid value.  Each
    fit trains on the rows outside one fold and is scored by ``evaluator`` on
    that fold; the metric is averaged over folds, the best value (largest
    mean, earliest on ties; smallest when the evaluator prefers smaller) is
    refitted on all of ``train``.  A fold's training rows are kept once and
    shared by its fits, so memory holds one such copy whatever the grid.
    """
    from classkit.operators.common import concurrent_map

    sums = [0.0] * len(grid)
    for k in range(folds):
        held_out = train.where(F.col(fold_col) == k)
        fit_rows = train.where(F.col(fold_col) != k).persist(StorageLevel.MEMORY_AND_DISK)

        def run(value):
            return evaluator.evaluate(make_estimator(value).fit(fit_rows).transform(held_out))

        sums = [total + metric for total, metric in zip(sums, concurrent_map(run, list(grid), parallelism))]
        fit_rows.unpersist()
    means = [total / folds for total in sums]
    sign = 1 if evaluator.isLargerBetter() else -1
    best = max(range(len(grid)), key=lambda i: (sign * means[i], -i))
    return TuningResult(avgMetrics=means, best_index=best, bestModel=make_estimator(grid[best]).fit(train))


def fit_one_vs_rest(train: DataFrame, classes: Sequence[float], max_iter: int, reg_param: float,
                    matrix: svm_fits.Matrix | None = None) -> OneVsRestModel:
    """One SVM per class, all in the same passes over ``train``; see ``svm_fits`` for its columns and ``matrix``."""
    fits = [svm_fits.Fit(c, reg_param) for c in classes]
    return _one_vs_rest_model(svm_fits.fit_together(train, fits, max_iter, matrix), max_iter, reg_param)


def tune_one_vs_rest(train: DataFrame, classes: Sequence[float], max_iter: int, grid: Sequence[float], folds: int,
                     matrix: svm_fits.Matrix | None = None) -> TuningResult:
    """k-fold grid search by accuracy; the result is that of ``tune_by_folds``.

    The fits of all grid values and folds, and those on all of ``train``, share their passes over the rows.
    ``classes`` are 0, 1, ... in order.
    """
    held_out = [None, *range(folds)]
    fits = [svm_fits.Fit(c, value, k) for value in grid for k in held_out for c in classes]
    planes = svm_fits.fit_together(train, fits, max_iter, matrix)
    models = [planes[i:i + len(classes)] for i in range(0, len(planes), len(classes))]
    tested = [(k, model) for k, model in zip(held_out * len(grid), models) if k is not None]
    accuracy = svm_fits.held_out_accuracy(train, tested, matrix)
    means = [sum(accuracy[i:i + folds]) / folds for i in range(0, len(accuracy), folds)]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    return TuningResult(avgMetrics=means, best_index=best,
                        bestModel=_one_vs_rest_model(models[best * len(held_out)], max_iter, grid[best]))


def predict_classes(model: OneVsRestModel, rows: DataFrame, keep: Sequence[str], matrix: svm_fits.Matrix) -> DataFrame:
    """The ``keep`` columns of ``rows`` and the ``prediction`` that ``model`` gives for the features made by ``matrix``."""
    planes = [svm_fits.Plane(m.coefficients.toArray(), m.intercept) for m in model.models]
    return svm_fits.predictions(rows, planes, keep, matrix)


def _one_vs_rest_model(planes: Sequence[svm_fits.Plane], max_iter: int, reg_param: float) -> OneVsRestModel:
    """The planes as a model that scores, saves and loads like one that ``OneVsRest`` fitted."""
    svc = linear_svc(max_iter, reg_param)
    fitted = [svc._copyValues(LinearSVCModel(JavaParams._new_java_obj(
        "org.apache.spark.ml.classification.LinearSVCModel", svc.uid, Vectors.dense(p.coefficients), p.intercept)))
        for p in planes]
    return one_vs_rest(svc)._copyValues(OneVsRestModel(fitted))


def auc_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """ROC AUC of the raw margin over every distinct score (no binning); ties count one half."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label,
                                         metricName="areaUnderROC", numBins=0)


def grid_table(spark: SparkSession, grid: Sequence[float], metrics: Sequence[float], metric_name: str) -> DataFrame:
    """One row per grid value with its mean metric and ``best`` (largest, earliest on ties)."""
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(float(g), float(m), i == best) for i, (g, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, f"reg_param double, {metric_name} double, best boolean")


def svm_weights(spark: SparkSession, model: LinearSVCModel, index_name: str = "slot") -> DataFrame:
    """Weights in the original feature scale, one row per feature index, index -1 for the intercept.

    The table has as many rows as the model has coefficients (the feature width).
    """
    coef = model.coefficients.toArray().tolist()
    rows = [(i, float(w)) for i, w in enumerate(coef)] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, f"{index_name} int, weight double")


def ovr_weights(spark: SparkSession, model: OneVsRestModel) -> DataFrame:
    rows = []
    for cls, m in enumerate(model.models):
        rows += [(cls, i, float(w)) for i, w in enumerate(m.coefficients.toArray().tolist())]
        rows.append((cls, -1, float(m.intercept)))
    return spark.createDataFrame(rows, "stay_class int, idx int, weight double")


def margin(raw_prediction: str = "rawPrediction"):
    """The binary SVM's signed margin w.x + b (second element of the raw prediction)."""
    return vector_to_array(F.col(raw_prediction))[1]
