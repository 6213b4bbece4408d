"""Many linear SVMs fitted side by side on the same rows.

One-vs-rest classes, grid values and folds differ only in which rows count, in the sign of a row and
in the penalty.  So all fits move on together: each step of the optimiser is one pass over the
rows, which gives every fit its loss and gradient.

Rows have a ``label`` and a ``fold``.  Their features are the vectors of ``features``, or what ``matrix`` makes of a
batch of rows during the pass.  Features made in this way are never kept, so memory and disk do not depend on
how wide they are.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

ROWS_AT_ONCE = 1024  # rows whose features a task multiplies at once
MERGING_TASKS = 16   # tasks that add up the sums of the others, so the driver gets no more than these


Matrix = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class Fit:
    """One binary SVM: ``label`` against the rest, without the rows of fold ``held_out`` (None: on all rows)."""

    label: float
    reg_param: float
    held_out: int | None = None


@dataclass(frozen=True)
class Plane:
    """A fitted SVM; its margin is ``coefficients . x + intercept``."""

    coefficients: np.ndarray
    intercept: float


def fit_together(rows: DataFrame, fits: Sequence[Fit], max_iter: int, matrix: Matrix | None = None) -> list[Plane]:
    """Fit each of ``fits`` on ``rows``: hinge loss, L2 penalty, standardised, with intercept."""
    label = np.array([f.label for f in fits])
    held_out = np.array([-1 if f.held_out is None else f.held_out for f in fits])
    folds = sorted(set(held_out.tolist()))
    count, mean, scale = (np.array(m)[[folds.index(k) for k in held_out]] for m in zip(*_moments(rows, folds, matrix)))
    width = mean.shape[1]
    searches = [_minimise(width + 1, max_iter) for _ in fits]
    asked = {i: next(search) for i, search in enumerate(searches)}
    found: dict[int, np.ndarray] = {}
    while asked:
        now = sorted(asked)
        points = np.array([asked[i] for i in now])
        weights = points[:, :-1] * scale[now]
        offsets = points[:, -1] - np.sum(weights * mean[now], axis=1)
        sums = _sum_over(rows, _hinge(weights, offsets, label[now], held_out[now]), matrix).reshape(len(now), width + 2)
        for i, point, total in zip(now, points, sums / count[now, None]):
            loss, slope, by_feature = total[0], total[1], total[2:]
            penalty = fits[i].reg_param * point[:-1]
            gradient = np.append((by_feature - slope * mean[i]) * scale[i] + penalty, slope)
            try:
                asked[i] = searches[i].send((loss + penalty @ point[:-1] / 2, gradient))
            except StopIteration as end:
                del asked[i]
                found[i] = end.value
    planes = []
    for i in range(len(fits)):
        weights = found[i][:-1] * scale[i]
        planes.append(Plane(weights, float(found[i][-1] - weights @ mean[i])))
    return planes


def held_out_accuracy(rows: DataFrame, groups: Sequence[tuple[int, Sequence[Plane]]], matrix: Matrix | None = None) -> list[float]:
    """For each ``(fold, one plane per class)``, the share of the fold's rows whose label has the largest margin."""
    classes = len(groups[0][1])
    weights = np.array([p.coefficients for _, planes in groups for p in planes]).T
    offsets = np.array([p.intercept for _, planes in groups for p in planes])
    fold = np.array([k for k, _ in groups])

    def hits(labels: np.ndarray, folds: np.ndarray, x: np.ndarray) -> np.ndarray:
        predicted = (x @ weights + offsets).reshape(len(x), -1, classes).argmax(axis=2)
        own = folds[:, None] == fold
        return np.array([own.sum(axis=0), (own & (predicted == labels[:, None])).sum(axis=0)], dtype=float)

    rows_in, right = _sum_over(rows, hits, matrix).reshape(2, -1)
    return (right / rows_in).tolist()


def predictions(rows: DataFrame, planes: Sequence[Plane], keep: Sequence[str], matrix: Matrix) -> DataFrame:
    """The ``keep`` columns of ``rows`` and ``prediction``, the number of the plane with the largest margin (ties: the lowest).

    Features exist only while a task multiplies them, so they are neither kept nor handed between processes.
    """
    weights = np.array([p.coefficients for p in planes]).T
    offsets = np.array([p.intercept for p in planes])

    def predict(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                best = (matrix(some) @ weights + offsets).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*(some[name] for name in keep), pa.array(best.astype(float))], [*keep, "prediction"])

    return rows.mapInArrow(predict, StructType([rows.schema[name] for name in keep]).add("prediction", DoubleType()))


def _moments(rows: DataFrame, held_out: list[int], matrix: Matrix | None) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Row count, means and inverse standard deviations (0 for a constant feature) without each fold."""
    def sums(labels: np.ndarray, folds: np.ndarray, x: np.ndarray) -> np.ndarray:
        used = (folds[:, None] != held_out).astype(float).T
        return np.hstack([used.sum(axis=1, keepdims=True), used @ x, used @ (x * x)])

    found = []
    for total in _sum_over(rows, sums, matrix).reshape(len(held_out), -1):
        count, (first, second) = total[0], total[1:].reshape(2, -1)
        mean = first / count
        variance = (second - first * mean) / max(count - 1, 1)
        varies = variance > 1e-12 * mean * mean  # what rounding leaves of a constant is no variance
        found.append((count, mean, np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1)), 0)))
    return found


def _hinge(weights: np.ndarray, offsets: np.ndarray, label: np.ndarray, held_out: np.ndarray) -> Callable:
    """Per fit: the loss, its slope by the intercept and by each weight, added up over rows."""
    def sums(labels: np.ndarray, folds: np.ndarray, x: np.ndarray) -> np.ndarray:
        sign = np.where(labels[:, None] == label, 1.0, -1.0)
        short = 1 - sign * (x @ weights.T + offsets)
        inside = (short > 0) & (folds[:, None] != held_out)
        slope = np.where(inside, -sign, 0)
        return np.hstack([np.where(inside, short, 0).sum(axis=0)[:, None], slope.sum(axis=0)[:, None], slope.T @ x])

    return sums


def _sum_over(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], matrix: Matrix | None) -> np.ndarray:
    """``part(labels, folds, features)`` added up over all rows, in an order that does not change between runs."""
    if matrix is None:
        rows = rows.select("label", "fold", vector_to_array("features").alias("features"))

        def matrix(batch: pa.RecordBatch) -> np.ndarray:
            return batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)

    def add_rows(batches):
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                own = part(some["label"].to_numpy(), some["fold"].to_numpy(), matrix(some))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "total": [total.tobytes()]})

    def add_tasks(sums: pd.DataFrame) -> pd.DataFrame:
        ordered = sums.sort_values("task")
        return pd.DataFrame({"task": ordered["task"][:1], "total": [sum(map(np.frombuffer, ordered["total"])).tobytes()]})

    sums = rows.mapInArrow(add_rows, "task int, total binary")
    merged = sums.groupBy(F.col("task") % MERGING_TASKS).applyInPandas(add_tasks, "task int, total binary").collect()
    return sum(np.frombuffer(r.total) for r in sorted(merged, key=lambda r: r.task))


def _minimise(size: int, max_iter: int) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Quasi-Newton descent from zero, with the steps that ``LinearSVC`` takes.

    Yields each point whose value and gradient it needs, and returns the best point after ``max_iter`` steps.
    """
    x = np.zeros(size)
    value, gradient = yield x
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for iteration in range(max_iter):
        direction = _newton_direction(gradient, steps)
        direction[direction * gradient >= 0] = 0
        side = np.where(x != 0, np.sign(x), -np.sign(gradient))
        descent = direction @ gradient
        if descent == 0:
            break
        length, shorter = (0.05 / np.linalg.norm(gradient), 0.1) if iteration == 0 else (0.5, 0.5)
        for _ in range(20):
            moved = x + length * direction
            moved[np.sign(moved) != side] = 0
            new_value, new_gradient = yield moved
            slope = new_gradient @ direction
            if new_value > value + 1e-4 * length * descent or slope > -0.9 * descent:
                length *= shorter
            elif slope < 0.9 * descent:
                length *= 2.1
            else:
                break
        steps = [(moved - x, new_gradient - gradient), *steps][:10]
        x, value, gradient = moved, new_value, new_gradient
    return x


def _newton_direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Minus the gradient times the inverse curvature that the last steps (newest first) show."""
    direction = gradient.copy()
    shares = []
    for step, change in steps:
        shares.append(step @ direction / (step @ change))
        direction -= shares[-1] * change
    if steps:
        step, change = steps[0]
        direction *= step @ change / (change @ change)
    for (step, change), share in zip(reversed(steps), reversed(shares)):
        direction += (share - change @ direction / (step @ change)) * step
    return -direction
