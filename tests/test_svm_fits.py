"""SVMs fitted side by side, and stay features made inside tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from classkit.operators import models, svm_fits


def test_joint_fits_equal_single_ones(spark):
    """Random rows made for the test, one feature constant; some fits leave a fold out."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 6)) * [1, 2, 3, 1, 0.5, 0] + [0, 1, 0, 3, 0, 2]
    label = np.digitize(x[:, 0] + x[:, 1] / 2 + rng.normal(size=600), [0, 1.5]).astype(float)
    rows = spark.createDataFrame([(float(y), i % 3, Vectors.dense(v)) for i, (y, v) in enumerate(zip(label, x.tolist()))],
                                 ["label", "fold", "features"]).repartition(3).cache()
    fits = [svm_fits.Fit(c, reg, fold) for c in (0.0, 1.0, 2.0) for reg in (1.0, 0.01) for fold in (None, 1)]
    for fit, plane in zip(fits, svm_fits.fit_together(rows, fits, 5)):
        own = rows if fit.held_out is None else rows.where(F.col("fold") != fit.held_out)
        single = models.linear_svc(5, fit.reg_param).fit(own.withColumn("label", (F.col("label") == fit.label).cast("double")))
        assert np.allclose(plane.coefficients, single.coefficients.toArray(), atol=1e-8)
        assert abs(plane.intercept - single.intercept) < 1e-8
