"""Model queries: properties that hold whatever the solver's last digits are."""

from __future__ import annotations

import numpy as np
import pytest
from classkit.operators import models
from classkit.operators import stay_features as sf
from classkit.operators import stays as stay_ops
from classkit.plans import mail_queries
from classkit.sources.tables import read_table


def test_grid_table_breaks_ties_by_earliest(spark):
    rows = models.grid_table(spark, [1.0, 0.1, 0.01], [0.5, 0.7, 0.7], "m").collect()
    assert [r["best"] for r in rows] == [False, True, False]


def test_folds_hold_a_quarter_to_two_fifths(spark, sf001):
    folds = mail_queries.assign_folds(spark, sf001).groupBy("fold").count().collect()
    total = sum(r["count"] for r in folds)
    assert {r["fold"] for r in folds} == {0, 1, 2}
    if total >= 300:
        assert all(0.25 <= r["count"] / total <= 0.42 for r in folds)


def test_require_classes_rejects_a_missing_class(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 1), (1.0, 1)], "label double, fold int")
    with pytest.raises(ValueError):
        models.require_classes(df, "label", [0.0, 1.0], fold="fold", folds=2)


@pytest.fixture(scope="module")
def code_frame(spark, sf0001):
    return sf.prepare(stay_ops.latest_stays(read_table(spark, sf0001, "stays"))).cache()
