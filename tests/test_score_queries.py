"""Stored-score queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from classkit.plans import score_queries as q
from classkit.plans import score_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (q.predict_from_margins, sql.PREDICT_FROM_MARGINS_SQL),
    (q.select_outcome, sql.SELECT_OUTCOME_SQL),
    (q.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (q.precision_recall_by_class, sql.PRECISION_RECALL_SQL),
    (q.evaluate_stay_runs, sql.EVALUATE_STAY_RUNS_SQL),
    (q.evaluate_mail_runs, sql.EVALUATE_MAIL_RUNS_SQL),
    (q.confusion_matrix_square, sql.CONFUSION_MATRIX_SQUARE_SQL),
    (q.unusable_stay_scores, sql.UNUSABLE_STAY_SCORES_SQL),
    (q.compare_mail_runs, sql.COMPARE_MAIL_RUNS_SQL),
    (q.calibrate_mail_scores, sql.CALIBRATED_MAIL_SCORES_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_folder, query, reference):
    assert_same(query(spark, table_folder), table_folder, reference)


def test_binned_auc_within_tolerance(spark, sf001):
    exact = {r[0]: (r[1], r[3]) for r in duck(sf001, sql.EVALUATE_MAIL_RUNS_SQL)[1]}
    got = {r["run_id"]: (r["n"], r["auc"]) for r in q.approx_auc_binned(spark, sf001).collect()}
    assert set(got) == set(exact)
    for run, (n, auc) in got.items():
        assert n == exact[run][0]
        assert abs(auc - exact[run][1]) <= 0.01


def test_square_confusion_sums_to_long_form(spark, sf001):
    square = q.confusion_matrix_square(spark, sf001).collect()
    long_total = sum(r["n"] for r in q.confusion_matrix(spark, sf001).collect())
    assert sum(r[f"pred_{c}"] for r in square for c in range(4)) == long_total
    assert len(square) % 4 == 0


def test_calibration_of_made_up_scores(spark):
    """Runs with one label, with falling shares, and with -0.0 beside 0.0, cut into few ranges."""
    from classkit.operators.calibration import isotonic_probabilities

    rows = [("one", float(i), 1) for i in range(5)] + [("falls", float(i), int(i < 50)) for i in range(100)]
    rows += [("zero", -0.0, 1), ("zero", 0.0, 0), ("zero", 1.0, 1)]
    found = isotonic_probabilities(spark.createDataFrame(rows, "run_id string, margin double, label int"), "margin", "label", "run_id",
                                   buckets=9).collect()
    assert len(found) == 107
    assert {r.probability for r in found if r.run_id == "one"} == {1.0}
    assert {r.probability for r in found if r.run_id == "falls"} == {0.5}
    assert sorted((r.margin, r.mails, r.spam, r.probability) for r in found if r.run_id == "zero") == [(0.0, 2, 1, 0.5), (1.0, 1, 1, 1.0)]
