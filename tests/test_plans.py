"""Physical plans: no query pairs every row with every row, and filters reach the scans."""

from __future__ import annotations

import pytest

from classkit.plans import mail_queries as mq
from classkit.plans import score_queries as sq
from classkit.plans import stay_queries as stq

QUERIES = [
    mq.mail_ids, mq.bad_label_lines, mq.conflicting_labels, mq.label_balance, mq.attach_labels, mq.unlabeled_mails,
    mq.orphan_labels, mq.duplicate_contents, mq.tokenize_text, mq.hash_term_counts, mq.token_stats, mq.top_terms,
    mq.split_counts, mq.preview, mq.majority_baseline, mq.split_leakage, mq.assign_folds,
    stq.fill_missing, stq.recode_above, stq.bucketize, stq.stay_bins, stq.tokenize_codes, stq.one_hot,
    stq.assemble_features, stq.stay_class_counts, stq.split_rows, stq.stay_null_profile, stq.code_vocabulary,
    stq.approx_distinct_codes, stq.approx_lab_quantiles, stq.approx_code_frequencies, stq.stay_label_drift,
    stq.patient_stay_load,
    sq.predict_from_margins, sq.select_outcome, sq.confusion_matrix, sq.confusion_matrix_square,
    sq.precision_recall_by_class, sq.evaluate_stay_runs, sq.approx_auc_binned,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_all_pairs_join(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_split_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    plan = _plan(mq.split_mails(spark, sf0001).where(F.col("split") == "train"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "mail_files" in line]
    assert scans and all("md5" in line for line in scans)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(stq.split_rows(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<stay_id:bigint>" in scan
