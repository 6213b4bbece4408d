"""Stay queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from classkit.plans import stay_queries as q
from classkit.plans import stay_sql as sql
from tests.compare import assert_same

CASES = [
    (q.upsert_stay_records, sql.UPSERT_STAY_RECORDS_SQL),
    (q.ingest_stay_records, sql.INGEST_STAY_RECORDS_SQL),
    (q.fill_missing, sql.FILL_MISSING_SQL),
    (q.recode_above, sql.RECODE_ABOVE_SQL),
    (q.bucketize, sql.BUCKETIZE_SQL),
    (q.stay_bins, sql.STAY_BINS_SQL),
    (q.tokenize_codes, sql.TOKENIZE_CODES_SQL),
    (q.one_hot, sql.ONE_HOT_SQL),
    (q.indicator_widths, sql.INDICATOR_WIDTHS_SQL),
    (q.assemble_features, sql.ASSEMBLE_FEATURES_SQL),
    (q.feature_width, sql.FEATURE_WIDTH_SQL),
    (q.stay_class_counts, sql.STAY_CLASS_COUNTS_SQL),
    (q.split_rows, sql.SPLIT_ROWS_SQL),
    (q.stay_null_profile, sql.STAY_NULL_PROFILE_SQL),
    (q.code_vocabulary, sql.CODE_VOCABULARY_SQL),
    (q.stay_label_drift, sql.STAY_LABEL_DRIFT_SQL),
    (q.patient_stay_load, sql.PATIENT_STAY_LOAD_SQL),
    (q.patient_history_features, sql.PATIENT_HISTORY_FEATURES_SQL),
    (q.bed_occupancy_daily, sql.BED_OCCUPANCY_DAILY_SQL),
    (q.stay_feature_drift, sql.STAY_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_folder, query, reference):
    assert_same(query(spark, table_folder), table_folder, reference)
