"""Mail and label queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from classkit.plans import mail_queries as mq
from classkit.plans import mail_sql as sql
from tests.compare import assert_same

CASES = [
    (mq.mail_ids, sql.MAIL_IDS_SQL),
    (mq.ingest_mail_labels, sql.RESOLVED_LABELS_SQL),
    (mq.bad_label_lines, sql.INVALID_LABEL_LINES_SQL),
    (mq.conflicting_labels, sql.CONFLICTING_LABELS_SQL),
    (mq.label_balance, sql.LABEL_BALANCE_SQL),
    (mq.attach_labels, sql.LABELLED_MAILS_SQL),
    (mq.unlabeled_mails, sql.UNLABELED_MAILS_SQL),
    (mq.orphan_labels, sql.ORPHAN_LABELS_SQL),
    (mq.duplicate_contents, sql.DUPLICATE_CONTENTS_SQL),
    (mq.ingest_mail_corpus, sql.MAIL_TABLE_SQL),
    (mq.tokenize_text, sql.TOKENS_SQL),
    (mq.token_stats, sql.TOKEN_STATS_SQL),
    (mq.top_terms, sql.TOP_TERMS_SQL),
    (mq.split_counts, sql.SPLIT_COUNTS_SQL),
    (mq.preview, sql.PREVIEW_SQL),
    (mq.majority_baseline, sql.MAJORITY_BASELINE_SQL),
    (mq.split_leakage, sql.SPLIT_LEAKAGE_SQL),
    (mq.spam_terms, sql.SPAM_TERMS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_folder, query, reference):
    assert_same(query(spark, table_folder), table_folder, reference)
