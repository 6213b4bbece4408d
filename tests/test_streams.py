"""Streaming jobs: the final tables equal their batch definitions, and a restart resumes
without losing or repeating rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from classkit.plans import stream_queries as q
from classkit.plans import stream_sql as sql
from tests.compare import assert_same, normalised

CASES = [
    (q.stream_ingest_mails, sql.STREAM_INGEST_MAILS_SQL),
    (q.stream_dedupe_mails, sql.STREAM_DEDUPE_MAILS_SQL),
    (q.stream_ingest_stays, sql.STREAM_INGEST_STAYS_SQL),
    (q.stream_upsert_labels, sql.STREAM_UPSERT_LABELS_SQL),
    (q.stream_spam_rate_hourly, sql.STREAM_SPAM_RATE_HOURLY_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_batch_sql(spark, sf001, query, reference):
    assert_same(query(spark, sf001), sf001, reference)


def _split_table(src_folder: str, name: str, dest: str, pieces: int) -> list[str]:
    """Write a table as ``pieces`` row-ordered files named ``<name>.parquet.<k>``; return their paths."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    step = -(-table.num_rows // pieces)
    paths = []
    for k in range(pieces):
        path = os.path.join(dest, f"{name}.parquet.{k:03d}")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("query,reference,table", [
    (q.stream_ingest_mails, sql.STREAM_INGEST_MAILS_SQL, "mail_files"),
    (q.stream_dedupe_mails, sql.STREAM_DEDUPE_MAILS_SQL, "mail_files"),
    (q.stream_ingest_stays, sql.STREAM_INGEST_STAYS_SQL, "stays"),
    (q.stream_upsert_labels, sql.STREAM_UPSERT_LABELS_SQL, "mail_label_lines"),
    (q.stream_spam_rate_hourly, sql.STREAM_SPAM_RATE_HOURLY_SQL, "mail_scores"),
], ids=["ingest_mails", "dedupe_mails", "ingest_stays", "upsert_labels", "spam_rate"])
def test_restart_resumes_without_loss_or_repeats(spark, sf0001, scratch_dir, query, reference, table):
    staged = os.path.join(scratch_dir, "staged")
    live = os.path.join(scratch_dir, "live")
    os.makedirs(staged)
    os.makedirs(live)
    pieces = _split_table(sf0001, table, staged, 4)
    out = os.path.join(scratch_dir, "out")
    # First run sees half of the files, one file per micro-batch; the second run resumes.
    for p in pieces[:2]:
        os.rename(p, os.path.join(live, os.path.basename(p)))
    query(spark, live, out_dir=out, max_files_per_trigger=1)
    for p in pieces[2:]:
        os.rename(p, os.path.join(live, os.path.basename(p)))
    final = query(spark, live, out_dir=out, max_files_per_trigger=1)
    # The unsplit table gives the expected result.
    assert_same(final, sf0001, reference)
    again = query(spark, live, out_dir=out, max_files_per_trigger=1)
    assert normalised(again.collect()) == normalised(final.collect())


def test_empty_streams_give_empty_tables(spark, scratch_dir):
    import pyarrow as pa

    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    for name, ref in [("stays", "sf0.001"), ("mail_label_lines", "sf0.001"), ("mail_scores", "sf0.001")]:
        src = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], ref, f"{name}.parquet"))
        pq.write_table(pa.Table.from_batches([], schema=src.schema), os.path.join(live, f"{name}.parquet"))
    assert q.stream_ingest_stays(spark, live, out_dir=os.path.join(scratch_dir, "a")).count() == 0
    assert q.stream_upsert_labels(spark, live, out_dir=os.path.join(scratch_dir, "b")).count() == 0
    assert q.stream_spam_rate_hourly(spark, live, out_dir=os.path.join(scratch_dir, "c")).count() == 0


def test_merged_batches_are_not_read_again(spark, scratch_dir):
    from classkit.streaming import changelog

    table = os.path.join(scratch_dir, "table")
    write = changelog.batch_writer(table, ["k"], merge_every=3)
    want = {}
    for batch in range(8):
        rows = [(k, batch * 10 + (k or 0)) for k in (batch % 4, 5, None)]
        want |= dict(rows)
        write(spark.createDataFrame(rows, "k int, v int"), batch)
        if batch in (2, 5):  # a repeated batch writes and merges the same rows again
            write(spark.createDataFrame(rows, "k int, v int"), batch)
    # A made-up row among the merged batches shows whether they are read.
    spark.createDataFrame([(99, 0)], "k int, v int").write.mode("overwrite").parquet(f"{table}/batch=0")
    rows = changelog.current(spark, table, ["k"]).collect()
    assert len(rows) == len(want) and {r.k: r.v for r in rows} == want
