"""Random inputs (made up by hypothesis) on which the Spark rules and the DuckDB reference
expressions must agree: tokens, label-line validity and mail ids."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classkit.operators import labels as label_ops
from classkit.operators import mail as mail_ops

TEXT_ALPHABET = st.sampled_from(list("aB1 \t\n\r\x0b\x0c,.;=") + ["é", "Ü", " ", " "])
LINE_ALPHABET = st.sampled_from(list("0123456789,+- \r") + ["a", "."])
PATH_PARTS = st.sampled_from(["TRAIN_", "train_", "0", "12", "9", "/", "%20", ".eml", "OTHER_", "x"])


def _duck_column(values, expr_sql, col="content"):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t (i INTEGER, {col} VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return [r[0] for r in con.execute(f"SELECT {expr_sql} FROM t ORDER BY i").fetchall()]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(LINE_ALPHABET, max_size=8), min_size=1, max_size=30))
def test_label_lines_agree(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    got = [(r["valid"], r["mail_id"], r["label"]) for r in label_ops.parse_label_lines(df).orderBy("line_no").collect()]
    sql = ("CASE WHEN len(string_split(content, ',')) >= 2 AND regexp_full_match(string_split(content, ',')[2], "
           "'(\\+?0*[01]|-0+)') THEN [string_split(content, ',')[1], right(string_split(content, ',')[2], 1)] END")
    want = _duck_column(lines, sql)
    assert got == [(w is not None, w[0] if w else None, int(w[1] == "1") if w else None) for w in want]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(PATH_PARTS, max_size=6).map("".join), min_size=1, max_size=30))
def test_mail_ids_agree(spark, paths):
    df = spark.createDataFrame(list(enumerate(paths)), "i int, path string")
    got = [(r["has_id"], r["mail_id"]) for r in mail_ops.with_mail_ids(df).orderBy("i").collect()]
    sql = ("[CAST(strpos(content, 'TRAIN_') > 0 AS VARCHAR), CASE WHEN strpos(content, 'TRAIN_') > 0 "
           "THEN regexp_extract(content, '.*TRAIN_([0-9]*)', 1) END]")
    want = _duck_column(paths, sql)
    assert got == [(w[0] == "true", w[1]) for w in want]
