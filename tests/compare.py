"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["mail_files", "mail_label_lines", "mail_scores", "stays", "stay_scores"]


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean", "DATE": "date",
              "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>", "DOUBLE[]": "array<double>"}


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck_types(folder: str, sql: str) -> list[str]:
    return [SPARK_TYPE.get(str(t), str(t)) for t in duck_connection(folder).sql(sql).types]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, float):  # Decimal
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, folder: str, sql: str) -> None:
    got_cols = spark_df.columns
    got = normalised(spark_df.collect())
    want_cols, want_rows = duck(folder, sql)
    want = normalised(want_rows)
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    assert [t for _, t in spark_df.dtypes] == duck_types(folder, sql), (spark_df.dtypes, duck_types(folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
