"""Intermediate tables in the folder that all nodes share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classkit.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back, which ends its lineage there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
