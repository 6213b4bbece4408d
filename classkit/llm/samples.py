"""Samples of labelled rows that models are fitted on."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, those with the smallest hashes of their id, in a fixed order.

    The rows of each label are counted first, so that only a few more than needed pass the filter on
    the hash, however many partitions they lie in.  Rows with a null label are left out.  The counts are sent
    to all tasks; there are as many as labels, and a model that is fitted on the sample is larger.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    wanted = most + 6 * sqrt(most) + 10  # all of ``most`` are found but in one case of a billion
    bound = rows.groupBy(label_col).agg((F.lit(wanted) / F.count("*") * 2**32).alias("_bound"))
    at = F.xxhash64(F.lit("sample"), id_col)
    near = rows.withColumn("_at", at).join(F.broadcast(bound), label_col).where(F.pmod("_at", F.lit(2**32)) < F.col("_bound"))
    place = F.row_number().over(Window.partitionBy(label_col).orderBy(F.pmod("_at", F.lit(2**32)), "_at", *sorted(rows.columns)))
    return near.withColumn("_place", place).where(F.col("_place") <= most).orderBy(label_col, "_place").select(rows.columns)
