"""Fixed-edge binning and missing-value expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(value: Column, inner_edges: Sequence[float]) -> Column:
    """Index of the left-closed bin holding ``value`` among (-inf, e0), [e0, e1), ..., [ek, +inf).

    A value on an edge goes to the upper bin; null gives null.
    """
    total = F.lit(0)
    for edge in inner_edges:
        total = total + (value >= F.lit(float(edge))).cast("int")
    return total.cast("int")


def is_missing(value: Column, is_double: bool) -> Column:
    """Null, or NaN for double columns."""
    return (value.isNull() | F.isnan(value)) if is_double else value.isNull()


def recode_above(value: Column, threshold: float, new_value: float) -> Column:
    """``new_value`` when ``value`` is a number above ``threshold``; other values, NaN and null unchanged."""
    return F.when(~F.isnan(value) & (value > F.lit(threshold)), F.lit(new_value)).otherwise(value)
