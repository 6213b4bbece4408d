"""Code-list expressions for ';'-separated diagnosis, procedure and cause lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_tokens(text: Column) -> Column:
    """Lower-case, split at every ``;`` and drop empty items; items are not trimmed.

    Null and ``''`` give an empty array.  Order and repeats are kept.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), ";", -1)
    return F.filter(parts, lambda item: item != "")
