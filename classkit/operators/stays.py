"""Stay extract steps: latest versions, validation, fill, recode, bins and code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classkit import presets
from classkit.functions import bins, codes, hashing
from classkit.operators.common import first_per_key

DOUBLE_MEASUREMENTS = {"hemoglobin", "creatinine", "albumin"}


def latest_stays(stays: DataFrame) -> DataFrame:
    """One row per ``stay_id``: the version with the largest ``extracted_at``.

    Rows equal in (stay_id, extracted_at) are copies, so ties cannot disagree.
    One shuffle on stay_id; the hot ``patient_id`` placeholder plays no part.
    The first row by descending extract time is kept, which lets Spark drop
    older versions map-side before the shuffle.
    """
    return first_per_key(stays, ["stay_id"], [F.col("extracted_at").desc()])


def current_stays(merged: DataFrame) -> DataFrame:
    """The stay table for readers: ``versions`` counts the extract times."""
    rest = [c for c in merged.columns if c not in ("stay_id", "extracted_at", "seen")]
    return merged.select("stay_id", "extracted_at", F.size("seen").cast("long").alias("versions"), *rest)


def merge_stays(current: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """The current stay table after more extracts: latest version per stay, and ``seen``, its extract times.

    Neither the order of merges nor a repeated merge changes the result.  ``current`` is an earlier
    result, or None.
    """
    rest = [c for c in extracts.columns if c != "stay_id"]
    rows = extracts.select("stay_id", F.struct(*rest).alias("version"), F.array("extracted_at").alias("seen"))
    if current is not None:
        rows = rows.unionByName(current.select("stay_id", F.struct(*rest).alias("version"), "seen"))
    merged = rows.groupBy("stay_id").agg(F.max_by("version", "version.extracted_at").alias("version"),
                                         F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen"))
    return merged.select("stay_id", "version.*", "seen")


def with_code_arrays(df: DataFrame, lists: list[str] = presets.CODE_LISTS) -> DataFrame:
    """Replace each ';' list column by its array of lower-case codes."""
    return df.withColumns({c: codes.code_tokens(F.col(c)) for c in lists})


def validate_stays(stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` over distinct (stay_id, extracted_at) rows.

    A row is invalid when stay_days is null or negative or it was admitted
    after it was extracted; the quarantine keeps the row and the reason.
    Lists become arrays in the valid table; numbers are kept as read.
    """
    rows = stays.distinct()
    reason = (
        F.when(F.col("stay_days").isNull(), F.lit("null_stay_days"))
        .when(F.col("stay_days") < 0, F.lit("negative_stay_days"))
        .when(F.col("admitted_at") > F.col("extracted_at"), F.lit("admitted_after_extract"))
    )
    tagged = rows.withColumn("_reason", reason)
    order = ["stay_id", "extracted_at"] + [c for c in stays.columns if c not in ("stay_id", "extracted_at")]
    valid = with_code_arrays(tagged.where(F.col("_reason").isNull()).select(*order))
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantined


def stay_class(days: Column) -> Column:
    """Target class 0-3 of days of stay (edges 12, 42, 70, left-closed); null stays null."""
    return bins.bin_index(days, presets.STAY_CLASS_EDGES)


def filled(df: DataFrame) -> DataFrame:
    """Null and NaN measurements become -1000, null indicators 100; other values stay.

    A numeric fill silently skips string columns, so a measurement or
    indicator read as text is an error here rather than a column left unfilled.
    """
    from pyspark.sql.types import NumericType

    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in presets.MEASUREMENTS + presets.INDICATORS if c in types and not isinstance(types[c], NumericType)]
    if text:
        raise TypeError(f"columns to fill are not numeric: {text}")
    out = df.na.fill(presets.MEASUREMENT_FILL, presets.MEASUREMENTS)
    return out.na.fill(presets.INDICATOR_FILL, presets.INDICATORS)


def recoded(df: DataFrame, recode: bool = True) -> DataFrame:
    """Add ``new_albumin``: albumin above 3.5 becomes 1.0 (``recode=False`` keeps albumin)."""
    a = F.col("albumin")
    value = bins.recode_above(a, presets.ALBUMIN_RECODE_ABOVE, presets.ALBUMIN_RECODE_VALUE) if recode else a
    return df.withColumn("new_albumin", value)


def measurement_bins(df: DataFrame) -> DataFrame:
    """Add ``<m>_bin`` for the seven filled measurements (albumin after the recode)."""
    exprs = {}
    for m, edges in presets.MEASUREMENT_EDGES.items():
        source = "new_albumin" if m == "albumin" else m
        exprs[f"{m}_bin"] = bins.bin_index(F.col(source), edges)
    return df.withColumns(exprs)


def with_split(df: DataFrame, key: str = "stay_id") -> DataFrame:
    return df.withColumn("split", hashing.split_label(F.col(key)))


def null_profile(stays: DataFrame) -> DataFrame:
    """Per column of the raw table: rows, nulls, NaNs (double columns) and empty strings (string columns).

    One pass: a single aggregate with one counter per column and kind, then
    unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    kinds = {}
    for field in stays.schema.fields:
        c, t = field.name, field.dataType.simpleString()
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__nulls"))
        aggs.append((F.sum(F.isnan(F.col(c)).cast("long")) if t == "double" else F.lit(0).cast("long")).alias(f"{c}__nans"))
        aggs.append((F.sum((F.col(c) == "").cast("long")) if t == "string" else F.lit(0).cast("long")).alias(f"{c}__empty"))
        kinds[c] = t
    wide = stays.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).alias("nulls"),
                 F.coalesce(F.col(f"{c}__nans"), F.lit(0)).alias("nans"),
                 F.coalesce(F.col(f"{c}__empty"), F.lit(0)).alias("empty"))
        for c in kinds
    ])).alias("_e")
    return wide.select(F.col("_rows").alias("rows"), entries).select(
        "_e.column_name", "rows", "_e.nulls", "_e.nans", "_e.empty"
    )
