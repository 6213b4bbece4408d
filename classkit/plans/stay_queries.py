"""Stay queries: current records, validation, fill, recode, bins, code lists and one-hot blocks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classkit import presets, storage
from classkit.functions import hashing
from classkit.operators import embed
from classkit.operators import stay_features as sf
from classkit.operators import stays as stay_ops
from classkit.operators.common import share_of_total
from classkit.sources.tables import read_table


def raw_stays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stays")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every stay."""
    return stay_ops.latest_stays(raw_stays(spark, folder))


def upsert_stay_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the extracts into the current stay table under ``out_dir`` and return it.

    Each merge writes a new folder from the last table, and then names that folder in ``merges``.  A folder
    that a stopped merge left half written is never named, so running again gives the same table.
    """
    out = out_dir or storage.new_run_dir(spark, "current_stays")
    merges = storage.read_if_written(spark, f"{out}/merges")
    last = merges.orderBy(F.desc("merge")).first() if merges is not None else None
    current = None if last is None else spark.read.parquet(f"{out}/{last['folder']}")
    number = 0 if last is None else last["merge"] + 1
    folder_name = f"table-{number}-{uuid.uuid4().hex}"
    stay_ops.merge_stays(current, raw_stays(spark, folder)).write.parquet(f"{out}/{folder_name}")
    spark.createDataFrame([(number, folder_name)], "merge long, folder string").coalesce(1).write.mode("append").parquet(f"{out}/merges")
    return stay_ops.current_stays(spark.read.parquet(f"{out}/{folder_name}"))


def ingest_stay_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated stay table and the quarantined rows with their reason; return the table."""
    out = out_dir or storage.new_run_dir(spark, "stay_records")
    valid, quarantined = stay_ops.validate_stays(raw_stays(spark, folder))
    valid.write.mode("overwrite").parquet(f"{out}/stays")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/stays")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    df = stay_ops.filled(latest(spark, folder))
    return df.select("stay_id", *presets.MEASUREMENTS, *presets.INDICATORS)


def recode_above(spark: SparkSession, folder: str) -> DataFrame:
    return stay_ops.recoded(latest(spark, folder)).select("stay_id", "albumin", "new_albumin")


def bucketize(spark: SparkSession, folder: str) -> DataFrame:
    df = latest(spark, folder)
    return df.select("stay_id", "stay_days", stay_ops.stay_class(F.col("stay_days")).alias("stay_class"))


def _one_hot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """``stay_id, feature, slot, offset`` of every set one-hot slot.

    Widths come from the fitted encoders; with the last category dropped, a
    value below its block's width sets that slot and a value equal to the
    width sets none, so the slots follow from the bin and indicator values
    with plain expressions (no vectors are built).  ``offset`` is the
    block's start in the assembled vector.
    """
    prepared = sf.prepare(latest(spark, folder))
    _, widths = sf.one_hot_stages(prepared)
    binned = sf.bucketizer().transform(prepared)
    offsets, start = {}, 0
    for n in presets.ONE_HOT_ORDER:
        offsets[n] = start
        start += widths[n]
    value = {m: F.col(f"{m}_bin").cast("int") for m in presets.MEASUREMENTS}
    value.update({i: F.col(i).cast("int") for i in presets.INDICATORS})
    blocks = F.array(*[
        F.struct(F.lit(n).alias("feature"), value[n].alias("slot"), F.lit(widths[n]).alias("width"),
                 F.lit(offsets[n]).alias("offset"))
        for n in presets.ONE_HOT_ORDER
    ])
    rows = binned.select("stay_id", F.explode(blocks).alias("b")).select("stay_id", "b.*")
    return rows.where(F.col("slot") < F.col("width"))


def stay_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Target class and the seven measurement bins, through the same Bucketizer the job uses."""
    binned = sf.bucketizer().transform(sf.prepare(latest(spark, folder)))
    return binned.select(
        "stay_id", F.col(sf.LABEL).cast("int").alias("stay_class"),
        *[F.col(f"{m}_bin").cast("int").alias(f"{m}_bin") for m in presets.MEASUREMENTS],
    )


def tokenize_codes(spark: SparkSession, folder: str) -> DataFrame:
    return stay_ops.with_code_arrays(latest(spark, folder)).select("stay_id", *presets.CODE_LISTS)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """``stay_id, feature, slot`` for every set one-hot slot of the eleven blocks."""
    return _one_hot_slots(spark, folder).select("stay_id", "feature", "slot")


def indicator_widths(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hot width of each encoded column as learned by the fitted encoders."""
    _, widths = sf.one_hot_stages(sf.prepare(latest(spark, folder)))
    rows = [(n, int(widths[n])) for n in presets.ONE_HOT_ORDER]
    return spark.createDataFrame(rows, "feature string, width int")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """``stay_id, idx, value`` of the eleven one-hot blocks assembled in the fixed order."""
    slots = _one_hot_slots(spark, folder)
    return slots.select("stay_id", (F.col("offset") + F.col("slot")).cast("int").alias("idx"),
                        F.lit(1.0).alias("value"))


def feature_width(spark: SparkSession, folder: str) -> DataFrame:
    _, widths = sf.one_hot_stages(sf.prepare(latest(spark, folder)))
    onehot = sum(widths[n] for n in presets.ONE_HOT_ORDER)
    width = onehot + presets.EMBED_DIM * len(presets.CODE_LISTS)
    return spark.createDataFrame([(int(onehot), int(width))], "onehot_width int, width int")


def stay_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = latest(spark, folder).where(F.col("stay_days").isNotNull())
    counts = df.groupBy(stay_ops.stay_class(F.col("stay_days")).alias("stay_class")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("stay_class", "n", share_of_total(counts).alias("share"))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    ids = raw_stays(spark, folder).select("stay_id").distinct()
    key = F.col("stay_id")
    return ids.select("stay_id", hashing.unit_hash(key).alias("u"), hashing.split_label(key).alias("split"))


def stay_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stay_ops.null_profile(raw_stays(spark, folder))


def code_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    df = stay_ops.with_code_arrays(latest(spark, folder))
    return embed.vocabulary(df, {c: c for c in presets.CODE_LISTS})


# -- approximate profiles ------------------------------------------------------

LAB_MEASUREMENTS = ["hemoglobin", "creatinine", "albumin"]
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_distinct_codes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct codes per list column over all extract rows, by HyperLogLog++ (``rsd`` = relative std dev).

    One scan: the five lists are exploded together, tagged by column, and each
    column's codes feed a fixed-size sketch; the exact count would need a
    shuffle of every distinct code.
    """
    df = stay_ops.with_code_arrays(raw_stays(spark, folder))
    codes = embed.tagged_codes(df, {c: c for c in presets.CODE_LISTS})
    return codes.groupBy("list_name").agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("distinct_estimate"))


def approx_lab_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Deciles and quartiles of the lab values of the latest stays (Greenwald-Khanna sketches,
    rank error about 1/accuracy), all three from one aggregate; values come from the data."""
    df = latest(spark, folder)
    aggs = []
    for m in LAB_MEASUREMENTS:
        value = F.when(~F.isnan(m), F.col(m))
        aggs += [F.percentile_approx(value, QUANTILES, accuracy).alias(f"{m}_q"), F.count(value).alias(f"{m}_n")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measurement"), F.lit(p).alias("p"), F.col(f"{m}_q")[i].alias("value"),
                 F.col(f"{m}_n").alias("n"))
        for m in LAB_MEASUREMENTS for i, p in enumerate(QUANTILES)
    ])).alias("r")
    return wide.select(rows).select("r.*")


def approx_code_frequencies(spark: SparkSession, folder: str, cutoff: float = 0.015) -> DataFrame:
    """Primary diagnosis codes whose share of all codes is at least ``cutoff``.

    Counts are exact partial aggregates (the code pool is bounded), so every
    code above 2% is reported, none below 1%, and ``est_share`` is the share itself.
    """
    codes = stay_ops.with_code_arrays(latest(spark, folder)).select(F.explode("diag_pri").alias("code"))
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    # The total runs over the per-code counts (one row per code of a bounded
    # code pool), never over the raw codes.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("code", share.alias("est_share")).where(F.col("est_share") >= cutoff)


def stay_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How corrected extracts move stays between classes.

    Per stay, the class of stay_days in its first and in its latest extract
    (``min_by``/``max_by`` on extracted_at: fixed-width partial aggregates, one
    shuffle on stay_id); then one row per (first_class, latest_class) pair that
    differs, with the number of such stays.
    """
    per_stay = raw_stays(spark, folder).groupBy("stay_id").agg(
        F.min_by("stay_days", "extracted_at").alias("first_days"),
        F.max_by("stay_days", "extracted_at").alias("latest_days"),
    )
    classes = per_stay.select(stay_ops.stay_class(F.col("first_days")).alias("first_class"),
                              stay_ops.stay_class(F.col("latest_days")).alias("latest_class"))
    changed = classes.where(~F.col("first_class").eqNullSafe(F.col("latest_class")))
    return changed.groupBy("first_class", "latest_class").agg(F.count(F.lit(1)).alias("stays"))


def patient_stay_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: distinct stays, mean days of stay and stays per class (latest versions).

    The unidentified-patient placeholder holds a large share of all rows; every
    step is a partial (map-side) aggregate, so that patient's rows are reduced
    in every task before the shuffle and never meet in one task as raw rows.
    """
    current = latest(spark, folder)
    cls = stay_ops.stay_class(F.col("stay_days"))
    return current.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.round(F.avg("stay_days"), 6).alias("mean_stay_days"),
        *[F.count(F.when(cls == c, 1)).alias(f"class_{c}") for c in range(presets.NUM_STAY_CLASSES)],
    )


def patient_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: number, mean length and last of the patient's earlier stays, as known on admission.

    Each version of a stay holds from its extract to the next one.  A stay meets only the versions of
    its own patient; the placeholder for unidentified patients, the one patient id without a natural
    bound on its stays, takes no part in the join.
    """
    versions = raw_stays(spark, folder).select("stay_id", "patient_id", "admitted_at", "extracted_at", "stay_days").distinct()
    until = F.lead("extracted_at").over(Window.partitionBy("stay_id").orderBy("extracted_at"))
    known = versions.withColumn("until", until).where(F.col("patient_id") != presets.UNIDENTIFIED_PATIENT).alias("v")
    stays = latest(spark, folder).select("stay_id", "patient_id", "admitted_at")
    named = stays.where(F.col("patient_id") != presets.UNIDENTIFIED_PATIENT).alias("s")
    at = F.col("s.admitted_at")
    earlier = named.join(known, (F.col("s.patient_id") == F.col("v.patient_id")) & (F.col("s.stay_id") != F.col("v.stay_id"))
                         & (F.col("v.admitted_at") < at) & (F.col("v.extracted_at") <= at)
                         & (F.col("v.until").isNull() | (F.col("v.until") > at)))
    last = F.max(F.struct("v.admitted_at", "v.stay_id", "v.stay_days"))
    history = earlier.groupBy("s.stay_id").agg(F.count("*").alias("n"), F.avg("v.stay_days").alias("mean_prior_days"), last.alias("last"))
    unidentified = F.col("patient_id") == presets.UNIDENTIFIED_PATIENT
    days = F.extract(F.lit("DAY"), F.col("admitted_at") - F.col("last.admitted_at"))
    return stays.join(history, "stay_id", "left").select(
        "stay_id", F.when(~unidentified, F.coalesce("n", F.lit(0))).alias("prior_stays"), "mean_prior_days",
        F.col("last.stay_days").alias("last_stay_days"), days.cast("long").alias("days_since_last"))


def bed_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, discharges and beds in use of every day, from the latest stay versions.

    Stays are reduced to counts per day first; the running sum then reads one row per calendar day.
    """
    stays = latest(spark, folder).where("stay_days >= 0").select(
        F.to_date("admitted_at").alias("start"), "stay_days", F.to_date("extracted_at").alias("seen"))
    events = stays.select("seen", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("left")),
        F.struct(F.date_add("start", F.col("stay_days")).alias("day"), F.lit(0).alias("came"), F.lit(1).alias("left")))).alias("e"))
    per_day = events.groupBy("e.day").agg(F.sum("e.came").alias("admissions"), F.sum("e.left").alias("discharges"))
    span = stays.agg(F.min("start").alias("first"), F.max("seen").alias("last")).where("first <= last")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = days.join(per_day, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("occupied", F.sum(F.col("admissions") - F.col("discharges")).over(so_far))


def stay_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per model input and quarter: stays, and how far the shares of its categories moved since the quarter before.

    One aggregate counts the categories; all that follows reads those few counts.
    """
    stays = stay_ops.measurement_bins(stay_ops.recoded(stay_ops.filled(latest(spark, folder))))
    category = {"stay_days": stay_ops.stay_class(F.col("stay_days"))}
    category |= {m: F.col(f"{m}_bin") for m in presets.MEASUREMENTS} | {i: F.col(i) for i in presets.INDICATORS}
    inputs = F.explode(F.array(*[F.struct(F.lit(n).alias("input_name"), c.cast("int").alias("category")) for n, c in category.items()]))
    quarter = F.concat(F.year("admitted_at"), F.lit("-Q"), F.quarter("admitted_at"))
    counts = stays.select(quarter.alias("quarter"), inputs.alias("i")).where("i.category IS NOT NULL").groupBy(
        "i.input_name", "quarter", "i.category").agg(F.count("*").alias("k"))
    by_time = Window.partitionBy("input_name").orderBy("quarter")
    quarters = counts.groupBy("input_name", "quarter").agg(F.sum("k").alias("n")).withColumns(
        {"next": F.lead("quarter").over(by_time), "first": F.row_number().over(by_time) == 1})
    share = F.col("k") / F.col("n")
    # Each share counts for its own quarter and against the next one.
    moves = counts.join(quarters, ["input_name", "quarter"]).select("input_name", "category", F.explode(F.array(
        F.struct("quarter", share.alias("share")), F.struct(F.col("next").alias("quarter"), (-share).alias("share")))).alias("m"))
    moved = moves.groupBy("input_name", "m.quarter", "category").agg(F.abs(F.sum("m.share")).alias("by"))
    drift = moved.groupBy("input_name", "quarter").agg((F.sum("by") / 2).alias("drift"))
    return quarters.join(drift, ["input_name", "quarter"]).select(
        "input_name", "quarter", "n", F.when(~F.col("first"), F.round("drift", 6)).alias("drift"))
