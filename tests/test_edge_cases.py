"""Edge cases of each rule on small rows built here (all values made up for the test)."""

from __future__ import annotations

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classkit.functions import bins, codes, hashing, text
from classkit.operators import labels as label_ops
from classkit.operators import mail as mail_ops
from classkit.operators import metrics
from classkit.operators import scores as score_ops
from classkit.operators import stays as stay_ops


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed int."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def slot_of(token: str, width: int = 1000) -> int:
    return murmur3_x86_32(token.encode("utf-8")) % width


def test_mail_ids(spark):
    paths = ["a/TRAIN_7/TRAIN_012.eml", "TRAIN_.eml", "TEST_1.eml", "x/TRAIN_5%20copy.eml", "b/train_3.EML"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r["path"]: (r["has_id"], r["mail_id"]) for r in mail_ops.with_mail_ids(df).collect()}
    assert got == {
        "a/TRAIN_7/TRAIN_012.eml": (True, "012"), "TRAIN_.eml": (True, ""), "TEST_1.eml": (False, None),
        "x/TRAIN_5%20copy.eml": (True, "5"), "b/train_3.EML": (False, None),
    }


LINES = [
    ("12,1", None, 1), ("12 , 1", "bad_label", None), ("12,1,reviewed", None, 1), ("12,1\r", "bad_label", None),
    ("12,yes", "bad_label", None), ("12,1.0", "bad_label", None), ("", "blank", None), ("id,label", "bad_label", None),
    ("12", "no_label", None), ("12,", "bad_label", None), ("12,-", "bad_label", None), ("12,+01", None, 1),
    ("12,-0", None, 0), ("12,-1", "bad_label", None), ("0012,0", None, 0), ("12, 1", "bad_label", None),
]


def test_label_lines(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _, _) in enumerate(LINES)],
                               "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["reason"], r["label"]) for r in label_ops.parse_label_lines(df).collect()}
    assert got == {i: (reason, label) for i, (_, reason, label) in enumerate(LINES)}


def test_conflicts_and_resolution(spark):
    rows = [("a", 1, "7,1"), ("a", 2, "7,1"), ("b", 1, "7,0"), ("a", 3, "8,0"), ("a", 4, "08,1")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    resolved = {r["mail_id"]: (r["label"], r["lines"]) for r in label_ops.resolved_labels(df).collect()}
    assert resolved == {"8": (0, 1), "08": (1, 1)}
    conflicts = [tuple(r) for r in label_ops.conflicting_labels(df).collect()]
    assert conflicts == [("7", 1, 2, 2)]


def test_label_mails_reasons(spark):
    files = spark.createDataFrame([("x/TRAIN_7.eml",), ("x/TRAIN_8.eml",), ("x/TRAIN_.eml",), ("x/OTHER_1.eml",),
                                   ("x/TRAIN_9.eml",), ("x/TRAIN_012.eml",)], "path string")
    lines = spark.createDataFrame([("f", 1, "7,1"), ("f", 2, "7,0"), ("f", 3, "8,1"), ("f", 4, "12,1")],
                                  "file_name string, line_no int, line string")
    labelled, dropped = mail_ops.label_mails(files, lines)
    assert {(r["path"], r["label"]) for r in labelled.collect()} == {("x/TRAIN_8.eml", 1), ("x/OTHER_1.eml", 0)}
    assert {(r["path"], r["reason"]) for r in dropped.collect()} == {
        ("x/TRAIN_7.eml", "conflict"), ("x/TRAIN_.eml", "empty_id"), ("x/TRAIN_9.eml", "no_label"),
        ("x/TRAIN_012.eml", "no_label")}


def test_code_tokens(spark):
    df = spark.createDataFrame([("A01;;b02; C3;",), ("",), (None,), ("R69.0",)], "c string")
    got = [r[0] for r in df.select(codes.code_tokens(F.col("c"))).collect()]
    assert got == [["a01", "b02", " c3"], [], [], ["r69.0"]]


def test_bins_fill_and_recode(spark):
    df = spark.createDataFrame([(11.9,), (12.0,), (42.0,), (70.0,), (float("inf"),), (None,)], "d double")
    got = [r[0] for r in df.select(bins.bin_index(F.col("d"), [12, 42, 70])).collect()]
    assert got == [0, 1, 2, 3, 3, None]
    a = spark.createDataFrame([(3.5,), (3.6,), (None,), (float("nan"),), (-1000.0,), (5.1,)], "albumin double")
    rec = [r[0] for r in stay_ops.recoded(a).select("new_albumin").collect()]
    assert rec[:3] == [3.5, 1.0, None] and rec[3] != rec[3] and rec[4:] == [-1000.0, 1.0]
    # Filled and recoded albumin: missing -> bin 0, exactly 3.5 -> bin 2, everything else -> bin 1.
    filled = stay_ops.recoded(a.withColumn("albumin", F.when(F.isnan("albumin") | F.col("albumin").isNull(),
                                                             F.lit(-1000.0)).otherwise(F.col("albumin"))))
    got_bins = [r[0] for r in filled.select(bins.bin_index(F.col("new_albumin"), [-999, 3.5, 5.0])).collect()]
    assert got_bins == [2, 1, 0, 0, 0, 1]


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    row = metrics.area_under_roc(df, "score", "label").collect()[0]
    assert (row["positives"], row["negatives"], row["auc"]) == (2, 2, 0.875)
    one_class = spark.createDataFrame([(0.9, 1), (0.5, 1)], "score double, label int")
    assert metrics.area_under_roc(one_class, "score", "label").collect()[0]["auc"] is None


def test_binned_auc_close_to_exact(spark):
    rows = [(float(i % 37) / 7.0, int((i * 7919) % 11 < 5 + (i % 37) // 8)) for i in range(3000)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = metrics.area_under_roc(df, "score", "label", digits=None).collect()[0]["auc"]
    approx = metrics.binned_area_under_roc(df, "score", "label", bins=10).collect()[0]
    assert approx["n"] == 3000 and abs(approx["auc"] - exact) <= 0.05


def test_accuracy_and_confusion(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 1.0), (3.0, 3.0)],
                               "prediction double, label double")
    acc = metrics.accuracy(df).collect()[0]
    assert (acc["n"], acc["accuracy"], acc["error"]) == (5, 0.6, 0.4)
    cells = metrics.confusion_counts(df).collect()
    assert sum(r["n"] for r in cells) == 5 and len(cells) == 5
    square = metrics.confusion_square(metrics.confusion_counts(df), [0, 1, 2, 3]).orderBy("label").collect()
    assert [[r[f"pred_{c}"] for c in range(4)] for r in square] == [[1, 1, 0, 0], [0, 1, 1, 0], [0, 0, 0, 0], [0, 0, 0, 1]]


def test_margins_argmax_and_usability(spark):
    rows = [("r", 1, [0.1, 0.5, 0.5, -1.0]), ("r", 2, [0.1, None, 0.2, 0.3]), ("r", 3, [0.1, 0.2, 0.3]),
            ("r", 4, [float("nan"), 0.0, 0.0, 0.0]), ("r", 5, None)]
    df = spark.createDataFrame(rows, "run_id string, stay_id long, margins array<double>").withColumn(
        "scored_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    preds, bad = score_ops.stay_predictions(df)
    assert [(r["stay_id"], r["prediction"], r["top_margin"]) for r in preds.collect()] == [(1, 1, 0.5)]
    assert {r["stay_id"]: r["reason"] for r in bad.collect()} == {
        2: "null_or_nan_margin", 3: "wrong_length", 4: "null_or_nan_margin", 5: "null_margins"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=200, unique=True),
       st.integers(min_value=1, max_value=8))
def test_split_ignores_partitioning_and_repeats(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    once = {r["k"]: r["s"] for r in df.select("k", hashing.split_label(F.col("k")).alias("s")).collect()}
    again = df.unionByName(df).repartition(parts).select("k", hashing.split_label(F.col("k")).alias("s")).collect()
    assert all(once[r["k"]] == r["s"] for r in again)
    assert set(once.values()) <= {"train", "test"}


def test_term_counts_sum_to_token_count(spark, sf001):
    from classkit.plans import mail_queries as mq

    sums = mq.hash_term_counts(spark, sf001).groupBy("path").agg(F.sum("count").alias("s"))
    stats = mq.token_stats(spark, sf001)
    mismatched = stats.join(sums, "path", "left").where(F.coalesce("s", F.lit(0.0)) != F.col("tokens"))
    assert mismatched.count() == 0


def test_fill_keeps_strings_and_outliers(spark):
    df = spark.createDataFrame([(None, float("nan"), 250.0, None, "x")],
                               "barthel int, hemoglobin double, creatinine double, dementia int, diag_pri string")
    for c in ["albumin", "pfeiffer", "barthel_diff", "pfeiffer_diff", "constipation", "deafness", "visual_impairment"]:
        df = df.withColumn(c, F.lit(None).cast("double" if c == "albumin" else "int"))
    r = stay_ops.filled(df).collect()[0]
    assert (r["barthel"], r["hemoglobin"], r["creatinine"], r["dementia"], r["diag_pri"]) == (-1000, -1000.0, 250.0, 100, "x")


def test_label_mails_can_fail_on_a_missing_label(spark):
    files = spark.createDataFrame([("x/TRAIN_9.eml",)], "path string")
    lines = spark.createDataFrame([("f", 1, "7,1")], "file_name string, line_no int, line string")
    with pytest.raises(ValueError):
        mail_ops.label_mails(files, lines, on_missing="error")


def test_fill_rejects_text_measurements(spark):
    df = spark.createDataFrame([("12.5",)], "hemoglobin string")
    with pytest.raises(TypeError):
        stay_ops.filled(df)


def test_inferred_code_lists_stay_text(spark, scratch_dir):
    from classkit.sources import records

    # Made-up rows: a list column holding single numeric codes would infer as a number.
    df = spark.createDataFrame([(1, "12"), (2, None)], "stay_id long, diag_pri string")
    records.write_records(df, f"{scratch_dir}/csv")
    back = records.read_records(spark, f"{scratch_dir}/csv")
    assert dict(back.dtypes)["diag_pri"] == "string"
    assert sorted((r["stay_id"], r["diag_pri"]) for r in back.collect()) == [(1, "12"), (2, None)]


def test_two_level_bucket_search_matches_a_full_count(spark):
    import random

    from classkit.operators.metrics import bucket_of

    rng = random.Random(7)
    edges = sorted({round(rng.uniform(-5, 5), 2) for _ in range(300)})
    values = [round(rng.uniform(-6, 6), 2) for _ in range(500)] + edges[:20]
    df = spark.createDataFrame([(v, edges) for v in values], "v double, edges array<double>")
    got = [r[0] for r in df.select(bucket_of(F.col("v"), F.col("edges"), 17)).collect()]
    assert got == [sum(1 for e in edges if e <= v) for v in values]


def test_concurrent_map_keeps_order_isolates_properties_and_raises(spark):
    from classkit.operators.common import concurrent_map

    sc = spark.sparkContext

    def job(i):
        sc.setLocalProperty("classkit.test.item", str(i))
        n = spark.range(i + 1).count()
        # Another worker's job cannot have replaced this thread's property meanwhile.
        return n, sc.getLocalProperty("classkit.test.item")

    got = concurrent_map(job, list(range(12)), 4)
    assert got == [(i + 1, str(i)) for i in range(12)]

    def failing(i):
        if i == 3:
            raise RuntimeError("boom")
        return i

    with pytest.raises(RuntimeError):
        concurrent_map(failing, list(range(6)), 3)
