"""Which inputs the stay model relies on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classkit import presets, storage
from classkit.functions import hashing
from classkit.operators import stay_features as sf
from classkit.operators import stays as stay_ops
from classkit.operators.permute import with_dealt_values
from classkit.plans import stay_job
from classkit.sources.tables import read_table

INPUTS = [*presets.INDICATORS, *presets.MEASUREMENTS, *presets.CODE_LISTS]


def shuffled_errors(test: DataFrame, features: sf.StayFeatures, model) -> DataFrame:
    """``input_name, test_rows, test_error, shuffled_error, importance`` of a fitted model on raw test stays.

    An input's values are dealt out anew among the stays while the other inputs keep theirs.  One pass
    scores every stay once as it is and once per input.
    """
    dealt = with_dealt_values(test.select("stay_id", "stay_days", *INPUTS), "stay_id", INPUTS)

    def variant(shuffled: str | None):
        values = [F.col(f"dealt.{c}" if c == shuffled else c).alias(c) for c in INPUTS]
        return F.struct(F.lit(shuffled or "").alias("input_name"), *values)

    variants = F.explode(F.array(*(variant(name) for name in [None, *INPUTS])))
    rows = dealt.select("stay_days", variants.alias("v")).select("stay_days", "v.*")
    scored = stay_job.predict(sf.prepare(rows), features, model, "input_name", sf.LABEL)
    wrong = F.count_if(F.col("prediction") != F.col(sf.LABEL))
    errors = scored.groupBy("input_name").agg(F.count("*").alias("test_rows"), (wrong / F.count("*")).alias("shuffled_error"))
    plain = F.max(F.when(F.col("input_name") == "", F.col("shuffled_error"))).over(Window.partitionBy("test_rows"))
    return errors.withColumn("test_error", plain).where("input_name != ''").select(
        "input_name", "test_rows", "test_error", "shuffled_error", (F.col("shuffled_error") - F.col("test_error")).alias("importance"))


def stay_feature_importance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The rise in test error of the tuned stay model when one input is shuffled among the test stays."""
    out = out_dir or storage.new_run_dir(spark, "stay_feature_importance")
    stays = read_table(spark, folder, "stays")
    job = stay_job.run(spark, None, out_dir=f"{out}/job", prepared=stay_job.prepare_extracts(stays))
    labelled = stay_ops.latest_stays(stays).where(F.col("stay_days").isNotNull())
    test = labelled.where(hashing.split_label(F.col("stay_id")) == "test").persist(StorageLevel.MEMORY_AND_DISK)
    shuffled_errors(test, job.features, job.model).write.parquet(f"{out}/importance")
    test.unpersist()
    return spark.read.parquet(f"{out}/importance")
