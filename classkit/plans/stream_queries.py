"""Streaming queries: each reads a table folder as a file stream, runs until every
available file is processed, and returns the table the stream maintains.

Progress and state are saved under ``<run folder>/checkpoints``; calling the
same job again with the same run folder resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classkit import storage
from classkit.sources.tables import stream_table
from classkit.streaming import changelog, label_streams, mail_streams, score_streams, stay_streams


def _run_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or storage.new_run_dir(spark, name)


def stream_ingest_mails(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run_dir(spark, "stream_ingest_mails", out_dir)
    files = stream_table(spark, folder, "mail_files", max_files_per_trigger)
    changelog.run_to_end(mail_streams.ingest(files, out, f"{out}/checkpoints/ingest"))
    return mail_streams.mail_table(spark, out)


def stream_dedupe_mails(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run_dir(spark, "stream_dedupe_mails", out_dir)
    files = stream_table(spark, folder, "mail_files", max_files_per_trigger)
    changelog.run_to_end(mail_streams.dedupe_paths(files, out, f"{out}/checkpoints/paths"))
    changelog.run_to_end(mail_streams.dedupe_groups(spark, out, f"{out}/checkpoints/groups"))
    return mail_streams.unique_mails(spark, out)


def stream_score_mails(spark: SparkSession, folder: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, model=None) -> DataFrame:
    """Train the spam model in batch first (unless one is given), then score arriving files.

    A restart with the same run folder goes on with the model trained there.
    """
    from pyspark.ml.classification import LinearSVCModel

    from classkit.plans import text_job

    out = _run_dir(spark, "stream_score_mails", out_dir)
    if model is None and storage.read_if_written(spark, f"{out}/trained") is None:
        model = text_job.run(spark, folder, f"{out}/model").model
        spark.range(1).write.mode("overwrite").parquet(f"{out}/trained")  # the model is saved whole
    elif model is None:
        model = LinearSVCModel.load(f"{out}/model/model")
    files = stream_table(spark, folder, "mail_files", max_files_per_trigger)
    changelog.run_to_end(mail_streams.score(files, model, out, f"{out}/checkpoints/score"))
    return mail_streams.predictions(spark, out)


def stream_ingest_stays(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run_dir(spark, "stream_ingest_stays", out_dir)
    stays = stream_table(spark, folder, "stays", max_files_per_trigger)
    changelog.run_to_end(stay_streams.upsert(stays, out, f"{out}/checkpoints/upsert"))
    return stay_streams.current_stays(spark, out)


def stream_upsert_labels(spark: SparkSession, folder: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run_dir(spark, "stream_upsert_labels", out_dir)
    lines = stream_table(spark, folder, "mail_label_lines", max_files_per_trigger)
    changelog.run_to_end(label_streams.upsert(lines, out, f"{out}/checkpoints/labels"))
    changelog.run_to_end(label_streams.quarantine(lines, out, f"{out}/checkpoints/quarantine"))
    return label_streams.label_table(spark, out)


def stream_spam_rate_hourly(spark: SparkSession, folder: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run_dir(spark, "stream_spam_rate_hourly", out_dir)
    scores = stream_table(spark, folder, "mail_scores", max_files_per_trigger)
    changelog.run_to_end(score_streams.unique_scores(scores, out, f"{out}/checkpoints/unique"))
    changelog.run_to_end(score_streams.hourly(spark, out, f"{out}/checkpoints/hourly"))
    return score_streams.hourly_table(spark, out)
