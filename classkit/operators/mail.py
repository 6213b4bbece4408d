"""Mail corpus steps: distinct files, mail ids, labels, copies and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classkit.functions import hashing, text
from classkit.operators import labels as label_ops


def distinct_files(mail_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per path.  Rows equal in path are whole-row copies, so a plain
    ``distinct`` over the wanted columns collapses them with a map-side partial
    hash aggregate."""
    cols = columns or mail_files.columns
    if "path" not in cols:
        cols = ["path"] + list(cols)
    return mail_files.select(*cols).distinct()


def with_mail_ids(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``has_id`` and ``mail_id`` (see ``functions.text.mail_id``)."""
    path = F.col(path_col)
    return df.withColumn("has_id", text.has_mail_id(path)).withColumn("mail_id", text.mail_id(path))


def ingest_corpus(mail_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean mail table and quarantine.

    Returns ``(mails, quarantined)``: ``mails`` holds one row per distinct path
    with non-null content (``path, file_name, mail_id, modification_time,
    length, content``); ``quarantined`` the paths whose content is null.
    Text is never trimmed, re-cased or decoded.
    """
    files = with_mail_ids(distinct_files(mail_files, ["path", "modification_time", "length", "content"]))
    files = files.withColumn("file_name", text.file_name(F.col("path")))
    mails = files.where(F.col("content").isNotNull()).select(
        "path", "file_name", "mail_id", "modification_time", "length", "content"
    )
    quarantined = files.where(F.col("content").isNull()).select(
        "path", F.lit("null_content").alias("reason")
    )
    return mails, quarantined


def label_mails(files: DataFrame, label_lines: DataFrame, on_missing: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Give each distinct file its label.

    ``files`` needs ``path`` and may carry more columns (e.g. ``content``); it
    must already be one row per path.  Returns ``(labelled, dropped)``:

    * ``labelled``: the input columns plus ``mail_id`` and ``label``; a path
      without ``TRAIN_`` gets label 0, a path whose id equals a resolved label
      id exactly gets that label;
    * ``dropped``: ``path, mail_id, reason`` with reason ``'empty_id'``,
      ``'conflict'`` or ``'no_label'``.

    With ``on_missing="error"`` a path whose id has no label or conflicting
    labels fails the call instead (one small check job).

    Only usable ids take part in the equi-join; other rows get a per-path
    surrogate key, so paths without an id never pile up in one partition.
    AQE picks broadcast or sort-merge from the label table's measured size.
    """
    status = label_ops.label_status(label_ops.valid_label_lines(label_lines)).select(
        F.col("mail_id").alias("_label_id"), "conflict", F.col("label").alias("_label")
    )
    with_ids = with_mail_ids(files)
    usable = F.col("has_id") & (F.col("mail_id") != "")
    keyed = with_ids.withColumn("_usable", usable).withColumn(
        "_key", F.when(usable, F.col("mail_id")).otherwise(F.concat(F.lit("\u0000"), F.col("path")))
    )
    joined = keyed.join(
        status, (keyed["_key"] == status["_label_id"]) & keyed["_usable"], "left"
    )
    reason = (
        F.when(~F.col("has_id"), F.lit(None).cast("string"))
        .when(F.col("mail_id") == "", F.lit("empty_id"))
        .when(F.col("_label_id").isNull(), F.lit("no_label"))
        .when(F.col("conflict"), F.lit("conflict"))
    )
    resolved = joined.withColumn("_reason", reason).withColumn(
        "label", F.when(~F.col("has_id"), F.lit(0)).otherwise(F.col("_label"))
    )
    base_cols = [c for c in files.columns]
    labelled = resolved.where(F.col("_reason").isNull() & F.col("label").isNotNull()).select(
        *base_cols, "mail_id", "label"
    )
    dropped = resolved.where(F.col("_reason").isNotNull()).select(
        "path", "mail_id", F.col("_reason").alias("reason")
    )
    if on_missing == "error":
        bad = dropped.where(F.col("reason").isin("no_label", "conflict")).limit(1).collect()
        if bad:
            raise ValueError(f"mail {bad[0]['path']} has id {bad[0]['mail_id']!r} with {bad[0]['reason']}")
    elif on_missing != "drop":
        raise ValueError(f"on_missing must be 'drop' or 'error', not {on_missing!r}")
    return labelled, dropped


def with_split(df: DataFrame, key: str = "path") -> DataFrame:
    """Add the repeatable 70/30 ``split`` of ``key``."""
    return df.withColumn("split", hashing.split_label(F.col(key)))


def orphan_labels(mail_files: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Valid label ids that equal no path's mail id: ``mail_id, lines``."""
    valid = label_ops.valid_label_lines(label_lines)
    per_id = valid.groupBy("mail_id").agg(F.count(F.lit(1)).alias("lines"))
    ids = with_mail_ids(mail_files.select("path")).where(F.col("has_id")).select("mail_id").distinct()
    return per_id.join(ids, "mail_id", "left_anti")


def duplicate_contents(mail_files: DataFrame) -> DataFrame:
    """Groups of distinct paths with byte-equal non-null content: ``first_path, copies``.

    Grouped by a SHA-256 digest of the text, so the shuffle carries 64-character
    keys instead of whole mails; min/count are partial aggregates.
    """
    digest = text.content_digest(F.col("content")).alias("_digest")
    files = mail_files.where(F.col("content").isNotNull()).select("path", digest).distinct()
    groups = files.groupBy("_digest").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_path", "copies")
