"""Parsing and resolving headerless ``id,label`` lines.

A line is valid when splitting it on ``,`` gives at least two fields and the
second is an optional sign followed by decimal digits whose value is 0 or 1.
Nothing is trimmed, so ``' 1'``, ``'1\\r'``, ``'1.0'`` and ``'yes'`` are invalid;
fields after the second are ignored and the id is the first field as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The second field of a valid line: an optional sign and digits with value 0 or 1.
VALID_LABEL_PATTERN = r"^(\+?0*[01]|-0+)\z"


def parse_label_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``mail_id``, ``label`` (null when invalid), ``valid`` and ``reason`` to each line.

    ``reason`` is ``'blank'`` for an empty line, ``'no_label'`` for a line with
    no comma and ``'bad_label'`` when the second field is not a 0/1 integer.
    """
    line = F.col(line_col)
    fields = F.split(line, ",", -1)
    second = F.get(fields, 1)
    label_ok = second.rlike(VALID_LABEL_PATTERN)
    reason = (
        F.when(line == "", F.lit("blank"))
        .when(F.instr(line, ",") == 0, F.lit("no_label"))
        .when(~label_ok, F.lit("bad_label"))
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("mail_id", F.when(F.col("valid"), F.get(fields, 0)))
        .withColumn("label", F.when(F.col("valid"), second.endswith("1").cast("int")))
    )


def valid_label_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The valid lines, with ``mail_id`` and integer ``label``."""
    return parse_label_lines(lines, line_col).where(F.col("valid"))


def invalid_label_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: ``file_name, line_no, line, reason`` of every invalid line."""
    return (
        parse_label_lines(lines)
        .where(~F.col("valid"))
        .select("file_name", "line_no", "line", "reason")
    )


def label_status(valid: DataFrame) -> DataFrame:
    """Per mail id: ``zeros``, ``ones``, ``lines``, ``conflict`` and the agreed ``label`` (null on conflict).

    One hash aggregate with map-side partial counts, so a very frequent id costs
    one partial row per task rather than a hot partition.
    """
    status = valid.groupBy("mail_id").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("zeros"),
        F.sum((F.col("label") == 1).cast("long")).alias("ones"),
        F.count(F.lit(1)).alias("lines"),
    )
    conflict = (F.col("zeros") > 0) & (F.col("ones") > 0)
    return status.select(
        "mail_id", "zeros", "ones", "lines",
        conflict.alias("conflict"),
        F.when(~conflict, (F.col("ones") > 0).cast("int")).alias("label"),
    )


def resolved_labels(lines: DataFrame) -> DataFrame:
    """One label per mail id from raw label lines; ids with both labels are left out.

    Columns: ``mail_id, label, lines``.
    """
    return (
        label_status(valid_label_lines(lines))
        .where(~F.col("conflict"))
        .select("mail_id", "label", "lines")
    )


def conflicting_labels(lines: DataFrame) -> DataFrame:
    """Ids whose valid lines carry both labels: ``mail_id, zeros, ones, files``."""
    valid = valid_label_lines(lines)
    per_id = valid.groupBy("mail_id").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("zeros"),
        F.sum((F.col("label") == 1).cast("long")).alias("ones"),
        F.count_distinct("file_name").alias("files"),
    )
    return per_id.where((F.col("zeros") > 0) & (F.col("ones") > 0))


def label_balance(lines: DataFrame) -> DataFrame:
    """Ids per resolved label value and their share of all resolved ids."""
    counts = resolved_labels(lines).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    return counts.select("label", "n", F.round(F.col("n") / total, 6).alias("share"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()
