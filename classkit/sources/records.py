"""';'-separated extracts with a header and ``NA`` for null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classkit import presets

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "nanValue": "NaN",
    "emptyValue": "",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_records(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 list_columns: tuple[str, ...] = tuple(presets.CODE_LISTS)) -> DataFrame:
    """Read the extracts.  With a schema nothing is inferred (no extra pass over the data).

    Without one, types are inferred from the data.  A code-list column that is
    all null or holds single numeric codes would then come back as a number,
    so ``list_columns`` are cast back to string.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.withColumns({c: F.col(c).cast("string") for c in list_columns if c in df.columns})


def write_records(df: DataFrame, path: str) -> None:
    """Write rows in the same format: header, ``;``, every string quoted, ``NA`` for null."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path))
