"""Whole-file corpora: one row per file with its path relative to the root and its whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_PER_TASK = 1000  # small files take less time than a task of their own would


def read_corpus(spark: SparkSession, root: str, keep_empty: bool = False) -> DataFrame:
    """Read every file under ``root`` (recursively) as ``rel_path, content``.

    Files are read whole and taken as UTF-8; line endings, tabs and blank runs are kept, and compressed
    files are not unpacked.  Zero-byte files yield no row, or with ``keep_empty`` one with the
    text ''; Spark's file listing, which holds every path anyway, names them.  ``rel_path`` has real
    spaces: the file URI from ``_metadata.file_path`` is percent-decoded
    (a literal ``+`` is protected first, since URL decoding would turn it into a space).
    """
    # The root without scheme or trailing slash; the relative path starts right after it.
    anchor = root.split(":", 1)[1] if root.startswith("file:") else root
    anchor = "/" + anchor.strip("/") + "/"

    def rel_path(uri: str) -> Column:
        path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.instr(path, anchor) + F.lit(len(anchor))).alias("rel_path")

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    names = files._jdf.inputFiles()
    tasks = max(spark.sparkContext.defaultParallelism, len(names) // FILES_PER_TASK)
    texts = files.coalesce(tasks).select(rel_path("_metadata.file_path"), F.col("content").cast("string").alias("content"))
    if not keep_empty:
        return texts
    # The names stay in the JVM: fetched one by one, a million of them take minutes.
    jvm = spark._jvm
    listed = spark._jsparkSession.createDataset(
        jvm.scala.runtime.ScalaRunTime.genericWrapArray(names).toSeq(), jvm.org.apache.spark.sql.Encoders.STRING())
    every = DataFrame(listed.toDF(), spark).select(rel_path("value"))
    return every.join(texts, "rel_path", "left").select("rel_path", F.coalesce("content", F.lit("")).alias("content"))
