"""From raw documents to packed training sequences.

Each stage is (name, function of (spark, docs, tables)).  A stage's result is written as Parquet to
the session's shared folder and read back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.llm import jaccard_join, language_id, packing, quality_rules, substring_dedup
from classkit.llm.stored import stored
from classkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language of those that lack a label.

    Without labels to learn from, documents without a letter go and the others stay as they are.
    """
    net = language_id.fit_languages(docs)
    if net is None:
        return docs.where(language_id.has_letter("text"))
    found = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), net)
    known = found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*", "lang_pred")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_rules.ledger(docs.select(F.struct("*").alias("doc"), "text")).where(quality_rules.passes()).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows whose id repeats or is null are told apart by a 64-bit hash of id and text instead.  Rows equal
    in both share it, and one of them stays.
    """
    repeats = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeats")), "repeated-ids")
    key = F.when(F.col("repeats") | F.col("doc_id").isNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text").join(repeats, "doc_id", "left").select(
        "doc", "doc_id", "text", key.alias("key"))
    groups = jaccard_join.near_duplicates(rows, "key").groupBy("key").agg(F.first("component_id").alias("component"))
    keys = rows.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("first")
    kept = stored(groups.join(keys, "key").groupBy("component").agg(first).select("first.key", "first.copies"), "kept-rows")
    single = rows.join(kept.where("copies = 1"), "key", "left_semi")
    repeated = rows.join(kept.where("copies > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut long passages that documents share; documents of which nothing is left go."""
    cut = substring_dedup.drop_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")})
    return changed.where("n_removed < n_words").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences that keep the mixture of sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table of the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
