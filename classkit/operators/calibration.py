"""Probabilities from scores: the best non-decreasing fit to the labels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classkit.operators.metrics import bucket_of


def pool(mails: list[int], spam: list[int]) -> list[int]:
    """Block number of each value once neighbours whose shares of spam do not rise are pooled.

    Shares are compared as products of whole numbers, so the blocks are exact.
    """
    blocks: list[list[int]] = []  # mails, spam, values
    for m, s in zip(mails, spam):
        block = [m, s, 1]
        while blocks and blocks[-1][1] * block[0] >= block[1] * blocks[-1][0]:
            before = blocks.pop()
            block = [a + b for a, b in zip(before, block)]
        blocks.append(block)
    return [i for i, (*_, values) in enumerate(blocks) for _ in range(values)]


def isotonic_probabilities(df: DataFrame, score: str, label: str, by: str, buckets: int = 1000) -> DataFrame:
    """``by, score, mails, spam, probability`` per distinct score: the least-squares fit that never falls as the score rises.

    Scores are cut into ranges of about equal size, pooled there side by side, and the blocks left are
    pooled once more per group.  The order of pooling does not change the result.  Blocks have
    distinct shares, so a billion mails leave a few million at most for the last step.
    """
    value = F.when(F.col(score) == 0, 0.0).otherwise(F.col(score)).alias(score)  # -0.0 is 0.0
    counts = df.groupBy(by, value).agg(F.count("*").alias("mails"), F.sum((F.col(label) == 1).cast("long")).alias("spam"))
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    edges = counts.groupBy(by).agg(F.array_sort(F.array_distinct(F.percentile_approx(score, probs, 10 * buckets))).alias("edges"))
    ranged = counts.join(edges, by).withColumn("range", bucket_of(F.col(score), F.col("edges"), int(buckets ** 0.5))).drop("edges")

    def pooled(order: list[str], block: str):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(order)
            rows[block] = pool(rows["mails"].tolist(), rows["spam"].tolist())
            return rows
        return run

    types = {f.name: f.dataType.simpleString() for f in counts.schema}
    local = ranged.groupBy(by, "range").applyInPandas(
        pooled([score], "block"), f"{by} {types[by]}, {score} double, mails long, spam long, range int, block long")
    blocks = local.groupBy(by, "range", "block").agg(F.sum("mails").alias("mails"), F.sum("spam").alias("spam"))
    whole = blocks.groupBy(by).applyInPandas(
        pooled(["range", "block"], "whole"), f"{by} {types[by]}, range int, block long, mails long, spam long, whole long")
    share = whole.groupBy(by, "whole").agg((F.sum("spam") / F.sum("mails")).alias("probability"))
    of_block = whole.select(by, "range", "block", "whole").join(share, [by, "whole"])
    return local.join(of_block, [by, "range", "block"]).select(by, score, "mails", "spam", "probability")
