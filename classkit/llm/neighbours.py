"""Approximate nearest neighbours by collision counting.

Vectors are projected onto random lines, and each line keeps them sorted.  A query opens a window
around its own projection on every line.  Vectors that lie in the windows of enough lines are
candidates and are compared exactly.  At first the windows widen by a factor, which stands for a hash
with wider buckets, until enough candidates are known.  The last of them then says how far a better
one can lie, and so how wide the windows must be to catch nearly all of those.

The largest inner product is searched as the smallest distance: one more coordinate lifts every
vector to the length of the longest, after which the two orders agree.  Vectors are indexed in
groups of similar length, so that a long one does not blur the distances of the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.words import column
from classkit.sources.tables import read_table

LINES = 96
COLLISIONS = 70  # of LINES
FIRST_WIDTH = 0.7  # half of a window, in lengths of a group's longest vector
WIDEN = 1.2
REACH = 1.24  # half of a window that catches over 90 of 100 vectors, in distances to them; follows from LINES and COLLISIONS
GROUP = 1_024  # vectors of similar length that share an index
BLOCK = 16_384  # vectors searched by one task
QUERIES = 2_048  # queries answered together
_BATCH = 128  # queries counted together
_SLACK = 1e-6  # more than rounding moves a vector, in lengths of the longest


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, right for components whose squares leave the range of doubles too."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


class LineIndex:
    """Vectors up to the length ``longest`` in the order of their projections on each line."""

    def __init__(self, vectors: np.ndarray, longest: float, lines: np.ndarray):
        unit = vectors / longest
        lift = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", unit, unit), 0))
        spots = (np.c_[unit, lift] @ lines).T
        order = np.argsort(spots, axis=1)
        self.spots = np.take_along_axis(spots, order, axis=1)
        self.ranks = np.argsort(order, axis=1).astype(np.uint16)

    def near(self, at: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Per query and vector, whether the vector lies in the query's windows of enough lines."""
        hits = np.zeros((len(at), self.ranks.shape[1]), np.uint8)
        for ranks, spots, a in zip(self.ranks, self.spots, at.T):
            low = np.searchsorted(spots, a - width)
            span = np.searchsorted(spots, a + width, side="right") - low
            hits += (ranks - low.astype(np.uint16)[:, None]) < span.astype(np.uint16)[:, None]  # places before the window wrap round
        return hits >= COLLISIONS


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[list, int]:
    """Per query the (indexes, inner products) of its ``k`` best vectors found, and how many vectors were compared in all.

    Ties go to the smaller id; vectors with the query's own id take no part.
    """
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
    lengths = _lengths(vectors)
    parts = np.array_split(np.argsort(-lengths, kind="stable"), math.ceil(len(vectors) / GROUP))
    groups = [(part, lengths[part[0]], LineIndex(vectors[part], lengths[part[0]], lines)) for part in parts]
    directions = queries / _lengths(queries)[:, None]
    out, compared = [], 0
    for start in range(0, len(queries), _BATCH):
        asked = directions[start:start + _BATCH]
        at = asked @ lines[:-1]
        found = [np.zeros(0, int)] * len(asked)
        scores = [np.zeros(0)] * len(asked)
        bound = np.full(len(asked), -np.inf)  # the k-th best score so far

        def compare(part: np.ndarray, near: np.ndarray) -> None:
            nonlocal compared
            for q in np.flatnonzero(near.any(axis=1)):
                new = part[near[q]]
                compared += len(new)
                all_found = np.r_[found[q], new]
                all_scores = np.r_[scores[q], np.einsum("ij,j->i", vectors[new], asked[q])]
                if len(all_found) >= k:
                    bound[q] = np.partition(all_scores, -k)[-k]
                    good = all_scores >= bound[q] - _SLACK * abs(bound[q])
                    all_found, all_scores = all_found[good], all_scores[good]
                found[q], scores[q] = all_found, all_scores

        for part, longest, index in groups:
            others = ids[part] != query_ids[start:start + _BATCH, None]
            seen = np.zeros_like(others)
            unknown = np.flatnonzero(bound == -np.inf)
            width = np.full(len(asked), FIRST_WIDTH)
            while len(unknown):
                seen[unknown] = index.near(at[unknown], width[unknown]) & others[unknown]
                width[unknown] *= WIDEN
                unknown = unknown[seen[unknown].sum(axis=1) < np.minimum(k, others[unknown].sum(axis=1))]
            compare(part, seen)
            # Fewer than k are known only if that was all of them.
            more = np.flatnonzero((bound > -np.inf) & (bound <= longest * (1 + _SLACK)))
            if len(more):
                distance = np.sqrt(np.maximum(2 - 2 * bound[more] / longest, 0)) + _SLACK
                near = np.zeros_like(others)
                near[more] = index.near(at[more], REACH * distance) & others[more] & ~seen[more]
                compare(part, near)
        for q, one in enumerate(found):
            # Summed row by row, so equal vectors get equal products.
            exact = (vectors[one] * queries[start + q]).sum(axis=1)
            best = np.lexsort((ids[one], -exact))[:k]
            out.append((one[best], exact[best]))
    return out, compared


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query row the ``k`` rows of largest inner product that were found.

    Scores are exact; ties go to the smaller id.  Rows with a query's own id do not answer it.  Null and
    zero vectors, vectors with null or non-finite components, and those not of the most frequent length take no part.
    Vectors are dealt into blocks and queries into slices, and each pair of the two is one task's work.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(_usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks"))
    size, n, n_asks = sizes.orderBy(F.desc("n"), F.desc("size")).first() or (0, 0, 0)
    rows = rows.where(F.size("v") == F.lit(size))
    blocks, slices = max(1, math.ceil(n / BLOCK)), max(1, math.ceil(n_asks / QUERIES))
    own = F.xxhash64("id")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(own, F.lit(count)).cast("int")

    data = rows.select(dealt(blocks).alias("block"), all_of(slices).alias("slice"), F.lit(False).alias("asks"), "id", "v")
    asks = rows.where("asks").select(all_of(blocks).alias("block"), dealt(slices).alias("slice"), F.lit(True), "id", "v")

    def answer(table: pa.Table) -> pa.Table:
        asked = column(table, "asks").to_numpy(zero_copy_only=False)
        ids, v = column(table, "id"), column(table, "v").flatten().to_numpy().reshape(len(asked), -1)
        own_id, data_id = ids.filter(pa.array(asked)), np.asarray(ids.filter(pa.array(~asked)))
        query, found, scores = [], [], []
        if asked.any() and not asked.all():
            answers, _ = search(v[~asked], data_id, v[asked], np.asarray(own_id), k)
            for i, (at, score) in enumerate(answers):
                query.append(np.full(len(at), i))
                found.append(at)
                scores.append(score)
        whole = [np.concatenate([np.zeros(0, t), *x]) for t, x in ((np.int64, query), (np.int64, found), (float, scores))]
        return pa.table({"query_id": own_id.take(pa.array(whole[0])), "id": ids.filter(pa.array(~asked)).take(pa.array(whole[1])),
                         "score": whole[2]})

    kind = rows.schema["id"].dataType
    found = data.union(asks).groupBy("block", "slice").applyInArrow(answer, T.StructType([
        T.StructField("query_id", kind), T.StructField("id", kind), T.StructField("score", T.DoubleType())]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, 20)
