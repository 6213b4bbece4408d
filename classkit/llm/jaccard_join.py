"""Near-duplicate documents: all pairs whose word shingles overlap enough, as linked groups.

The exact Jaccard join works on counts of hashed shingles:

1. A document can only link if enough of its shingles occur elsewhere, so most documents drop out
   once the corpus-wide shingle counts are known.  Equal sets are merged into one representative.
2. Two linked sets share one of their rarest shingles.  Sets that share one are compared with the
   smallest of them first, which connects most copies without comparing them with each other.
3. What is still apart is indexed per shared shingle: shingles are hashed into groups, the counts
   per group are a point, and an R-tree over the points prunes by the largest overlap that a node
   allows, the sum of coordinate minima.  Surviving pairs are verified on the sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.chunks import Chunks, Totals
from classkit.llm.components import components
from classkit.llm.stored import stored
from classkit.llm.words import Windows, Words, column, member, mix
from classkit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
GROUPS = 128  # coordinates of a point
LEAF = 32  # points of a leaf, and leaves of a node above
SLICE = 4096  # points that one task indexes


class _Shingles:
    """Distinct shingle hashes of each text of a chunk."""

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, fold_case=True)
        counts = words.counts
        length = np.minimum(counts, size)
        n = np.where(counts > 0, counts - length + 1, 0)
        text = np.repeat(np.arange(len(counts)), n)
        starts = np.arange(n.sum()) + np.repeat(words.first[:-1] - np.r_[0, np.cumsum(n)[:-1]], n)
        keys = Windows(words.hashes()).at(starts, length[text])
        order = np.lexsort((keys, text))
        keys, text = keys[order], text[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        self.keys, self.text = keys[new], text[new]
        self.first = np.searchsorted(self.text, np.arange(len(counts) + 1))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Total of ``values`` over each text's shingles."""
        total = np.zeros(len(values) + 1, values.dtype)
        np.cumsum(values, out=total[1:])
        return total[self.first[1:]] - total[self.first[:-1]]


def least_overlap(a, b, similarity: Fraction):
    """Smallest intersection with which sets of ``a`` and ``b`` elements reach ``similarity``."""
    p, q = similarity.numerator, similarity.denominator
    return -(-p * (a + b) // (p + q))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: Fraction) -> DataFrame:
    """(id, n_shingles, set_a, set_b, shared) per row: the set's size and 128-bit digest, and its shingles that
    occur elsewhere, rarest first, where they are enough for a link (else null)."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chunks = Chunks(docs, "id", "text")

    def describe(rows: pa.StructArray, s: _Shingles, totals: Totals) -> pa.Table:
        total, n = totals.of(s.keys), np.diff(s.first)
        order = np.lexsort((s.keys, total, s.text))
        keys, elsewhere = s.keys[order], total[order] > 1
        enough = s.sums(elsewhere.astype(np.int64)) >= np.maximum(1, -(-similarity.numerator * n // similarity.denominator))
        shared = [keys[a:b][elsewhere[a:b]].tobytes() if ok else None for a, b, ok in zip(s.first[:-1], s.first[1:], enough)]
        return pa.table({"id": member(rows, "id"), "n_shingles": n, "set_a": s.sums(mix(s.keys)).view(np.int64),
                         "set_b": s.sums(mix(~s.keys)).view(np.int64), "shared": pa.array(shared, pa.binary())})

    return chunks.rounds(lambda rows: _Shingles(member(rows, "text"), size), [lambda s: s.keys], describe, T.StructType([
        docs.schema["id"], *(T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")),
        T.StructField("shared", T.BinaryType())]))


def _rare_shingles(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """(key, id, n) for the rarest shingles of each set, of which two linked sets share one at least."""

    def explode(batches):
        for batch in batches:
            n = np.asarray(batch["n"])
            keys = [np.frombuffer(x, np.uint64) for x in batch["shared"].to_pylist()]
            prefix = n - -(-similarity.numerator * n // similarity.denominator) + 1
            take = np.maximum(prefix - (n - np.array([len(k) for k in keys], np.int64)), 0)
            at = pa.array(np.repeat(np.arange(len(n)), take))
            found = np.concatenate([np.zeros(0, np.uint64), *(k[:t] for k, t in zip(keys, take))])
            for i in range(0, len(at), 20_000):
                part = at.slice(i, 20_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[i:i + 20_000].view(np.int64)), batch["id"].take(part), batch["n"].take(part)],
                    names=["key", "id", "n"])

    return sets.select("id", "n", "shared").mapInArrow(explode, T.StructType([
        T.StructField("key", T.LongType()), sets.schema["id"], T.StructField("n", T.LongType())]))


def _points(sets: DataFrame) -> DataFrame:
    """(id, point): how many of a set's shared shingles fall into each group."""

    def count(batches):
        for batch in batches:
            keys = [(np.frombuffer(x, np.uint64) >> np.uint64(40)).astype(np.int64) % GROUPS for x in batch["shared"].to_pylist()]
            points = [np.bincount(k, minlength=GROUPS).astype(np.uint32).tobytes() for k in keys]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(points, pa.binary())], names=["id", "point"])

    return sets.select("id", "shared").mapInArrow(count, T.StructType([sets.schema["id"], T.StructField("point", T.BinaryType())]))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def verify(batches):
        for batch in batches:
            ok = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) >=
                  least_overlap(n, m, similarity)
                  for x, y, n, m in zip(*(batch[c].to_pylist() for c in ("shared_a", "shared_b", "n_a", "n_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))

    near = F.col("n_a") * similarity.denominator >= F.col("n_b") * similarity.numerator
    near &= F.col("n_b") * similarity.denominator >= F.col("n_a") * similarity.numerator
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).mapInArrow(verify, pairs.select("a", "b").schema)


class CountTree:
    """R-tree of two levels over count vectors."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((*points.T[:4], sizes))
        self.order, self.points, self.sizes = order, points[order], sizes[order]
        cuts = np.arange(0, len(order), LEAF)
        self.leaves, self.least = np.maximum.reduceat(self.points, cuts), np.minimum.reduceat(self.sizes, cuts)
        tops = np.arange(0, len(cuts), LEAF)
        self.tops, self.top_least = np.maximum.reduceat(self.leaves, tops), np.minimum.reduceat(self.least, tops)

    def search(self, point: np.ndarray, size: int, similarity: Fraction) -> np.ndarray:
        """Indexes of the points whose sets may reach the similarity with a set of this point and size."""

        def pruned(at, corners, least):
            bound = np.minimum(corners[at], point).sum(axis=1, dtype=np.int64)
            return at[bound >= least_overlap(size, least[at], similarity)]

        def below(at, n):
            at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
            return at[at < n]

        at = pruned(np.arange(len(self.tops)), self.tops, self.top_least)
        at = pruned(below(at, len(self.leaves)), self.leaves, self.least)
        return self.order[pruned(below(at, len(self.points)), self.points, self.sizes)]


def _candidates(rare: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (a, b) of different parts that share a rare shingle and that the R-tree cannot rule out.

    ``rare`` has (key, id, n, part).  Per key only sets outside its largest part search, and
    they search all others.  Both sides are cut into slices, so no task holds more than two.
    """
    per_part = rare.groupBy("key", "part").agg(F.count("*").alias("n_part"))
    keys = per_part.groupBy("key").agg(F.sum("n_part").alias("n_key"), F.max("n_part").alias("n_most"),
                                       F.max_by("part", F.struct("n_part", "part")).alias("most"), F.count("*").alias("parts"))
    keys = keys.where("parts > 1").select("key", "most", F.ceil(F.col("n_key") / SLICE).alias("slices"),
                                          F.ceil((F.col("n_key") - F.col("n_most")) / SLICE).alias("askers"))
    rows = rare.join(keys, "key").join(_points(sets), "id")
    salt, of_set = F.xxhash64("id"), ["id", "n", "point", "part"]

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    data = rows.select("key", F.pmod(salt, "slices").alias("slice"), each("askers").alias("asker"), *of_set,
                       F.lit(False).alias("asks"))
    asks = rows.where("part != most").select("key", each("slices").alias("slice"), F.pmod(salt, "askers").alias("asker"), *of_set,
                                           F.lit(True))

    def points(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["point"].to_pylist()), np.uint32).reshape(-1, GROUPS)

    def search(table: pa.Table) -> pa.Table:
        asked, a, b = column(table, "asks"), [], []
        data, asks = table.filter(pc.invert(asked)), table.filter(asked)
        if data.num_rows and asks.num_rows:
            tree = CountTree(points(data), np.asarray(data["n"]))
            ids, parts = column(data, "id"), np.asarray(data["part"])
            for i, (point, n, part) in enumerate(zip(points(asks), np.asarray(asks["n"]), np.asarray(asks["part"]))):
                found = tree.search(point, n, similarity)
                found = found[parts[found] != part]
                a.append(np.full(len(found), i))
                b.append(found)
        take = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (a, b)]
        return pa.table({"a": column(asks, "id").take(take[0]), "b": column(data, "id").take(take[1])})

    kind = rare.schema["id"].dataType
    found = data.union(asks).groupBy("key", "slice", "asker").applyInArrow(
        search, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, size: int = SHINGLE_WORDS,
                    similarity: Fraction = SIMILARITY) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Words are lower-cased (A-Z) and cut into shingles of ``size`` words; a shorter text is one
    shingle.  Rows link when the Jaccard similarity of their shingle sets is ``similarity`` or more;
    ``component_id`` is the smallest integer id reachable by links.  Null, empty and blank texts have no
    shingles and stand alone.  Repeated rows give repeated results.  An empty table gives an empty result.
    """
    sets = stored(shingle_sets(docs, id_col, text_col, size, similarity), "shingle-sets")
    digest = ["set_a", "set_b"]
    may_link = sets.where("shared is not null")
    heads = stored(may_link.groupBy(*digest).agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                                                 F.first("shared").alias("shared")), "distinct-sets")
    rare = stored(_rare_shingles(heads, similarity), "rare-shingles")
    groups = rare.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    stars = rare.join(groups, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(_linked(stars, heads, similarity), "links")
    parts = components(links)
    apart = rare.join(groups.select("key"), "key").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("part"))
    more = _linked(_candidates(apart, heads, similarity), heads, similarity)
    whole = components(links.union(more)).withColumnRenamed("node", "id")
    of_set = heads.join(whole, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    return sets.join(of_set, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")).withColumn(
        "component_id", F.coalesce("component_id", id_col))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))
