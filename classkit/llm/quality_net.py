"""Quality of texts from their bytes alone, by a convolutional network trained and applied in numpy.

A document is cut into overlapping chunks that cover all of it.  Learned filters slide over each
chunk's bytes and keep their largest responses.  A document's responses are the mean over its
chunks, and a logistic function combines them into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.byte_filters import Adam, ByteFilters, batches, windows
from classkit.llm.samples import hashed_sample
from classkit.llm.words import member, slices
from classkit.sources.tables import read_table

CHUNK = 256  # bytes
STEP = 252  # chunks overlap by one byte less than the widest filter
WIDTHS = (3, 5)
FILTERS = 8  # per width
TRAINING_ROWS = 1000  # labelled texts of each label that a model is fitted on, at most
STEPS = 600  # of training, on a batch of documents each
_BATCH = 16
_RATE = 0.01
_AT_ONCE = 256  # chunks


@dataclass
class QualityNet:
    filters: ByteFilters
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        x, text, _ = windows(texts, CHUNK, STEP)
        logits = np.concatenate([self.filters.pooled(x[i:i + _AT_ONCE]) @ self.weights for i in range(0, len(x), _AT_ONCE)])
        return _logistic(np.bincount(text, logits, len(texts)) / np.bincount(text, minlength=len(texts)) + self.bias[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(texts: list[str], labels: list[int], seed: int = 7) -> QualityNet:
    """Fit a network on whole labelled texts."""
    rng, y = np.random.default_rng(seed), np.array(labels, np.float32)
    filters = ByteFilters.random(rng, WIDTHS, FILTERS)
    net = QualityNet(filters, rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), np.zeros(1, np.float32))
    adam = Adam([*filters.tables, net.weights, net.bias], _RATE)
    for rows in batches(rng, len(texts), _BATCH, STEPS):
        x, text, _ = windows(pa.array([texts[i] for i in rows]), CHUNK, STEP)
        pooled, places = filters.pooled_at(x)
        share = (1 / np.bincount(text)[text]).astype(np.float32)[:, None]
        features = np.zeros((len(rows), pooled.shape[1]), np.float32)
        np.add.at(features, text, pooled * share)
        error = (_logistic(features @ net.weights + net.bias) - y[rows]) / len(rows)
        back = error[text, None] * share * net.weights * (pooled > 0)
        adam.step([*filters.slopes(x, places, back), error @ features, error.sum(keepdims=True)])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *,
                rows: int = TRAINING_ROWS) -> QualityNet | None:
    """A network fitted on at most ``rows`` texts of each label, 0 and 1, picked by the hash of their id; None without any.

    ``labels`` holds ids with their labels.  Only the ids picked, no more than twice ``rows``, meet the texts, so no
    text is shuffled.  Rows with any other label or none are left out.  Null texts count as empty ones.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = F.broadcast(hashed_sample(known, "id", "label", rows).dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = sorted(texts.join(picked, "id").dropDuplicates(["id"]).select("id", "text", "label").collect())
    return train([r["text"] for r in sample], [r["label"] for r in sample]) if sample else None


def score_quality(docs: DataFrame, net: QualityNet | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality over the whole text, and ``predicted``, 1 from a score of 0.5 on.

    Null texts score as empty ones.  Without a network every text scores 0.5.  Input columns of the result's
    names are replaced; repeated rows and an empty table stay as they are.
    """
    docs = docs.select(*(c for c in docs.columns if c not in ("score", "predicted") or c == text_col))

    def score(batches):
        for batch in batches:
            texts = member(batch["row"], text_col)
            for part in slices(texts):
                found = net.scores(texts[part]) if net else np.full(part.stop - part.start, 0.5)
                yield pa.RecordBatch.from_arrays([batch["row"][part], pa.array(found, pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    scored = rows.mapInArrow(score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("score", "predicted")]
    return scored.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """Every third row by checksum of its id, kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, by a network that never saw the held-out ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out()).select("doc_id", "quality")
    net = fit_quality(docs, labels)
    return score_quality(docs, net).select("doc_id", held_out().alias("held_out"), "score", "predicted")
