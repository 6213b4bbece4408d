"""Language identification with a byte convolutional network, trained and applied in numpy.

A text is cut into windows of fixed length.  Filters of several widths slide over a window's bytes,
each filter's largest response is kept, and a softmax over the languages follows.  A text's
languages are the mean over its windows, weighted by their bytes.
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

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # per width
TRAINING_ROWS = 500  # labelled texts of each language that a model is fitted on, at most
STEPS = 1200  # of training, on a batch of windows each
_BATCH = 128
_RATE = 0.02
UNDETERMINED = "und"


@dataclass
class LanguageNet:
    languages: list[str]
    filters: ByteFilters
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        x, text, size = windows(texts, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(x), 256):
            found = _softmax(self.filters.pooled(x[i:i + 256]) @ self.weights + self.bias)
            np.add.at(total, text[i:i + 256], found * size[i:i + 256, None])
        return total / np.bincount(text, size, len(texts))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], seed: int = 5) -> LanguageNet:
    """Fit a network on the windows of labelled texts."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    x, text, _ = windows(pa.array(texts), WINDOW)
    y = np.array([names.index(v) for v in languages])[text]
    filters = ByteFilters.random(rng, WIDTHS, FILTERS)
    net = LanguageNet(names, filters, rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    adam = Adam([*filters.tables, net.weights, net.bias], _RATE)
    for rows in batches(rng, len(x), _BATCH, STEPS):
        features, places = filters.pooled_at(x[rows])
        error = _softmax(features @ net.weights + net.bias)
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        back = (error @ net.weights.T) * (features > 0)
        adam.step([*filters.slopes(x[rows], places, back), features.T @ error, error.sum(axis=0)])
    return net


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                  rows: int = TRAINING_ROWS) -> LanguageNet | None:
    """A network fitted on at most ``rows`` whole texts of each language, picked by the hash of their id; None without any.

    Rows with a null language or without a letter are left out.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & has_letter(text_col)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = hashed_sample(labelled, "id", "lang", rows).collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, net: LanguageNet | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, a language of the network, and ``score``, its probability over the whole text.

    Texts that are null or have no letter, and all texts without a network, are ``und`` with score 0.
    Input columns of the result's names are replaced; repeated rows and an empty table stay as they are.
    """
    names = ["lang_pred", "score"]
    docs = docs.drop(*names)

    def predict(batches):
        for batch in batches:
            texts, letter = member(batch["row"], text_col), np.asarray(batch["letter"])
            for part in slices(texts):
                known = letter[part] & (net is not None)
                found = net.scores(texts[part]) if net else np.zeros((len(known), 1))
                lang = [net.languages[b] if k else UNDETERMINED for b, k in zip(found.argmax(axis=1), known)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][part], pa.array(lang, pa.string()), pa.array(np.where(known, np.minimum(found.max(axis=1), 1), 0.0))],
                    names=["row", *names])

    rows = docs.select(F.struct("*").alias("row"), has_letter(text_col).alias("letter"))
    return rows.mapInArrow(predict, T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                                                  T.StructField("score", T.DoubleType())])).select("row.*", *names)


def held_out(id_col: str = "doc_id") -> Column:
    """Every fourth row by checksum of its id, kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw the held-out ones."""
    docs = read_table(spark, tables, "documents")
    net = fit_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
