"""The stay feature model: fill, recode, bins, one-hot blocks, code embeddings, assembly.

``prepare`` holds the stateless column steps; ``fit_stay_features`` fits the
learned stages (indicator widths, code vocabularies and vectors) and returns a
``StayFeatures`` wrapper around a ``PipelineModel`` that scores any stay frame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit import presets
from classkit.functions import codes
from classkit.operators import embed
from classkit.operators import stays as stay_ops
from classkit.operators.common import sparse_entries

INF = float("inf")
ONE_HOT_OUT = {name: f"{name}_vec" for name in presets.ONE_HOT_ORDER}
EMBED_OUT = {name: f"{name}_emb" for name in presets.CODE_LISTS}
CODES_OUT = {name: f"{name}_codes" for name in presets.CODE_LISTS}
# What the feature model reads of a prepared stay.
INPUTS = [*presets.INDICATORS, *("new_albumin" if m == "albumin" else m for m in presets.MEASUREMENTS), *CODES_OUT.values()]
FEATURES = "features"
LABEL = "label"


def prepare(stays: DataFrame, recode_albumin: bool = True) -> DataFrame:
    """Stateless steps: ``label`` (stay class as double), filled measurements and
    indicators, ``new_albumin`` and ``<list>_codes`` arrays."""
    out = stay_ops.filled(stays)
    out = stay_ops.recoded(out, recode_albumin)
    out = out.withColumn(LABEL, stay_ops.stay_class(F.col("stay_days")).cast("double"))
    return out.withColumns({CODES_OUT[c]: codes.code_tokens(F.col(c)) for c in presets.CODE_LISTS})


def bucketizer() -> Bucketizer:
    """One multi-column Bucketizer; its output carries the bin count, which fixes the one-hot width."""
    inputs = ["new_albumin" if m == "albumin" else m for m in presets.MEASUREMENTS]
    splits = [[-INF, *presets.MEASUREMENT_EDGES[m], INF] for m in presets.MEASUREMENTS]
    return Bucketizer(inputCols=inputs, outputCols=[f"{m}_bin" for m in presets.MEASUREMENTS], splitsArray=splits)


@dataclass
class StayFeatures:
    """Fitted feature stages and the width of each one-hot block."""

    model: PipelineModel
    widths: dict[str, int]
    word2vec: dict[str, object]
    keep_unseen: bool = False

    @property
    def onehot_width(self) -> int:
        return sum(self.widths[n] for n in presets.ONE_HOT_ORDER)

    @property
    def width(self) -> int:
        return self.onehot_width + presets.EMBED_DIM * len(presets.CODE_LISTS)

    def transform(self, prepared: DataFrame) -> DataFrame:
        return self.model.transform(prepared)

    def entries(self, prepared: DataFrame, tasks: int) -> DataFrame:
        """``stay_id, idx, value`` for every non-zero slot of the vectors of ``transform``.

        The one-hot blocks come first, then each code list in an order that takes little room once written (see
        ``embed.with_vectors``).
        """
        encoders = [s for s in self.model.stages if s not in (self.model.stages[-1], *self.word2vec.values())]
        blocks = VectorAssembler(inputCols=[ONE_HOT_OUT[n] for n in presets.ONE_HOT_ORDER], outputCol=FEATURES)
        one_hot = blocks.transform(PipelineModel(encoders).transform(prepared))
        found = one_hot.select("stay_id", F.inline(sparse_entries(F.col(FEATURES))))
        start = self.onehot_width
        for name, model in self.word2vec.items():
            vectors = embed.with_vectors(prepared.select("stay_id", CODES_OUT[name]), model, tasks)
            slots = vectors.select("stay_id", F.posexplode(vector_to_array(EMBED_OUT[name])).alias("idx", "value"))
            found = found.union(slots.where("value != 0").withColumn("idx", F.col("idx") + start))
            start += presets.EMBED_DIM
        return found

    def matrix(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        """A function for tasks that gives the vectors of ``transform`` for a batch of ``INPUTS``, one per row."""
        found = {}
        for name, model in self.word2vec.items():
            table = embed.vectors_table(model, name).toArrow()
            vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, presets.EMBED_DIM)
            # The last row stands for unknown codes.
            found[name] = table["code"].combine_chunks(), np.vstack([vectors, np.zeros(presets.EMBED_DIM)]).astype(np.float32)
        known = SparkSession.active().sparkContext.broadcast(found)
        widths, width, keep_unseen = self.widths, self.width, self.keep_unseen

        def rows(batch: pa.RecordBatch) -> np.ndarray:
            x = np.zeros((batch.num_rows, width))
            start = 0
            for name in presets.ONE_HOT_ORDER:
                slot = _slots(name, batch, widths[name], keep_unseen)
                some = np.flatnonzero((slot >= 0) & (slot < widths[name]))
                x[some, start + slot[some]] = 1
                start += widths[name]
            for name in presets.CODE_LISTS:
                x[:, start:start + presets.EMBED_DIM] = _mean_vectors(batch[CODES_OUT[name]], *known.value[name])
                start += presets.EMBED_DIM
            return x

        return rows

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


def fit_stay_features(prepared: DataFrame, keep_unseen: bool = False, seed: int = presets.EMBED_SEED) -> StayFeatures:
    """Fit encoders and code embeddings on ``prepared`` rows.

    An indicator above all fitted ones sets no slot, like the largest fitted one; with
    ``keep_unseen`` it sets one extra slot at the end of its block.
    """
    binner = bucketizer()
    binned = binner.transform(prepared)
    bin_cols = [f"{m}_bin" for m in presets.MEASUREMENTS]
    bin_encoder = OneHotEncoder(inputCols=bin_cols, outputCols=[ONE_HOT_OUT[m] for m in presets.MEASUREMENTS],
                                dropLast=True).fit(binned)
    indicator_encoder = OneHotEncoder(
        inputCols=presets.INDICATORS, outputCols=[ONE_HOT_OUT[i] for i in presets.INDICATORS], dropLast=True,
        handleInvalid="keep" if keep_unseen else "error",
    ).fit(binned)
    sizes = dict(zip(presets.INDICATORS, indicator_encoder.categorySizes))
    known = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"{_known_indicator(i, s, keep_unseen)} AS {i}_known" for i, s in sizes.items()) + " FROM __THIS__")
    indicator_encoder.setInputCols([f"{i}_known" for i in presets.INDICATORS])
    widths = {m: s - 1 for m, s in zip(presets.MEASUREMENTS, bin_encoder.categorySizes)}
    extra = 1 if keep_unseen else 0
    widths.update({i: s - 1 + extra for i, s in zip(presets.INDICATORS, indicator_encoder.categorySizes)})
    w2v = fit_code_models(prepared, seed)
    assembler = VectorAssembler(
        inputCols=[ONE_HOT_OUT[n] for n in presets.ONE_HOT_ORDER] + [EMBED_OUT[c] for c in presets.CODE_LISTS],
        outputCol=FEATURES,
    )
    model = PipelineModel(stages=[binner, bin_encoder, known, indicator_encoder, *w2v.values(), assembler])
    return StayFeatures(model=model, widths=widths, word2vec=w2v, keep_unseen=keep_unseen)


def _slots(name: str, batch: pa.RecordBatch, width: int, keep_unseen: bool) -> np.ndarray:
    """The slot of each row in the one-hot block ``name``; one outside the block sets nothing."""
    if name in presets.MEASUREMENTS:
        values = batch["new_albumin" if name == "albumin" else name].to_numpy()
        return np.searchsorted(presets.MEASUREMENT_EDGES[name], values, side="right")
    values = batch[name].to_numpy()
    if not keep_unseen:
        if (values < 0).any():
            raise ValueError(f"{name} is negative")
        return values
    # The last slot is for values above all fitted ones; the largest fitted one sets nothing.
    return np.where(values == width - 1, width, np.minimum(values, width - 1))


def _mean_vectors(lists: pa.ListArray, codes: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per list, the sum of its codes' vectors over the number of its codes; zeros for an empty list."""
    sizes = pc.list_value_length(lists).to_numpy()
    filled = sizes > 0
    mean = np.zeros((len(sizes), vectors.shape[1]))
    if filled.any():
        place = pc.index_in(lists.flatten(), value_set=codes).fill_null(len(codes)).to_numpy()
        starts = (np.cumsum(sizes) - sizes)[filled]
        mean[filled] = np.add.reduceat(vectors[place].astype(float), starts, axis=0) * (1 / sizes[filled])[:, None]
    return mean


def _known_indicator(name: str, size: int, keep_unseen: bool) -> str:
    """SQL for the category that the encoder gets, of ``size`` fitted ones.

    Without ``keep_unseen`` the encoder drops category ``size - 1``, and with it category ``size``.
    """
    if keep_unseen:
        return f"CASE WHEN {name} = {size - 1} THEN {size} WHEN {name} >= {size} THEN {size - 1} ELSE {name} END"
    return f"least({name}, {size - 1})"


def fit_code_models(prepared: DataFrame, seed: int = presets.EMBED_SEED) -> dict[str, object]:
    """One skip-gram model per code list.  The five fits are independent Spark jobs,
    submitted from concurrent threads so their training tasks run side by side."""
    from classkit.operators.common import concurrent_map

    def fit(c: str):
        return embed.fit_code_vectors(prepared, CODES_OUT[c], EMBED_OUT[c], seed=seed)

    fitted = concurrent_map(fit, presets.CODE_LISTS, len(presets.CODE_LISTS))
    return dict(zip(presets.CODE_LISTS, fitted))


def one_hot_stages(prepared: DataFrame) -> tuple[PipelineModel, dict[str, int]]:
    """Only the binning and one-hot stages (no embeddings), with block widths."""
    binner = bucketizer()
    binned = binner.transform(prepared)
    bin_encoder = OneHotEncoder(inputCols=[f"{m}_bin" for m in presets.MEASUREMENTS],
                                outputCols=[ONE_HOT_OUT[m] for m in presets.MEASUREMENTS], dropLast=True).fit(binned)
    indicator_encoder = OneHotEncoder(inputCols=presets.INDICATORS,
                                      outputCols=[ONE_HOT_OUT[i] for i in presets.INDICATORS], dropLast=True).fit(binned)
    widths = {m: s - 1 for m, s in zip(presets.MEASUREMENTS, bin_encoder.categorySizes)}
    widths.update({i: s - 1 for i, s in zip(presets.INDICATORS, indicator_encoder.categorySizes)})
    return PipelineModel(stages=[binner, bin_encoder, indicator_encoder]), widths
