"""Packing of documents into training sequences that keep a mixture of sources.

Each source is a queue of tokens.  A deficit round robin serves the queues in grains of ``grain``
tokens: a queue earns credit in proportion to its target share and sends a grain when its credit
reaches half a grain more than it has sent, so what a sequence lacks of a source is carried to the
next ones.  As documents may be cut anywhere, the order of the grains depends on the queues'
lengths and shares alone.  The k-th grain of a queue with share s goes out at time (k + 1/2) / s,
and the tokens sent before it can be summed over the queues.  So every partition places its own
documents, with the deficits that all partitions before it would have left, and no token moves.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.stored import stored
from classkit.llm.words import TokenMemo, Words, one_of, slices
from classkit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE = 4096
GRAIN = 512
END_OF_TEXT = 2
_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
_TOGETHER = 200  # words that the tokenizer gets as one text
QUEUES = 1 << 16  # sources are hashed into so many queues, which bounds what the driver gathers
SENT_PLACES = 1_000_000  # places of queues in partitions, of 20 bytes each, that are broadcast; more are joined by a shuffle


class WordBpe:
    """Encoder for a tokenizer file that drops white space and folds case; words are encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._memo = TokenMemo(self._encode_spans, fold_case=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end, from 0."""
        words = Words(texts)
        starts, ends, data = words.starts, words.ends, words.data
        # A full stop or comma after a letter is a token of its own, and so "word", "word." and "Word," share theirs.
        apart = (ends - starts > 1) & one_of(data[ends - 1], b".,") & one_of(data[ends - 2], _LETTERS)
        starts, ends = np.sort(np.r_[starts, ends[apart] - 1]), np.sort(np.r_[ends[apart] - 1, ends])
        ids, lengths = self._memo.ids(data, starts, ends)
        return ids, np.r_[0, np.cumsum(lengths)][words.first + np.r_[0, np.cumsum(apart)][words.first]]

    def _encode_spans(self, spans: list[bytes]) -> list[bytes]:
        """The ids of each word.  Words of letters alone go to the tokenizer many at a time and are cut where a word ends."""
        words = [x.decode() for x in spans]
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        groups = [plain[i:i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        found = self._ids([" ".join([words[i] for i in group]) for group in groups])
        out: list[bytes | None] = [None] * len(words)
        for group, ids in zip(groups, found):
            cuts = np.flatnonzero(self._ends_word[ids]) + 1
            if len(cuts) == len(group):  # else a letter has become two, of which one is a sign
                raw, cuts = ids.tobytes(), (4 * cuts).tolist()
                for i, a, b in zip(group, [0, *cuts], cuts):
                    out[i] = raw[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._ids([words[i] for i in rest])):
            out[i] = ids.tobytes()
        return out

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordBpe:
    return WordBpe(path)


class Schedule:
    """When each grain of each queue is sent, from the queues' token totals and target shares."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, grain: int):
        self.totals, self.rates, self.grain = totals, shares / grain, grain

    def _before(self, k: np.ndarray, time: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Whether the k-th grain of every queue goes out before a queue's grain at ``time``; ties go by queue."""
        at = (k + 0.5) / self.rates
        return (at < time) | ((at == time) & (np.arange(len(self.totals)) < queue))

    def start(self, queue: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Tokens that all queues send before the k-th grain of ``queue``."""
        out, step = np.empty(len(k), np.int64), max(1, (1 << 20) // len(self.totals))
        for i in range(0, len(k), step):
            q = queue[i:i + step, None]
            time = (k[i:i + step, None] + 0.5) / self.rates[q]
            sent = np.floor(time * self.rates + 0.5)  # right to within one grain
            sent += self._before(sent, time, q)
            sent -= (sent > 0) & ~self._before(sent - 1, time, q)
            out[i:i + step] = np.minimum(sent.astype(np.int64) * self.grain, self.totals).sum(axis=1)
        return out


def _tokens(docs: DataFrame, tokenizer: str, end_of_text: int) -> DataFrame:
    """(id, queue, share, part, start, ids, doc_tokens): each document's ids and their place in the part's queue."""

    def encode(batches):
        part, sent = TaskContext.get().partitionId(), {}
        for batch in batches:
            for cut in slices(batch["text"]):
                rows = batch.slice(cut.start, cut.stop - cut.start)
                ids, ends = _encoder(tokenizer).encode(rows["text"])
                ids = np.insert(ids, ends[1:], end_of_text).astype(np.uint32)
                ends = ends + np.arange(len(ends))
                lengths, starts = np.diff(ends), []
                for queue, n in zip(rows["queue"].to_pylist(), lengths.tolist()):
                    starts.append(sent.get(queue, 0))
                    sent[queue] = starts[-1] + n
                coded = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["queue"], rows["share"], pa.array([part] * len(rows), pa.int32()),
                     pa.array(starts, pa.int64()), coded.cast(pa.binary()), pa.array(lengths)],
                    names=["id", "queue", "share", "part", "start", "ids", "doc_tokens"])

    return docs.mapInArrow(encode, T.StructType([
        docs.schema["id"], T.StructField("queue", T.IntegerType()), T.StructField("share", T.DoubleType()),
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())]))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
         share: Column | None = None, length: int = SEQUENCE, grain: int = GRAIN, end_of_text: int = END_OF_TEXT) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``tokenizer`` is the path of a tokenizer file that every node can open.  ``share`` gives the
    positive weight that a row's source should have in every sequence; without it a source weighs
    its tokens, so all sources last to the end.  A source that runs out leaves its room to the others.
    Every token lies in one piece, and only the last sequence can be shorter.  Null and empty texts
    are one ``end_of_text``; a null source is a source of its own; repeated rows are packed each
    time.  An empty table gives no pieces.
    """
    if grain > length:
        raise ValueError("a grain must fit in a sequence")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(source_col), F.lit(QUEUES)).cast("int").alias("queue"),
                       (F.lit(None) if share is None else share).cast("double").alias("share"))
    tokens = stored(_tokens(rows, tokenizer, end_of_text), "tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"), F.max("share").alias("share"))
    queues = parts.groupBy("queue").agg(F.sum("n").alias("n"), F.max("share").alias("share"), F.count("*").alias("parts"))
    queues = queues.orderBy("queue").toPandas()
    totals = queues["n"].to_numpy(np.int64)
    schedule = Schedule(totals, queues["share"].fillna(queues["n"]).to_numpy(float), grain)
    numbers = queues["queue"].to_numpy()
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if queues["parts"].sum() <= SENT_PLACES:
        bases = F.broadcast(bases)

    def place(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                yield _pieces(batch.slice(at, 200), schedule, numbers, length)

    placed = tokens.join(bases, ["queue", "part"]).select("id", "queue", (F.col("start") + F.col("base")).alias("start"), "ids",
                                                          "doc_tokens")
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    return placed.mapInArrow(place, T.StructType([
        rows.schema["id"], *(T.StructField(c, T.LongType()) for c in longs), T.StructField("ids", T.BinaryType())])).select(
            F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def _pieces(rows: pa.RecordBatch, schedule: Schedule, numbers: np.ndarray, length: int) -> pa.RecordBatch:
    """The documents cut where grains and sequences end."""
    grain = schedule.grain
    start, n = np.asarray(rows["start"]), np.asarray(rows["doc_tokens"])
    queue = np.searchsorted(numbers, np.asarray(rows["queue"]))
    first, last = start // grain, (start + n - 1) // grain
    row = np.repeat(np.arange(len(n)), last - first + 1)
    k = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[row]
    begin, end = np.maximum(start[row], k * grain), np.minimum((start + n)[row], (k + 1) * grain)
    at = schedule.start(queue[row], k) + begin - k * grain
    head = np.minimum(end - begin, length - at % length)  # what fits in the sequence where the grain begins
    rest = end - begin - head
    row, begin, at, size = (np.concatenate(x) for x in zip((row, begin, at, head), (row, begin + head, at + head, rest)))
    row, begin, at, size = (x[size > 0] for x in (row, begin, at, size))
    begin -= start[row]
    ids = rows["ids"].to_pylist()
    cut = [ids[r][4 * b:4 * (b + s)] for r, b, s in zip(row.tolist(), begin.tolist(), size.tolist())]
    return pa.RecordBatch.from_arrays(
        [rows["id"].take(pa.array(row)), *map(pa.array, (begin, size, n[row], at // length, at % length)), pa.array(cut, pa.binary())],
        names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return piece_checksums(pack(read_table(spark, tables, "documents"), path))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids, as unsigned little-endian 32-bit numbers, instead of the ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
