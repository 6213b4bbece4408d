"""Tokenised operators against the tokenizers themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from classkit.llm import byte_bpe, packing

# Made-up texts with every kind of space, symbol and case.
ODD = [None, "", " ", "  ", "a  b", "a \n b\n ", "It's 12² o'clock…", "ΟΔΟΣ Σ", "É   x", "<|endoftext|> x", "word, word. WORD", "日本語 です",
       "can't, DON'T!! we'll--- x_y_ a__ 'tis' 12,500. a1. é.) \u0958, a\u0958. \u0130\u093c, ... İstanbul, ΟΔΥΣΣΕΥΣ. Σ! ab$%. x.'s"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    pieces = ["a", "b ", "  ", " ", "\n", "\t", "é", "à", " ", " ", ".", "'s", "1", "Å", " x"]
    return ODD + ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]


def test_byte_bpe_equals_its_library_and_comes_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_word_bpe_equals_its_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids, ends = packing.WordBpe(path).encode(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("weights", [None, {"a": 1.0, "b": 1.0, "c": 2.0, None: 1.0}])
def test_packing_places_every_token_once(spark, weights):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", "word " * rng.randint(1, 400)]), source, (weights or {}).get(source))
            for i, source in enumerate(rng.choices(["a", "a", "a", "b", "c", None], k=200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start double").repartition(5)
    share = docs["start"] if weights else None
    found = packing.pack(docs, path, share=share, length=256, grain=32).collect()
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, np.frombuffer(r.ids, np.uint32)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, rows[r.doc_id][2]))
        assert len(r.ids) == 4 * r.length
    word = Tokenizer.from_file(path).encode("word", add_special_tokens=False).ids
    for i, text, *_ in rows:
        parts = sorted(pieces[i], key=lambda p: p[0])
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert np.concatenate([p[2] for p in parts]).tolist() == word * len((text or "").split()) + [packing.END_OF_TEXT]
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        ends = [o + n for o, n, _ in sorted(parts, key=lambda p: p[:2])]
        assert [0, *ends[:-1]] == [o for o, *_ in sorted(parts, key=lambda p: p[:2])]
        assert ends[-1] == 256 or number == len(sequences) - 1
    if weights:  # while all sources last, each has its share of what was sent, to within two grains
        sent = {s: sum(n for k in range(10) for _, n, source in sequences[k] if source == s) for s in weights}
        for source, weight in weights.items():
            assert abs(sent[source] - 2560 * weight / 5) <= 64


def test_packing_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string"), path).collect() == []
