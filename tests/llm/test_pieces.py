"""Piece ids against the library's own unigram search, and exact round trips."""

import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from salesframe.llm.pieces import PieceCoder, log_scores, piece_columns, run_piece_ids
from salesframe.llm.tokens import tokenizer_file

MODEL = tokenizer_file(name="piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model_file():
    with open(MODEL, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def coder(model_file):
    return PieceCoder(model_file)


def field(number, content):
    """One length-delimited field of a serialised message."""
    size, out = len(content), [number << 3 | 2]
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    return bytes([*out, size]) + content


def unigram_library(model_file):
    """The library's unigram search with the same pieces and log scores."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    scores, pieces = log_scores(model), b""
    for i in range(model.get_piece_size()):
        kind = 2 if model.is_unknown(i) else 3 if model.is_control(i) else 6 if model.is_byte(i) else 1
        pieces += field(1, field(1, model.id_to_piece(i).encode()) + b"\x15" + struct.pack("<f", scores[i]) + bytes([0x18, kind]))
    trainer = bytes([3 << 3, 1]) + b"\x98\x02\x01"  # unigram; field 35, byte fallback
    normalizer = field(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0, 5 << 3, 1])
    return sentencepiece.SentencePieceProcessor(model_proto=pieces + field(2, trainer) + field(3, normalizer)), scores


def test_segmentations_are_as_likely_as_the_library_s(spark, sf0001, model_file, coder):
    library, scores = unigram_library(model_file)
    texts = [r["text"][:3000] for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()]
    equal = 0
    for ids, text in zip(coder.encode(pa.array(texts)).to_pylist(), texts):
        theirs = library.encode(text)
        equal += ids == theirs
        first = coder.first_byte
        total = lambda found: sum(scores[i] for i in found if not first <= i < first + 256)
        assert total(ids) >= total(theirs) - 1e-2
    assert equal >= 0.95 * len(texts)  # the rest are ties


def test_round_trips(spark, coder):
    rng = random.Random(0)
    signs = ["a", "The", " ", "   ", "\n", "é", "▁", "\x01", "\x00", "漢", "🙂", "\t", "͸", "ing"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(3000)] + ["x" * 20_000, "é " * 20_000]
    assert coder.decode(coder.encode(pa.array(texts))).to_pylist() == texts
    encode, decode = piece_columns(spark, MODEL)
    docs = spark.createDataFrame([(None,), ("",), ("a b",), ("a b",)], "text string")
    assert sorted(r[0] for r in docs.select(decode(encode("text"))).collect()) == ["", "", "a b", "a b"]
    assert docs.limit(0).select(decode(encode("text"))).count() == 0


def test_memory_does_not_grow_with_a_column(spark):
    encode, decode = piece_columns(spark, MODEL)
    texts = pa.array(["some words that come again " * 40] * 8000)
    ids = encode.func(texts)
    tracemalloc.start()
    assert decode.func(ids).equals(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # whole columns of this size took several times as much


def test_stored_documents(spark, odd):
    rows = run_piece_ids(spark, odd)
    assert rows.count() == rows.where("restored and n_pieces = size(piece_ids)").count() == spark.read.parquet(
        odd + "/documents.parquet").count()
