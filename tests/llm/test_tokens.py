"""Token ids against the tokenizer library, and sums over the length histogram."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesframe.llm.token_counts import length_histogram, length_quantile, run_token_length_histogram, truncated_total
from salesframe.llm.tokens import TextEncoder, tokenizer_file


def test_ids_equal_the_library():
    rng = random.Random(0)
    signs = ["a", "The", " ", "  ", "\n", "é", "'s", " '", "1", "\t", ".", "\x01", "漢", " ", "　", "🙂"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 14))) for _ in range(5000)] + ["x" * 30_000, "", " "]
    with open(tokenizer_file(), "rb") as file:
        encoder = TextEncoder(file.read())
    library = Tokenizer.from_file(tokenizer_file())
    assert encoder.encode(pa.array(texts + [None])).to_pylist() == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)] + [[]]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_markers_in_texts_are_single_ids():
    # Made-up texts that hold the end marker, whole and in part.
    texts = ["<|endoftext|>", "one text<|endoftext|>another one", "a  b <|endoftext|> c", "<|endoftext|><|endoftext|>\n", "<|endoftext|", "plain text"]
    with open(tokenizer_file(), "rb") as file:
        got = TextEncoder(file.read()).encode(pa.array(texts)).to_pylist()
    library = Tokenizer.from_file(tokenizer_file())
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got[0] == [library.token_to_id("<|endoftext|>")]


def check(histogram, lengths):
    rows = histogram.collect()
    assert [r["n_tokens"] for r in sorted(rows)] == sorted(set(lengths))
    for r in rows:
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_at_least"], r["tokens_at_least"], r["docs_shorter"], r["truncated_tokens"]) == (
            lengths.count(n), sum(x >= n for x in lengths), sum(x for x in lengths if x >= n),
            sum(x < n for x in lengths), sum(min(x, n) for x in lengths))


def test_suffix_sums(spark):
    lengths = [0, 1, 1, 5, 1023, 1024, 1025, 5000, 5000, 70_000]
    docs = spark.createDataFrame([(n or None, 7) for n in lengths], "length int, n_docs int")
    histogram = length_histogram(docs, F.col("length"))
    check(histogram, lengths)
    assert truncated_total(histogram, 1000) == sum(min(x, 1000) for x in lengths)
    assert [length_quantile(histogram, p) for p in (0.1, 0.5, 1.0)] == [0, 1023, 70_000]


def test_empty_table(spark):
    histogram = length_histogram(spark.createDataFrame([], "length int"), F.col("length"))
    assert histogram.count() == 0 and truncated_total(histogram, 5) == 0 and length_quantile(histogram, 0.5) is None


def test_stored_documents(spark, odd):
    library = Tokenizer.from_file(tokenizer_file())
    texts = [r["text"] or "" for r in spark.read.parquet(odd + "/documents.parquet").select("text").collect()]
    check(run_token_length_histogram(spark, odd), [len(e.ids) for e in library.encode_batch(texts)])
