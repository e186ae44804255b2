"""Packing: every piece has one place, sequences are gapless and nearly full."""

import itertools
import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesframe.llm.packing import fullest_combination, pack, plan_sequences, run_packed_sequences
from salesframe.llm.tokens import tokenizer_file


def assert_gapless(packed, capacity):
    for _, sequence in packed.groupby("sequence_id"):
        at = 0
        for start, length in sorted(zip(sequence.offset, sequence.length)):
            assert start == at
            at += length
        assert at <= capacity


def fewest_sequences(histogram, capacity):
    """A number of sequences that no packing can undercut: for each size k, pieces over half a
    sequence stay apart, and only what they leave can take smaller pieces of k or more."""
    bounds = []
    for k in range(capacity // 2 + 1):
        large = {n: c for n, c in histogram.items() if capacity // 2 < n <= capacity - k}
        small = sum(n * c for n, c in histogram.items() if k <= n <= capacity // 2)
        left = sum((capacity - n) * c for n, c in large.items())
        alone = sum(c for n, c in histogram.items() if n > capacity - k)
        bounds.append(alone + sum(large.values()) + max(0, math.ceil((small - left) / capacity)))
    return max(bounds)


def test_fullest_combination_matches_all_subsets():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        chosen = fullest_combination({n: lengths.count(n) for n in lengths}, 40)
        rest = list(lengths)
        rest.remove(max(lengths))
        sums = [max(lengths) + sum(c) for r in range(len(rest) + 1) for c in itertools.combinations(rest, r)]
        assert chosen.total() <= len(lengths) and all(lengths.count(n) >= c for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= 40)


def test_plan_uses_every_piece_once():
    histogram = {int(n): int(c) for n, c in enumerate(np.random.default_rng(1).integers(0, 50, 101)) if n and c}
    plan = plan_sequences(histogram, 100)
    assert {n: sum(t * c[n] for t, c in plan) for n in histogram} == histogram
    least = fewest_sequences(histogram, 100)
    assert least <= sum(t for t, _ in plan) <= 1.01 * least


def test_pieces_keep_their_columns(spark):
    rows = [(1, 5, "a", 0.5), (1, 5, "a", 0.5), (2, None, None, None), (3, 0, "z", 1.0), (4, 10, "t", 2.0)] + [
        (i, 3, "same", 0.0) for i in range(5, 400)]
    pieces = spark.createDataFrame(rows, "id long, length int, _rank string, offset double")
    got = pack(pieces, capacity=10, buckets=4)
    assert got.columns == ["id", "length", "_rank", "sequence_id", "offset"]
    got = got.toPandas()
    assert sorted(got.id) == sorted(r[0] for r in rows)
    assert got[got.id.isin([2, 3])].sequence_id.isna().all()
    assert_gapless(got[~got.id.isin([2, 3])], 10)


def test_empty_table_and_too_long_piece(spark):
    assert pack(spark.createDataFrame([], "length int")).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(11,)], "length int"), capacity=10)


def test_stored_documents(spark, odd):
    got = run_packed_sequences(spark, odd).toPandas()
    docs = spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text").toPandas()
    bpe = Tokenizer.from_file(tokenizer_file())
    want = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = bpe.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        want += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    assert sorted(zip(got.doc_id, got.piece, got.start, got.length, got.ids_crc32)) == sorted(want)
    assert_gapless(got, 2048)
    assert got.sequence_id.nunique() <= math.ceil(got.length.sum() / 2048) + 1


def test_long_rows_stay_in_their_tasks(spark):
    pieces = spark.range(2000, numPartitions=7).selectExpr("id", "cast(id % 3 + 2 as int) as length", "array_repeat(id, 50) as ids")
    packed = pack(pieces, capacity=10)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan
    got = packed.toPandas()
    assert sorted(got.id) == list(range(2000)) and all(set(ids) == {i} for i, ids in zip(got.id, got.ids))
    assert_gapless(got, 10)
