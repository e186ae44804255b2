"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from salesframe.llm.search import search


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_search(docs, queries, k=10):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for d, c in counts:
            m = 25 + 75 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found(spark, docs, queries, **settings):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(r) for r in search(docs, queries, **settings).collect()), key=str)


@pytest.mark.parametrize("block_chars", [8 << 20, 300])
def test_results_match_a_plain_version(spark, block_chars):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["É", "é", "K2", "a_b", "中"]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.choice([0, 3, 40, 400])))) for i in range(700)]
    docs += [(1000 + i, docs[5][1] + " copied words stand here") for i in range(40)] + [(None, "copied words"), (2000, None), (2001, "?!")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(30)]
    queries += [(90, "Copied WORDS words"), (91, "absent"), (92, ""), (93, None), (94, docs[5][1]), (None, "w1")]
    assert found(spark, docs, queries, block_chars=block_chars) == plain_search(docs, queries)


def test_many_equal_scores_leave_the_smallest_ids(spark):
    docs = [(i, "one two three") for i in range(3000, 0, -1)] + [(9000 + i, "two four") for i in range(50)]
    assert found(spark, docs, [(1, "one two"), (2, "four")]) == plain_search(docs, [(1, "one two"), (2, "four")])


def test_empty_tables_and_repeated_queries(spark):
    docs, queries = [(1, "some words"), (2, "other words")], [(7, "some"), (7, "some"), (7, "other")]
    assert found(spark, docs, queries) == plain_search(docs, queries)
    assert found(spark, [], queries) == found(spark, docs, []) == found(spark, [(1, None)], queries) == []


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([("b", "x y", 1, 2), ("a", "x y", 3, 4)], "key string, text string, score int, item long")
    queries = spark.createDataFrame([(1, "x", 5), (2, "z", 6)], "item long, words string, doc_id int")
    docs = docs.unionByName(spark.createDataFrame([("c", "z", 1, 1)], docs.schema))
    rows = search(docs, queries, "key", "text", "item", "words").orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]
