"""Exact duplicates against a plain grouping by normalised text."""

import hashlib
import re

import pandas as pd

from salesframe.llm.exact_copies import drop_exact_copies, mark_exact_copies, run_exact_copies

SCHEMA = "doc_id long, text string, kept string, _id int"
LONG = "word " * 50_000
# Made-up rows: copies that differ in white space only, nulls, repeats and clashing column names.
ROWS = [(5, "a b", "x", 1), (3, "a \t\nb", "y", 2), (9, "a\rb", None, None), (4, "ab", "z", 4),
        (7, None, "n", 5), (6, "", "e", 6), (8, LONG + "x", "l", 7), (2, LONG + "x", "l", 8),
        (1, LONG + "y", "l", 9), (4, "ab", "z", 4), (None, "no id", "i", 1), (11, " a b", "s", 1)]


def plain(rows):
    keys = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    out = []
    for row, key in zip(rows, keys):
        ids = [r[0] for r, k in zip(rows, keys) if k == key]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((row[0], keep, len(ids), row[0] == keep))
    return sorted(out, key=str)


def test_groups_match_a_plain_grouping(spark):
    got = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert got.columns == ["doc_id", "text", "_id", "keep_id", "group_size", "kept"]
    rows = [tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept").collect()]
    assert sorted(rows, key=str) == plain(ROWS)


def test_few_slots_change_nothing(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    few = mark_exact_copies(docs, filter_slots=64, prefix_chars=1, carry=["doc_id"])
    assert sorted((tuple(r) for r in few.collect()), key=str) == plain(ROWS)


def test_one_row_of_each_text_stays_unchanged(spark):
    got = drop_exact_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert got.columns == ["doc_id", "text", "kept", "_id"]
    assert sorted((r["doc_id"] for r in got.collect()), key=str) == [1, 11, 2, 3, 4, 6, None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(docs).count() == 0 and drop_exact_copies(docs).count() == 0


def test_stored_documents(spark, odd):
    got = run_exact_copies(spark, odd).toPandas()
    docs = pd.read_parquet(odd + "/documents.parquet", columns=["doc_id", "text"])
    text = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in docs.text]
    want = sorted(zip(docs.doc_id, (hashlib.sha256(t.encode()).hexdigest() for t in text)))
    assert sorted(zip(got.doc_id, got.text_sha256)) == want
    assert got[got.kept].text_sha256.nunique() == len(set(text))
