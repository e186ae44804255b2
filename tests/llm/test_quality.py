"""Quality measures against a plain version, and the cascade against its rules."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesframe.llm.quality import RULES, drop_low_quality, first_failed, run_text_quality, text_measures

CLEAN = " ".join(f"word{i}" for i in range(80))


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measures_of_odd_texts(spark):
    texts = [None, "", " ", "\n\n", "a", "a b", "a a a", "a a a a", "a b c a b c", "x y z q x y z y z q", " \ta\x0bb\x1c c\n",
             "é é é é   é", "a\na\n a\n\na", "<#*>|& $%", "w " * 50_000, CLEAN + "\r\n" + CLEAN]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    measures = text_measures(F.col("text"))
    got = docs.select("i", *[measures[n].alias(n) for n in NAMES]).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [plain(t) for t in texts]


@pytest.mark.parametrize("text,rule", [
    (CLEAN, None), (None, "too_short"), ("one two three " * 30, "repeats_itself"), (CLEAN.replace(" ", " | "), "symbols"),
    (CLEAN.upper(), "capitals"), (CLEAN + "\nhome\nhome\nhome\nhome", "repeated_lines"), ("x" * 30_000 + " " + CLEAN, "word_length")])
def test_each_rule_rejects_its_kind(spark, text, rule):
    docs = spark.createDataFrame([(text,)], "text string")
    for rules in (RULES, RULES[::-1]):
        failed = docs.select(first_failed(text_measures(F.col("text")), rules)).first()[0]
        assert failed == rule


def test_only_clean_rows_stay_unchanged(spark):
    rows = [(CLEAN, 1), (None, 2), ("short", 3), (CLEAN, 1), (CLEAN, None)]
    docs = spark.createDataFrame(rows, "text string, n_words int")
    got = drop_low_quality(docs)
    assert got.columns == docs.columns and sorted(got.collect(), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert drop_low_quality(docs.limit(0)).count() == 0


def test_stored_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(odd + "/documents.parquet").collect()}
    rows = run_text_quality(spark, odd).collect()
    for r in rows:
        assert tuple(r[n] for n in NAMES) == plain(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
