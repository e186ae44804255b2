"""Language identification: held-out accuracy and rows without a language."""

import zlib

import pandas as pd
from pyspark.sql import functions as F

from salesframe.llm.language import fit_languages, predicted_language, run_document_languages


def test_held_out_accuracy(spark, sf001):
    got = run_document_languages(spark, sf001).toPandas()
    docs = pd.read_parquet(sf001 + "/documents.parquet", columns=["doc_id", "lang", "text"])
    both = got.merge(docs, on="doc_id")
    assert len(both) == len(docs) == len(got)
    assert (both.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in both.doc_id]).all()
    held = both[both.held_out]
    assert (held.lang_pred == held.lang).mean() > 0.97
    assert both.score.between(0, 1).all()


def test_texts_without_letters_and_long_texts(spark):
    # Made-up sentences, one of them very long.
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("no language", None)]
    languages, weights = fit_languages(spark.createDataFrame(rows * 3, "text string, lang string"))
    assert languages == ["de", "en"]
    texts = [None, "", "123 !?", "und die katze " * 100_000, "the dog", "und die katze"]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = asked.select("i", predicted_language(spark, F.col("text"), languages, weights).alias("p")).orderBy("i").collect()
    assert [r["p"]["lang_pred"] for r in got] == ["und", "und", "und", "de", "en", "de"]
    assert [r["p"]["score"] for r in got][:3] == [0, 0, 0]


def test_copies_change_nothing(spark):
    # Made-up texts, one of them copied far more often than there are others.
    texts = [(f"1 text {chr(97 + i % 26) * 3} {chr(97 + i // 26) * 4} 1", "en") for i in range(200)]
    once, often = (fit_languages(spark.createDataFrame(texts + texts[:1] * n, "text string, lang string"), per_language=100)
                   for n in (0, 5000))
    assert once[0] == often[0] and (once[1] == often[1]).all() and len(set(once[1][:, 0])) > 1


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    languages, weights = fit_languages(empty)
    one = spark.createDataFrame([("a text",)], "text string")
    assert languages == []
    assert one.select(predicted_language(spark, F.col("text"), [], weights)["lang_pred"]).first()[0] == "und"
    assert empty.select(predicted_language(spark, F.col("text"), [], weights)).count() == 0
