"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.tables import read_table

SLOTS = 1 << 16
ORDERS = (1, 2, 3)
FIT_DOCUMENTS = 4000  # different texts per language
UNKNOWN = "und"
_CHUNK_CHARS = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _chunks(texts: pa.Array):
    """(code points, start of each text, index of the first text) of neighbouring
    texts, in lower case, one space after each text, all other signs than letters as spaces."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    first = 0
    while first < len(texts):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), _CHUNK_CHARS)))
        joined = " ".join(texts[first:last].to_pylist()) + " "
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        points = np.where(_letters()[points], points, np.uint32(32))
        yield points, np.cumsum(sizes[first:last]) - sizes[first:last], first
        first = last


def _grams(points: np.ndarray):
    """For each order, the slot of the n-gram that ends at each code point, and
    whether it counts: it must end in a letter, or close a word."""
    letter = points != 32
    padded = np.concatenate([np.full(max(ORDERS) - 1, 32, np.uint32), points])
    for order in ORDERS:
        mixed = np.full(len(points), order, np.uint32)
        for back in range(order):
            start = max(ORDERS) - 1 - back
            mixed = (mixed ^ padded[start:start + len(points)]) * _MIX[back]
            mixed ^= mixed >> np.uint32(15)
        counts = letter if order == 1 else letter | np.concatenate([[False], letter[:-1]])
        yield mixed & np.uint32(SLOTS - 1), counts


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages, and log P(n-gram slot | language) as a matrix slots x languages.

    Learns from about ``per_language`` different texts of each language, drawn by
    a hash of the text, or from all where there are fewer. Copies of a text and
    rows without a language or text teach nothing.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = {r["lang"]: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        return [], np.zeros((SLOTS, 0), np.float32)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / found[lang]))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).distinct()

    def count(batches):
        totals = np.zeros((len(languages), SLOTS), np.int64)
        for batch in batches:
            langs = pc.index_in(batch.column("lang"), pa.array(languages, batch.column("lang").type)).to_numpy()
            for points, starts, first in _chunks(batch.column("text")):
                own = np.repeat(langs[first:first + len(starts)], np.diff(starts, append=len(points)))
                for slots, counts in _grams(points):
                    seen = own[counts].astype(np.int64) * SLOTS + slots[counts]
                    totals += np.bincount(seen, minlength=totals.size).reshape(totals.shape)
        lang, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int64()), pa.array(slot, pa.int64()),
                                          pa.array(totals[lang, slot], pa.int64())], ["lang", "slot", "n"])

    sums = (drawn.mapInArrow(count, "lang long, slot long, n long")
                 .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((SLOTS, len(languages)), 0.5)
    counts[sums["slot"], sums["lang"]] += sums["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predicted_language(spark: SparkSession, text: Column, languages: list[str], weights: np.ndarray) -> Column:
    """A struct of ``lang_pred``, the likeliest language of the whole text, and
    ``score``, its probability among ``languages``. Where the text is null or has
    no letter, or nothing was learned, they are ``und`` and 0."""
    model = spark.sparkContext.broadcast(weights)  # slots x languages, whatever the corpus

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        matrix = model.value
        totals = np.zeros((len(texts), max(1, len(languages))))
        lettered = np.zeros(len(texts), bool)
        for points, starts, first in _chunks(pa.array(texts, pa.large_string(), from_pandas=True)):
            span = slice(first, first + len(starts))
            lettered[span] = np.logical_or.reduceat(points != 32, starts)
            for slots, counts in _grams(points):
                for k in range(len(languages)):
                    totals[span, k] += np.add.reduceat(np.where(counts, matrix[:, k][slots], np.float32(0)), starts,
                                                       dtype=np.float64)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        known = lettered & bool(languages)
        names = np.array(languages or [UNKNOWN], object)[best]
        return pd.DataFrame({"lang_pred": np.where(known, names, UNKNOWN), "score": np.where(known, share, 0.0)})

    return predict(text)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A third of them, drawn by a
    checksum of their ids, is held out of training and tells the accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.expr("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").alias("held_out"))
    languages, weights = fit_languages(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", predicted_language(spark, F.col("text"), languages, weights).alias("_p"))
                .select("doc_id", "held_out", "_p.lang_pred", "_p.score"))
