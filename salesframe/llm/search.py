"""Ranked lexical search: the best documents for each query text.

Documents are searched in shards. In a shard, each query term has a list of
documents in falling order of impact. The Best Position Algorithm reads a
query's lists from the top and looks each document found up in the other lists.
A list's best position is the last one up to which all have been seen, by
reading or by look-up; once the impacts there add up to less than the k-th best
score, no other document can reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.frames import framed, stored
from salesframe.llm.words import in_parts, words_of
from salesframe.sources.tables import read_table

RESULTS = 10
# ASCII signs other than letters and digits separate terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK_CHARS = 8 << 20  # of query texts answered in one pass; bounds what is broadcast
FIRST_READ = 16  # positions of each list read at first; later reads double


def _postings(vocabulary: pa.Array):
    """For batches of ids and texts: each text's number of terms, and the places
    in ``vocabulary`` and counts of those found there."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_parts(batch.column(1)):
                words = words_of(texts, SEPARATORS)
                codes = pc.fill_null(pc.index_in(words.strings(), vocabulary), -1).to_numpy()
                text = np.repeat(np.arange(len(texts)), words.per_text)
                keys, counts = np.unique((text * len(vocabulary) + codes)[codes >= 0], return_counts=True)
                per_text = np.bincount(keys // max(len(vocabulary), 1), minlength=len(texts))
                offsets = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (keys % max(len(vocabulary), 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[done:done + len(texts)], pa.array(words.per_text, pa.int64()), *lists],
                                                 ["doc_id", "n", "terms", "counts"])
                done += len(texts)
    return found


class Shard:
    """Impact lists of some documents, numbered from 0 so that of equal scores the lower number wins."""

    def __init__(self, documents: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((doc, -impact, term))
        self.documents, self.doc, self.impact = documents, doc[order], impact[order]
        self.lists = np.searchsorted(term[order], np.arange(terms + 1))
        keys = term[order].astype(np.int64) * documents + self.doc
        self._place = np.argsort(keys, kind="stable")
        self._keys = keys[self._place]
        self._seen = np.zeros(len(keys), bool)

    def _looked_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``docs`` stands in each term's list, and whether it does."""
        keys = terms[:, None] * self.documents + docs
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._place[at], self._keys[at] == keys

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and scores for a query, of those that score ``least`` or more.

        ``terms`` are different; ``repeats`` says how often the query has each."""
        filled = self.lists[terms + 1] > self.lists[terms]
        terms, repeats = terms[filled].astype(np.int64), repeats[filled]
        start, end = self.lists[terms], self.lists[terms + 1]
        docs, scores, touched = np.empty(0, np.int64), np.empty(0, np.int64), []
        best, depth, read, bound = start.copy(), 0, FIRST_READ, int((self.impact[start] * repeats).sum())
        while bound >= least and (start + depth < end).any():
            places = start[:, None] + np.arange(depth, depth + read)
            places = places[places < end[:, None]]
            new = np.setdiff1d(self.doc[places], docs)
            stands, there = self._looked_up(terms, new)
            self._seen[places] = self._seen[stands[there]] = True
            touched += [places, stands[there]]
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, (np.where(there, self.impact[stands], 0) * repeats[:, None]).sum(axis=0)])
            if len(docs) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            for i, (a, b) in enumerate(zip(best, end)):
                gap = int(np.argmin(self._seen[a:b])) if a < b else 0
                best[i] = b if a < b and self._seen[a + gap] else a + gap
            bound = int((self.impact[best - 1] * repeats)[best < end].sum())
            if bound < least:
                break
            depth, read = depth + read, 2 * read
        for places in touched:
            self._seen[places] = False
        order = np.lexsort((docs, -scores))[:k]
        order = order[scores[order] >= least]
        return docs[order], scores[order]


def _searched(queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
    """For batches of postings: the documents that may be among a query's ``k`` best."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = np.zeros((len(queries), k), np.int64)  # the best scores so far, in any order
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # null ids last
            ids, n, terms, counts = batch.columns
            doc = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy())
            term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            norm = 100 - 75 + 75 * n.to_numpy() * documents // length
            shard = Shard(len(batch), term, doc, weights[term] * (10 ** 9 * tf // (1000 * tf + 8 * norm[doc])), len(weights))
            rows = []
            for q, (item, asked, repeats) in enumerate(queries):
                docs, scores = shard.best(asked, repeats, k, max(1, int(tops[q].min())))
                tops[q] = np.partition(np.concatenate([tops[q], scores]), -k)[-k:]
                rows.append((np.full(len(docs), item), docs, scores))
            items, docs, scores = (np.concatenate(x) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), ids.take(pa.array(docs)), pa.array(scores, pa.int64())],
                                             ["item", "doc_id", "score"])
    return found


def _block_results(spark: SparkSession, texts: DataFrame, items: list, k: int) -> DataFrame | None:
    """Results for some queries (number, text) over all ``texts`` (doc_id, text)."""
    words = words_of(pa.array([i.text for i in items], pa.string()), SEPARATORS)
    encoded = words.strings().dictionary_encode()
    if not len(encoded):
        return None
    parts = np.split(encoded.indices.to_numpy(), np.cumsum(words.per_text)[:-1])
    queries = [(i.item, *np.unique(part, return_counts=True)) for i, part in zip(items, parts) if len(part)]
    id_type = texts.schema["doc_id"].dataType.simpleString()
    postings = stored(texts.mapInArrow(_postings(encoded.dictionary), f"doc_id {id_type}, n long, terms array<int>, counts array<int>"), "postings")
    total = postings.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("length")).first()
    if not total.documents:
        return None
    weights = np.zeros(len(encoded.dictionary), np.int64)
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holding + 1)))
    return postings.where("size(terms) > 0").mapInArrow(
        _searched(queries, weights, total.documents, total.length, k), f"item long, doc_id {id_type}, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text", k: int = RESULTS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and signs outside ASCII, with A to Z in lower
    case. A term weighs more the fewer documents hold it, and its occurrences
    count less the more there are and the longer the document is; a query's
    repeated terms count each time. Only scores above 0 are returned, equal
    ones by rising document id, null ids last. Each row of ``queries`` is
    answered for itself, rows with the same id too. Null texts have no terms; a
    query without any, or an empty table on either side, gives no rows.
    """
    texts = framed(docs, [], doc_id=id_col, text=text_col).select("doc_id", "text")
    asked = stored(framed(queries, [], item_id=query_id_col, text=query_text_col)
                   .select("item_id", "text", F.monotonically_increasing_id().alias("item")), "queries")
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = chars // block_chars + 1, None
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        part = _block_results(docs.sparkSession, texts, items, k) if items else None
        found = part if found is None else found if part is None else found.unionByName(part)
    if found is None:
        found = texts.select(F.lit(0).cast("long").alias("item"), "doc_id", F.lit(0).cast("long").alias("score")).where("false")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
                 .join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
