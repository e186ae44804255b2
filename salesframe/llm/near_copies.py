"""Near duplicates by weighted minimum hashing of five-word shingles.

A text is a bag of shingles. BagMinHash signatures agree in each place with a
probability equal to the weighted Jaccard similarity of two bags; texts that
agree in a whole band are compared exactly. Buckets of many alike texts are
compared with their most central text first, not pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.components import components
from salesframe.llm.frames import framed, membership, row_key, single_spaced, settled, stored
from salesframe.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, two texts share no band with a probability of 6 in 100,000.
BANDS, BAND_SIZE = 32, 6
CENTRAL_ROUNDS = 2
PART_SHINGLES = 100_000
FILTER_SLOTS = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Pseudo-random 64-bit numbers, the same for the same input."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bag_signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, owners: int, places: int) -> np.ndarray:
    """BagMinHash: for each owner, ``places`` times of first arrival.

    Each shingle runs a Poisson process over the weights up to its own. The
    weights are divided into [0, 1), [1, 2), [2, 4), [4, 8) and so on; a point in
    a partly covered division counts if it lies below the shingle's weight. A
    process ends when its time is past all that its owner has in its places.
    """
    first = np.full((owners, places), np.inf)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(weight)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low, width = np.where(level, 2.0 ** (level - 1), 0), np.where(level, 2.0 ** (level - 1), 1)
    seed, time, own, top = _mixed(shingle[of] ^ _mixed(level.astype(np.uint64))), np.zeros(len(of)), owner[of], weight[of]
    while len(seed):
        seed = _mixed(seed)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / width
        spot = _mixed(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        counts = low + width * ((spot >> np.uint64(40)).astype(float) * 2.0 ** -24) < top
        np.minimum.at(first, (own[counts], (spot[counts] & np.uint64(0xFFFFFFFF)) % np.uint64(places)), time[counts])
        going = time < first.max(axis=1)[own]
        seed, time, own, top, low, width = (x[going] for x in (seed, time, own, top, low, width))
    return first


def _in_parts(lists: pa.ListArray) -> Iterator[tuple[int, int]]:
    """Bounds of parts of ``lists`` that hold about as many shingles each."""
    part = lists.offsets.to_numpy()[:-1] // PART_SHINGLES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lists)] if len(lists) else []
    return zip(cuts[:-1], cuts[1:])


def _sorted(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """All shingles, sorted within their list: each one's list, value, and whether it is the first of its kind there."""
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    order = np.lexsort((flat, owner))
    flat, new = flat[order], np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    return owner, flat, new


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids, hashes, numbers of shingles and band keys of texts."""
    for batch in batches:
        for a, b in _in_parts(batch.column(2)):
            ids, hashes, lists = (column[a:b] for column in batch.columns)
            owner, flat, new = _sorted(lists)
            starts = np.flatnonzero(new)
            first = bag_signatures(owner[starts], flat[starts], np.diff(starts, append=len(flat)), len(lists), BANDS * BAND_SIZE).view(np.uint64)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lists), 1))
            for i in range(BAND_SIZE):
                keys = _mixed(keys ^ first[:, i::BAND_SIZE])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, hashes, lists.value_lengths(), bands], ["_id", "_hash", "size", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes and bags of texts: their shingles, with further copies of one told apart."""
    for batch in batches:
        for a, b in _in_parts(batch.column(1)):
            hashes, lists = (column[a:b] for column in batch.columns)
            owner, flat, new = _sorted(lists)
            starts = np.flatnonzero(new)
            copy = np.arange(len(flat)) - np.repeat(starts, np.diff(starts, append=len(flat)))
            members = np.where(copy == 0, flat, _mixed(flat ^ _mixed(copy.astype(np.uint64))))
            offsets = pa.array(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), pa.int32())
            yield pa.RecordBatch.from_arrays([hashes, pa.ListArray.from_arrays(offsets, pa.array(members.view(np.int64)))], ["_hash", "bag"])


def _rare_pairs(apart: DataFrame, bag: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts (node, class, size) that share one of their rarest shingles.

    In any order of all shingles, two texts of the given similarity have a common one
    among the first n - ceil(s n) + 1 of the longer text's n and the first
    n - ceil(2 s n / (1 + s)) + 1 of the shorter's. Rare ones come first here, so that
    texts which only share what most others have too don't meet.
    """
    shingles = apart.join(bag, "node").select("node", "class", "size", F.explode("bag").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ordered = stored(shingles.join(counts, "shingle").groupBy("node", "class", "size")
                             .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("rare")), "rare-shingles")
    first = lambda share: F.slice("rare", F.lit(1), (F.col("size") - F.ceil(F.lit(share) * F.col("size") - 1e-9) + 1).cast("int"))
    met = lambda share, names: ordered.select("node", "class", "size", F.posexplode(first(share)).alias("place", "r")).select(
        "r.shingle", "node", "class", "size", "place").toDF("shingle", *names)
    longer = met(similarity, ("b", "y", "size_b", "place_b"))
    shorter = met(2 * similarity / (1 + similarity), ("node", "class", "size", "place"))
    # With both sizes known, the common shingle must come early enough in both for as many to follow as the similarity needs.
    needed = F.ceil(F.lit(similarity / (1 + similarity)) * (F.col("size") + F.col("size_b")) - 1e-9)
    return longer.join(shorter, "shingle").where(
        (F.col("class") != F.col("y")) & (F.col("size") <= F.col("size_b")) & (F.col("size") >= F.lit(similarity) * F.col("size_b"))
        & (F.col("place") <= F.col("size") - needed) & (F.col("place_b") <= F.col("size_b") - needed))


def _classed(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Every row's ``_id`` and the number of its ``class``."""
    words = F.btrim(single_spaced(F.col("_text")))
    shingles = F.transform(F.array(F.split("words", " ")), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])))[0]
    texts = framed(docs, [], _id=id_col, _text=text_col).select("_id", words.alias("words")).withColumn("_hash", F.sha2("words", 256))
    id_type = texts.schema["_id"].dataType.simpleString()
    hashed = stored(texts.select("_id", "_hash", shingles.alias("shingles")).mapInArrow(
        _signed, f"_id {id_type}, _hash string, size int, bands array<long>"), "signed-texts")
    nodes = stored(hashed.groupBy("_hash").agg(F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
                         .withColumn("node", F.monotonically_increasing_id()), "different-texts")
    bucketed = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    sizes = stored(bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    members = stored(bucketed.join(sizes, "bucket"), "bucket-members")
    central = stored(members.groupBy("node").agg(F.sum("n").alias("weight")), "central-texts")
    members = stored(members.join(central, "node").select("bucket", "node", "size", "weight"), "weighted-members")
    # Shingles are kept only of texts that share a bucket with another.
    met = stored(nodes.join(central, "node").select("node", "_hash"), "texts-that-meet")
    asked = membership(met.select("_hash"), FILTER_SLOTS)
    if asked is not None:
        bags = texts.where(asked(F.col("_hash"))).select("_hash", shingles.alias("shingles")).mapInArrow(_bags, "_hash string, bag array<long>")
        bag = stored(bags.groupBy("_hash").agg(F.any_value("bag").alias("bag")).join(met, "_hash").select("node", "bag"), "shingle-bags")
    classes, compared, heads = nodes.select("node", F.col("node").alias("class")), None, None
    for turn in range(CENTRAL_ROUNDS + 1 if asked is not None else 0):
        # Buckets whose texts are all of one class are settled. In the others, all
        # texts meet the most central one, then the next; what is still apart
        # after that is compared where it shares a rare shingle, so that no link is lost.
        now = members.join(classes, "node")
        mixed = now.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
        now = stored(now.join(stored(mixed.select("bucket"), "mixed-buckets"), "bucket"), "mixed-members")
        if turn < CENTRAL_ROUNDS:
            fresh = now if heads is None else now.join(heads, ["bucket", "node"], "left_anti")
            chosen = stored(fresh.groupBy("bucket").agg(F.max(F.struct("weight", "node", "class", "size")).alias("h"))
                                 .select("bucket", F.col("h.node").alias("b"), F.col("h.class").alias("y"),
                                         F.col("h.size").alias("size_b")), "bucket-heads")
            heads = chosen.select("bucket", F.col("b").alias("node"))
            met = now.join(chosen, "bucket").where((F.col("class") != F.col("y")) & (
                F.least("size", "size_b") >= F.lit(similarity) * F.greatest("size", "size_b")))
        else:
            met = _rare_pairs(stored(now.select("node", "class", "size").distinct(), "texts-apart"), bag, similarity)
        pairs = met.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        some_asked = membership(pairs.select(F.explode(F.array("a", "b"))), FILTER_SLOTS)
        if some_asked is None:
            continue
        some = bag.where(some_asked(F.col("node")))
        common = F.size(F.array_intersect("bag_a", "bag_b"))
        links = (pairs.join(some.toDF("a", "bag_a"), "a").join(some.toDF("b", "bag_b"), "b")
                      .where(common >= F.lit(similarity) * (F.size("bag_a") + F.size("bag_b") - common)).select("a", "b"))
        ends = classes.select("node", "class")
        joined = links.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        roots = components(stored(joined.distinct(), "class-links")).toDF("class", "root")
        classes = stored(classes.join(roots, "class", "left").select("node", F.coalesce("root", "class").alias("class")), "classes")
    return hashed.select("_id", "_hash").join(nodes.select("_hash", "node"), "_hash").join(classes, "node").select("_id", "class")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Every row's id as ``doc_id``, and ``class_id``, ``class_size`` and ``kept``.

    Texts are linked when the weighted Jaccard similarity of their shingles is
    at least ``similarity``; a class holds all texts that links connect. Its id is
    its smallest document id, and that document is kept. Words are runs of
    anything but ASCII white space; a text of fewer than five is one shingle.
    Texts with the same words share a class, null and empty ones too. Repeated
    rows are all marked alike. An empty table gives an empty result.
    """
    classed = settled(lambda: _classed(docs, id_col, text_col, similarity), "classed")
    named = stored(classed.groupBy("class").agg(F.min("_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "class-names")
    return (classed.join(named, "class")
                   .select(F.col("_id").alias("doc_id"), "class_id", "class_size", F.col("_id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, columns unchanged."""
    rows = stored(docs.select(F.struct("*").alias("row"), row_key(id_col).alias("key")), "keyed-texts")
    texts = rows.select("key", F.col("row").getField(text_col).alias("text"))
    dropped = near_copies(texts, "key", "text").where("not kept").select("doc_id.number")
    return rows.withColumn("number", F.col("key.number")).join(dropped, "number", "left_anti").select("row.*")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_copies(read_table(spark, folder, "documents"))
