"""Near duplicates by SimHash fingerprints, compared in bit slices.

A fingerprint has 64 bits; texts that share most of their three-word shingles
differ in few of them. Fingerprints that may be near meet in buckets. There,
each bit position is stored as a plane with one bit per fingerprint, so that one
word operation updates the distances to 64 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.components import components
from salesframe.llm.frames import framed, stored
from salesframe.llm.words import in_parts, words_of
from salesframe.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
# Three differing bits touch at most three of these parts, so near fingerprints
# agree in two whole parts or more: about 26 bits.
PARTS = (13, 13, 13, 13, 12)
TILE = 8192  # fingerprints of a larger bucket are compared in tiles of two such shares
LANES = 1 << 16  # 64 comparisons each, held at a time
COUNTED = 1 << 18  # shingles whose bits are counted at a time


def bit_majorities(hashes: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """For each owner, the bits that are set in over half of its hashes; none without hashes."""
    votes = np.zeros((owners, 64), np.int64)
    for a in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[a:a + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        part = owner[a:a + COUNTED]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        votes[part[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    total = np.bincount(owner, minlength=owners)
    return np.packbits(2 * votes > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprints(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    shingles = np.where(words.per_text, np.maximum(words.per_text - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    past = np.cumsum(words.per_text)
    first = np.arange(len(owner)) + ((past - words.per_text) - (np.cumsum(shingles) - shingles))[owner]
    last = np.minimum(first + SHINGLE_WORDS, past[owner]) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())),
                         np.uint64, len(owner))
    return bit_majorities(hashes, owner, len(texts))


def fingerprint(text: Column) -> Column:
    """The SimHash fingerprint of ``text`` as a long.

    Words are runs of anything but ASCII white space, with A to Z in lower case.
    Every three of them in a row count, repeats included; a text of fewer
    words counts as a whole. Null and texts without words have fingerprint 0.
    """
    @F.arrow_udf("long")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([_fingerprints(part) for part in in_parts(texts)]).view(np.int64))

    return found(text)


def _united(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``first`` names a member at or before each one, in the same group; links a-b join groups."""
    while len(a):
        x, y = first[a], first[b]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first = first[first]
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
    return first


def near_groups(tile: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each of ``prints`` (unsigned, rows of a tile adjacent) a first row of its
    tile, the same for all that links of up to three differing bits connect.

    Distances are counted in two bits, ``units`` and ``twos``; ``over`` marks those past three.
    """
    rows = np.arange(len(prints))
    new = np.flatnonzero(np.diff(tile, prepend=~tile[:1]) != 0)
    size = np.diff(new, append=len(tile))
    start = np.repeat(new, size)
    slot = ((rows - start) % 64).astype(np.uint64)
    block_row = np.flatnonzero(slot == 0)  # blocks hold up to 64 rows of one tile
    block = np.cumsum(slot == 0) - 1
    mark = np.uint64(1) << slot
    one = np.uint64(1)
    planes = [np.bitwise_or.reduceat(mark * (prints >> np.uint64(p) & one), block_row) for p in range(64)]
    full = np.bitwise_or.reduceat(mark, block_row)
    # Each row meets its own block and the later ones of its tile.
    meets = np.repeat(block[new + size - 1], size) - block + 1
    meets[np.repeat(size, size) == 1] = 0
    ends, first = np.cumsum(meets), rows.copy()
    for low in range(0, int(ends[-1]) if len(ends) else 0, LANES):
        lane = np.arange(low, min(low + LANES, int(ends[-1])))
        row = np.searchsorted(ends, lane, side="right")
        other = block[row] + lane - (ends - meets)[row]
        units, twos, over = (np.zeros(len(lane), np.uint64) for _ in range(3))
        for p in range(64):
            differs = planes[p][other] ^ (np.uint64(0) - (prints[row] >> np.uint64(p) & one))
            carry = units & differs
            units ^= differs
            over |= twos & carry
            twos ^= carry
            if p % 8 == 7:  # blocks in which every distance is past the radius are left
                going = np.flatnonzero(full[other] & ~over)
                row, other, units, twos, over = (x[going] for x in (row, other, units, twos, over))
        near = np.unpackbits((full[other] & ~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(near)
        a, b = row[at], block_row[other[at]] + bit
        first = _united(first, a[a < b], b[a < b])
    return first


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect near fingerprints, from rows sorted by tile."""
    tile, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(tile: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = near_groups(tile, prints.view(np.uint64))
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[first[linked]])], ["a", "b"])

    for batch in batches:
        tile, prints = (np.concatenate([old, new.to_numpy()]) for old, new in zip((tile, prints), batch.columns))
        done = np.searchsorted(tile, tile[-1]) if len(tile) else 0  # the last tile may go on in the next batch
        if done:
            yield links(tile[:done], prints[:done])
            tile, prints = tile[done:], prints[done:]
    if len(tile):
        yield links(tile, prints)


def near_fingerprints(prints: DataFrame, tile: int = TILE) -> DataFrame:
    """Links (a, b) between different fingerprints of the one column of ``prints``
    that connect all those within the radius: at most one for each fingerprint and bucket."""
    shifts = [sum(PARTS[:i]) for i in range(len(PARTS))]
    masks = [sum(((1 << PARTS[i]) - 1) << shifts[i] for i in kept) for kept in combinations(range(len(PARTS)), len(PARTS) - RADIUS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    print_ = F.col("print")
    keys = F.array(*[F.xxhash64(F.lit(i), print_.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])
    met = prints.toDF("print").select("print", F.explode(keys).alias("bucket"))
    large = stored(met.groupBy("bucket").count().where(F.col("count") > tile)
                      .select("bucket", F.ceil(F.col("count") / tile).cast("int").alias("shares")), "large-buckets")
    shares = F.coalesce("shares", F.lit(1))
    share = F.pmod(F.xxhash64("print", F.lit(0)), shares).cast("int")
    others = F.when(shares == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), shares - 1), share))
    tiles = (met.join(large, "bucket", "left").select("bucket", "print", share.alias("share"), F.explode(others).alias("other"))
                .select(F.xxhash64("bucket", F.least("share", "other"), F.greatest("share", "other")).alias("tile"), "print"))
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_tile_links, "a long, b long")


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id as ``doc_id``, its ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that links between near fingerprints reach.

    Fingerprints link at three or fewer differing bits. Null texts and texts
    without words have fingerprint zero and link like any other. Equal
    fingerprints share a component, so repeated rows do too; a null id is
    returned, but names a component only if all its ids are null. An empty table
    gives an empty result.
    """
    marked = stored(framed(docs, [], _id=id_col, _text=text_col).select("_id", fingerprint(F.col("_text")).alias("print")), "fingerprints")
    prints = stored(marked.select("print").distinct(), "different-fingerprints")
    roots = components(stored(near_fingerprints(prints).distinct(), "fingerprint-links"))
    rooted = stored(marked.join(roots.withColumnRenamed("node", "print"), "print", "left")
                          .select("_id", "print", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    named = stored(rooted.groupBy("root").agg(F.min("_id").alias("component_id")), "component-names")
    return rooted.join(named, "root").select(F.col("_id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table and the components that they form."""
    return fingerprint_classes(read_table(spark, folder, "documents"))
