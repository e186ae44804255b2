"""Packing of documents into training sequences by minimum bin slack.

Which lengths go together depends only on how many pieces have each length.
That histogram has at most one entry for each length up to the sequence's, so
the combinations are planned on it, whatever the size of the corpus; Spark
then deals the pieces to the planned places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import LongType, StructField, StructType

from salesframe.llm.frames import framed, stored, unframed
from salesframe.llm.tokens import PART_BYTES, parts_of, text_encoder, tokenizer_file
from salesframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
BUCKETS = 64


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths, each at most as often as ``counts`` has it, that fill
    ``capacity`` best. The longest length left is always among them, since it
    only gets harder to place.

    Bit s of a set says that some choice of the lengths so far sums to s.
    """
    first = max(counts)
    room = capacity - first
    full = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == first), room // length)
        times = 1
        while left > 0:
            take = min(times, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & full
            left -= take
            times *= 2
        if sums >> room & 1:
            break
    chosen, at = Counter([first]), sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """How often to use which combination of lengths until no piece is left.

    A combination is repeated for as long as its lengths last, as the search
    would find it again; so there are about as many as there are lengths.
    """
    counts, plan = {n: c for n, c in histogram.items() if c}, []
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            counts[n] -= times * c
            if not counts[n]:
                del counts[n]
    return plan


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the number of earlier rows of the same length in their task."""
    seen = Counter()
    for batch in batches:
        lengths = batch["_length"].to_pandas()
        earlier = lengths.groupby(lengths).cumcount() + lengths.map(seen)
        seen.update(lengths.value_counts().to_dict())
        yield batch.append_column("_earlier", pa.array(earlier, pa.int64()))


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS,
         buckets: int = BUCKETS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece gets a place of
    its own, and a sequence is filled from 0 without gaps.

    Lengths must be at most ``capacity``; longer ones raise an error. Pieces of
    null or no length take no room and get nulls. Repeated rows are pieces of
    their own. An empty table gives an empty result. Columns of ``pieces``
    named like a result give way to it. ``buckets`` has no effect any more.
    """
    spark = pieces.sparkSession
    rows = (framed(pieces, _length=length_col)
            .withColumn("_length", F.coalesce(F.col("_length").cast("int"), F.lit(0)))
            .withColumn("_task", F.spark_partition_id()))
    # Rows are numbered by length where they are, since they may carry long lists of ids.
    # Only the numbers of rows by length and task are added up across tasks.
    rows = stored(rows.mapInArrow(_numbered, StructType([*rows.schema, StructField("_earlier", LongType())])), "pieces")
    sizes = rows.where("_length > 0").groupBy("_length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    starts = stored(sizes.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("_length").orderBy("_task")) - F.col("_n")), "piece-counts")
    histogram = {r["_length"]: r["n"] for r in starts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    if histogram and max(histogram) > capacity:
        raise ValueError(f"a piece of {max(histogram)} does not fit into {capacity}")
    places, sequence, used = [], 0, Counter()
    for times, chosen in plan_sequences(histogram, capacity):
        at = 0
        for n, c in sorted(chosen.items(), reverse=True):
            places.append((n, used[n], used[n] + times * c, c, sequence, at))
            used[n] += times * c
            at += n * c
        sequence += times
    plan = (spark.createDataFrame(places, "_length int, _from long, _to long, _each int, _sequence long, _at int")
                 .groupBy("_length").agg(F.sort_array(F.collect_list(
                     F.struct("_from", "_to", "_each", "_sequence", "_at"))).alias("_places")))
    numbered = (rows.where("_length > 0")
                .join(starts, ["_length", "_task"])
                .withColumn("_rank", F.col("_earlier") + F.col("_before"))
                .join(F.broadcast(plan), "_length")
                .withColumn("_place", F.expr("filter(_places, p -> _rank >= p._from and _rank < p._to)[0]"))
                .withColumn("_nth", F.expr("_rank - _place._from")))
    own = {"sequence_id": F.expr("_place._sequence + _nth div _place._each"),
           "offset": F.expr("cast(_place._at + (_nth % _place._each) * _length as long)")}
    none = {"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")}
    return unframed(numbered, pieces.columns, **own).unionByName(
        unframed(rows.where("_length <= 0"), pieces.columns, **none))


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, checksums: bool = False) -> DataFrame:
    """Each document's token ids and a closing id 0, in pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``.
    Only documents that are too long are cut, and only their first piece can be
    shorter than a sequence. A null text is an empty one. With ``checksums``, the
    ids stay in their task and ``ids_crc32`` takes their place: the CRC-32 of
    them as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one file of fixed size
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32" if checksums else "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary.value)
        for part in (part for batch in batches for part in parts_of(batch, pc.binary_length(batch["text"]), PART_BYTES)):
            found = encoder.encode(part["text"])
            ids = np.insert(found.values.to_numpy(), found.offsets.to_numpy()[1:], END_OF_TEXT)
            sizes = np.diff(found.offsets.to_numpy()).astype(np.int64) + 1
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = ((sizes - 1) % capacity + 1)[row]
            length = np.where(piece > 0, capacity, first)
            ends = np.concatenate([[0], np.cumsum(length)])
            if checksums:
                last = pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            else:
                last = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), last], names)

    return texts.mapInArrow(cut, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
                                 + ("ids_crc32 long" if checksums else "ids array<int>"))


def run_packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, tokenizer or tokenizer_file(), checksums=True))
