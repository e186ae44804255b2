"""Collocations: phrases whose words stand together more often than by chance.

Most different phrases are rare, so the texts are read twice. First every occurrence
of a phrase is counted in a slot of a large table, chosen by the phrase's hash. The
table is dealt over many tasks, and an occurrence takes two to four bytes on its way there.
A phrase in a slot that stays below the support is rare. The others are then spelled and counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.frames import framed, stored
from salesframe.llm.words import in_parts, words_of
from salesframe.sources.tables import read_table

LONGEST = 5
SUPPORT = 100
LISTED = 2000
CUTS = b".,;:!?\n\x0b\x0c\r"
SHARD_BYTES = 32 << 20
# Bytes of text for each slot of the table, its least and largest size, and its parts.
# A fuller table lets more phrases be spelled than needed.
SLOT_BYTES, LEAST_SLOTS, MOST_SLOTS, PARTS = 16, 1 << 16, 1 << 30, 1 << 10
SENT_ROWS = 1 << 14  # phrases handed over at a time


def _mixed(x: np.ndarray) -> np.ndarray:
    """Pseudo-random 64-bit numbers, the same for the same input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(strings: pa.Array) -> np.ndarray:
    parts = (strings[i:i + SENT_ROWS].cast(pa.large_binary()).to_pylist() for i in range(0, len(strings), SENT_ROWS))
    return np.fromiter((xxhash.xxh64_intdigest(s) for part in parts for s in part), np.uint64, len(strings))


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, pa.Array]]:
    """Each language's texts, of as many batches at a time as hold ``size`` bytes."""
    held, length = [], 0

    def shard() -> Iterator[tuple[str, pa.Array]]:
        langs, texts = (pa.chunked_array(x) for x in zip(*[b.columns for b in held]))
        for lang in langs.unique():
            yield lang.as_py(), pa.concat_arrays(texts.filter(pc.equal(langs, lang)).chunks)

    for batch in batches:
        held.append(batch)
        length += pc.sum(pc.binary_length(batch.column(1))).as_py() or 0
        if length >= size:
            yield from shard()
            held, length = [], 0
    if held:
        yield from shard()


def _spelled(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``texts``, and a number that words of one piece share."""
    spelled, piece, pieces = [], [], 0
    for part in in_parts(texts):
        words = words_of(part, b" \t", CUTS)
        spelled.append(words.strings().dictionary_encode())
        piece.append((words.piece + pieces).astype(np.int32))
        pieces += int(words.piece[-1]) + 1 if len(words.piece) else 0
    return pa.chunked_array(spelled).unify_dictionaries().combine_chunks(), np.concatenate(piece)


def shard_phrases(lang: str, texts: pa.Array, chosen: Callable, longest: int = LONGEST) -> Iterator[tuple[Callable, np.ndarray, np.ndarray]]:
    """The chosen phrases of each length: a function that spells them, counts, hashes.

    ``chosen(length, counts, hashes)`` says which of some different phrases to keep.
    Longer phrases are looked for only where both parts that are one word
    shorter were kept. First of all comes the empty phrase, which counts every word.
    """
    spelled, piece = _spelled(texts)
    vocabulary = pc.utf8_rtrim(spelled.dictionary, " ")
    start, word_hash = _mixed(_hashes(pa.array([lang]))), _hashes(vocabulary)
    yield lambda: pa.array([""], vocabulary.type), np.array([len(piece)]), start
    at, ends, hashes = spelled.indices.to_numpy(), np.arange(len(vocabulary), dtype=np.int32)[:, None], _mixed(start + word_hash)
    places = np.arange(len(piece), dtype=np.int32)
    for length in range(1, longest + 1):
        counts = np.bincount(at, minlength=len(ends))
        kept = np.flatnonzero(chosen(length, counts, hashes))
        ends, hashes = ends[kept], hashes[kept]

        def spell(ends: np.ndarray = ends) -> pa.Array:
            return pc.binary_join_element_wise(*[vocabulary.take(pa.array(column)) for column in ends.T], pa.scalar(" ", vocabulary.type))

        yield spell, counts[kept], hashes
        number = np.full(len(counts), -1, np.int32)
        number[kept] = np.arange(len(kept))
        phrase = np.full(len(piece) + 1, -1, np.int32)  # the phrase that begins at each word
        phrase[places] = number[at]
        places = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0)).astype(np.int32)
        places = places[places + length < len(piece)]
        places = places[piece[places] == piece[places + length]]
        at, keys = pd.factorize(phrase[places] * np.int64(max(len(kept), 1)) + phrase[places + 1])
        left, right = keys // max(len(kept), 1), keys % max(len(kept), 1)
        ends = np.column_stack([ends[left], ends[right, -1]])
        hashes = _mixed(hashes[left] + word_hash[ends[:, -1]])


def _listed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(8 * len(bits) - 1)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0


def occurrence_hashes(lang: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """For each length, the hashes of all phrases as often as they occur."""
    spelled, piece = _spelled(texts)
    words = _hashes(pc.utf8_rtrim(spelled.dictionary, " "))[spelled.indices.to_numpy()]
    places, hashes = np.arange(len(piece)), _mixed(_mixed(_hashes(pa.array([lang]))) + words)
    yield hashes
    for length in range(1, LONGEST):
        longer = places[:np.searchsorted(places, len(piece) - length)]
        inside = piece[longer] == piece[longer + length]
        places, hashes = longer[inside], hashes[:len(longer)][inside]
        hashes = _mixed(hashes + words[places + length])
        yield hashes


def _slots_hit(slots: int, support: int, shard_bytes: int):
    """The slots of all occurrences, by part of the table. More than ``support`` of
    one shard in one slot tell nothing more."""
    size = slots // PARTS

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches, shard_bytes):
            found = np.concatenate([(h & np.uint64(slots - 1)).astype(np.uint32) for h in occurrence_hashes(lang, texts)])
            found.sort()
            needed = np.ones(len(found), bool)
            needed[support:] = found[support:] != found[:-support]
            found = found[needed]
            ends = np.searchsorted(found, np.arange(PARTS + 1, dtype=np.int64) * size)
            inside = (found & np.uint32(size - 1)).astype(_slot_type(size))
            parts = np.flatnonzero(np.diff(ends))
            for some in np.array_split(parts, 8):
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([inside[ends[i]:ends[i + 1]].tobytes() for i in some], pa.binary())], ["part", "hits"])
    return hit


def _slot_type(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32


def _full_slots(texts: DataFrame, support: int, shard_bytes: int) -> np.ndarray:
    """A bit for each slot, set if phrases occur in it ``support`` times or more."""
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (length // SLOT_BYTES).bit_length()))
    size = slots // PARTS

    def full(part: pa.Table) -> pa.Table:
        counts = np.zeros(size, np.int64)
        for hits in part["hits"]:
            counts += np.bincount(np.frombuffer(hits.as_buffer(), _slot_type(size)), minlength=size)
        return pa.table([part["part"][:1], pa.array([np.packbits(counts >= support, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])

    hits = texts.mapInArrow(_slots_hit(slots, support, shard_bytes), "part int, hits binary")
    bits = np.zeros((PARTS, size // 8), np.uint8)
    for row in hits.groupBy("part").applyInArrow(full, "part int, bits binary").collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _counted(bits: np.ndarray, shard_bytes: int):
    """Counts of the phrases in the bit table, and of all words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches, shard_bytes):
            for spell, counts, _ in shard_phrases(lang, texts, lambda length, counts, hashes: _listed(bits, hashes)):
                found = pa.table([pa.repeat(pa.scalar(lang), len(counts)), spell().cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])
                yield from found.to_batches(max_chunksize=SENT_ROWS)
    return counted


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = SUPPORT, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each language's phrases of one to five words with ``support`` or more
    occurrences: ``lang``, ``phrase``, ``a``; and an empty phrase with the number of all words."""
    texts = framed(docs, [], lang=lang_col, text=text_col).select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_counted(_full_slots(texts, support, shard_bytes), shard_bytes), "lang string, phrase string, a long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= support) | (F.col("phrase") == "")), "frequent-phrases")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = SUPPORT, listed: int = LISTED,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each language's best phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are separated by spaces and tabs, with A to Z in lower case; phrases
    of two to five words don't reach over line ends or the signs ``.,;:!?``. A
    phrase scores 1000 a n / (l r), rounded down, for its occurrences ``a``, those of
    its parts ``l`` and ``r``, and all words ``n``, where it is cut so that this is lowest.
    Phrases that only occur inside one longer frequent phrase are left out.
    Equal scores are ranked by ``a``, then by spelling. A null language is
    ``und`` and a null text is empty; repeated rows count each time. An empty table gives no rows.
    """
    frequent = frequent_phrases(docs, text_col, lang_col, support, shard_bytes)
    counts, words = frequent.where("phrase <> ''"), F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumn("words", words)
    shorter = F.size("words") - 1
    inside = (phrases.where(shorter > 1)
                     .select("lang", "a", F.explode(F.array(F.slice("words", 1, shorter), F.slice("words", 2, shorter))).alias("part"))
                     .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer")))
    own = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cut = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), shorter)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    total = frequent.where("phrase = ''").select("lang", F.col("a").alias("n"))
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    scored = (cut.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
                 .join(total, "lang").withColumn("score", score)
                 .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= listed)
                  .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language of the documents table."""
    return collocations(read_table(spark, folder, "documents"))
