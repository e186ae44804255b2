"""Exact duplicates by progressive refinement.

Documents are grouped by length, then by a hash of their first characters,
then by a hash of the whole text; each step looks only at documents that the
step before could not tell apart from some other document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.frames import framed, row_key, single_spaced, stored, unframed
from salesframe.sources.tables import read_table

PREFIX_CHARS = 256
FILTER_SLOTS = 1 << 22


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots))


def _repeated(rows: DataFrame, key: Column, slots: int) -> DataFrame:
    """The hash slots that more than one row's ``key`` takes, as a bit set of
    ``slots`` bits: what is broadcast has a fixed size, however many keys
    there are. Keys that share a slot by chance only reach the next step."""
    return (rows.groupBy(_slot(key, slots).alias("_slot")).count().where("count > 1")
                .groupBy(F.expr("_slot div 64").alias("_word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")))


def _flag_repeated(rows: DataFrame, key: Column, repeated: DataFrame, slots: int) -> DataFrame:
    """``rows`` with ``_open``: whether another row may have the same ``key``."""
    return (rows.withColumn("_slot", _slot(key, slots)).withColumn("_word", F.expr("_slot div 64"))
                .join(F.broadcast(repeated), "_word", "left")
                .withColumn("_open", F.expr("coalesce(getbit(_bits, cast(_slot % 64 as int)) = 1, false)"))
                .drop("_slot", "_word", "_bits"))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      carry: Sequence[str] | None = None, prefix_chars: int = PREFIX_CHARS,
                      filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; a null text equals an empty one. Of equal texts
    the smallest id stays. Rows that repeat that id with that text are all
    marked as kept (:func:`drop_exact_copies` leaves one). A null id never
    stays where the group has another. An empty table gives an empty result.
    ``carry`` names the columns to return (default: all); a carried column
    named like a result gives way to it.
    """
    carried = docs.columns if carry is None else list(carry)
    rows = framed(docs, carried, _id=id_col, _text=text_col).withColumn("_text", single_spaced(F.col("_text")))
    length, prefix = F.length("_text"), F.xxhash64(F.length("_text"), F.substring("_text", 1, prefix_chars))
    keys = stored(rows.select(length.alias("_length"), prefix.alias("_prefix")), "copy-keys")
    same_length = _flag_repeated(keys, F.col("_length"), _repeated(keys, F.col("_length"), filter_slots),
                                 filter_slots).where("_open")
    flagged = _flag_repeated(rows, prefix, _repeated(same_length, F.col("_prefix"), filter_slots), filter_slots)
    hashed = stored(flagged.select("_row", "_id", F.when(F.col("_open"), F.sha2("_text", 256)).alias("_hash")),
                    "copy-hashes")
    alone, alike = hashed.where("_hash is null"), hashed.where("_hash is not null")
    # Written first, so that both sides of the join are shuffled and a group
    # with very many copies can be split between tasks.
    groups = stored(alike.groupBy("_hash").agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
                         .where("_size > 1"), "copy-groups")
    joined = alike.join(groups, "_hash", "left")
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return unframed(alone, carried, keep_id=F.col("_id"), group_size=F.lit(1).cast("long"),
                    kept=F.lit(True)).unionByName(
        unframed(joined, carried, keep_id=keep, group_size=F.coalesce("_size", F.lit(1)).cast("long"),
                 kept=F.col("_id").eqNullSafe(keep)))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, columns unchanged."""
    whole = docs.select(F.struct("*").alias("row"), row_key(id_col).alias("id"), F.col(text_col).alias("text"))
    return mark_exact_copies(whole, "id", "text", carry=["row"]).where("kept").select("row.*")


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the documents table, with the hash of each normalised text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256"))
    return mark_exact_copies(docs, carry=["doc_id", "text_sha256"])
