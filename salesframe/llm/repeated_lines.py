"""Removal of passages that repeat across documents, line by line.

The documents' lines form sequences of line numbers. Distributed prefix
doubling ranks the suffixes of these sequences, as in a suffix array: from the
ranks by the first k lines follow those by the first 2k. Suffixes of equal
rank share a run of lines; its first copy stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesframe.llm.frames import SPACE_CLASS, framed, membership, settled, stored, unframed
from salesframe.operators.ranking import global_row_number
from salesframe.sources.tables import read_table

MIN_WORDS = 50
FILTER_SLOTS = 1 << 20


def _ranked(suffixes: DataFrame, keys: list[str], *carried: str) -> DataFrame:
    """``suffixes`` whose ``keys`` occur more than once, with the keys' place in sorted order as ``rank``."""
    repeated = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    order = stored(global_row_number(repeated, keys, "new_rank"), "run-order")
    return stored(suffixes.join(order, keys).select("doc", "line", F.col("new_rank").alias("rank"), *carried), "run-ranks")


def _later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines (doc, place) in later copies of repeated runs of at least ``min_words`` words.

    A line that occurs once is in no such run, so it only parts the stretches beside it.
    A run is covered by the shortest stretches of enough words that start or end at
    one of its lines, so only those are looked up. A stretch of n lines is known by the
    ranks of its first and last k lines, k being the largest power of two up to n.
    """
    repeated = _ranked(lines, ["hash"], "words", "place")
    part = F.col("line") - F.row_number().over(Window.partitionBy("doc").orderBy("line"))
    together = Window.partitionBy("doc", "part")
    ahead = together.orderBy("before").rangeBetween(0, min_words - 1)
    back = together.orderBy("upto").rangeBetween(1 - min_words, 0)
    sums = repeated.select("doc", "line", "words", part.alias("part")).withColumn("upto", F.sum("words").over(together.orderBy("line")))
    sums = sums.withColumn("before", F.col("upto") - F.col("words"))
    sums = (sums.withColumn("n", F.count(F.lit(1)).over(ahead)).withColumn("enough", F.sum("words").over(ahead) >= min_words)
                .withColumn("n_back", F.count(F.lit(1)).over(back)))
    # Both kinds of stretches leave from the row they start or end at.
    start = F.when(F.col("enough"), F.struct("line", "n"))
    end = F.when(F.col("upto") >= min_words, F.struct((F.col("line") - F.col("n_back") + 1).alias("line"), F.col("n_back").alias("n")))
    stretches = stored(sums.select("doc", F.explode(F.array_compact(F.array(start, end))).alias("s")).select("doc", "s.*").distinct(), "stretches")
    longest = stretches.agg(F.max("n")).first()[0] or 0
    ranks, k, found = repeated.select("doc", "line", "rank"), 1, []
    while k <= longest:
        first = stretches.where((F.col("n") >= k) & (F.col("n") < 2 * k)).join(ranks, ["doc", "line"])
        last = ranks.select("doc", F.col("line").alias("last"), F.col("rank").alias("last_rank"))
        known = stored(first.withColumn("last", F.col("line") + F.col("n") - k).join(last, ["doc", "last"])
                            .select("doc", "line", "n", "rank", "last_rank"), "known-stretches")
        key = ["n", "rank", "last_rank"]
        original = stored(known.groupBy(*key).agg(F.min(F.struct("doc", "line")).alias("original"), F.count(F.lit(1)).alias("copies"))
                               .where("copies > 1").select(*key, "original"), "first-copies")
        found.append(known.join(original, key).where(F.struct("doc", "line") != F.col("original"))
                          .select("doc", F.explode(F.expr("sequence(line, line + n - 1)")).alias("line")))
        k *= 2
        if k <= longest:
            shifted = ranks.select("doc", (F.col("line") - k // 2).alias("line"), F.col("rank").alias("next_rank"))
            ranks = _ranked(ranks.join(shifted, ["doc", "line"]), ["rank", "next_rank"])
    copies = repeated.select("doc", "line").limit(0)
    for more in found:
        copies = copies.unionByName(more)
    return copies.distinct().join(repeated, ["doc", "line"]).select("doc", "place")


def drop_repeated_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``clean_text`` and ``n_removed``: each text without the lines
    that belong to a later copy of a run of at least ``min_words`` words.

    Lines end at ``\\n`` and are compared as they are. Lines without a word
    neither interrupt a run nor are removed. The first copy is the one with the
    smallest id, then in the order of storage, then of lines; repeated rows are
    copies like any other. A null text stays null, an empty table empty. A column of
    ``docs`` named like a result gives way to it.
    """
    rows = stored(framed(docs).withColumn("_number", F.monotonically_increasing_id()), "line-texts")
    rows = rows.select("_row", "_number", F.col("_row").getField(id_col).alias("_id"), F.col("_row").getField(text_col).alias("_text"))
    doc = F.struct(F.col("_id").alias("id"), F.col("_number").alias("number")).alias("doc")
    line = lambda text, i: F.struct(i.alias("place"), F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")).alias("words"), F.xxhash64(text).alias("hash"))
    with_words = F.filter(F.transform(F.split("_text", "\n"), line), lambda found: found["words"] > 0)
    lines = lambda: stored(rows.select(doc, F.posexplode(with_words).alias("line", "l")).select("doc", "line", "l.*"), "lines")
    removed = settled(lambda: _later_copies(lines(), min_words).groupBy(F.col("doc.number").alias("_number"))
                      .agg(F.collect_list("place").alias("_removed")), "removed-lines")
    left = F.transform(F.array(F.split("_text", "\n")), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_removed")), lambda i: F.get(all_lines, i)), "\n"))[0]
    whole = lambda some: unframed(some, docs.columns, clean_text=F.col("_text"), n_removed=F.lit(0).cast("long"))
    loses = membership(removed.select("_number"), FILTER_SLOTS)
    if loses is None:
        return whole(rows)
    # Only texts that lose a line, and few others, are sent to meet their lines' numbers.
    cut = unframed(rows.where(loses(F.col("_number"))).join(removed, "_number", "left"), docs.columns,
                   clean_text=F.when(F.col("_removed").isNull(), F.col("_text")).otherwise(left),
                   n_removed=F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
    return whole(rows.where(~loses(F.col("_number")))).unionByName(cut)


def run_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of shared passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select("doc_id", "clean_text", "n_removed")
