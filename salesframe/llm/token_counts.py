"""Token totals for every context limit from one exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesframe.llm.frames import stored
from salesframe.llm.tokens import token_count, tokenizer_file
from salesframe.sources.tables import read_table

BLOCK = 1024


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Documents by encoded length, with sums over all longer documents.

    One row for each length that occurs: ``n_tokens``, ``n_docs``,
    ``docs_at_least`` and ``tokens_at_least`` (over documents of that length or
    more), ``docs_shorter``, and ``truncated_tokens``, what remains of the whole
    table when each document is cut to ``n_tokens``. A null length counts
    as 0. An empty table gives an empty result.

    The sums run within blocks of neighbouring lengths; the totals of the
    blocks, one row each, carry them on from block to block.
    """
    counts = stored(docs.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
                        .agg(F.count(F.lit(1)).alias("n_docs"))
                        .withColumn("_block", F.expr(f"n_tokens div {BLOCK}")), "length-counts")
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = counts.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    above = blocks.select("_block", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(c + "_above")
                                      for c in ("_docs", "_tokens")],
                          *[F.sum(c).over(everything).alias(c + "_all") for c in ("_docs", "_tokens")])
    within = Window.partitionBy("_block").orderBy(F.desc("n_tokens"))
    return (counts.join(above, "_block")
            .withColumn("docs_at_least", F.sum("n_docs").over(within) + F.col("_docs_above"))
            .withColumn("tokens_at_least", F.sum(tokens).over(within) + F.col("_tokens_above"))
            .select("n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
                    (F.col("_docs_all") - F.col("docs_at_least")).alias("docs_shorter"),
                    (F.col("_tokens_all") - F.col("tokens_at_least")
                     + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens")))


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    reached = F.col("docs_shorter") + F.col("n_docs") >= F.lit(share) * (F.col("docs_shorter") + F.col("docs_at_least"))
    return histogram.where(reached).agg(F.min("n_tokens")).first()[0]


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when each document is cut to ``limit``."""
    n = F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs")
    return histogram.agg(F.sum(n)).first()[0] or 0


def run_token_length_histogram(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Lengths of all documents in tokens, as an exact histogram with suffix sums."""
    docs = read_table(spark, folder, "documents")
    return length_histogram(docs, token_count(spark, F.col("text"), tokenizer or tokenizer_file()))
