"""Quality rules for texts, applied as a short-circuit cascade.

Rules run from the one that rejects most per second to the one that rejects
least, as measured on a sample; a text that one rule rejects is not measured
by those after it. The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.frames import SPACE_CLASS, single_spaced, stored
from salesframe.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SAMPLE_DOCUMENTS = 1000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_places(marked: Column) -> Column:
    """The places of hashes that occur twice or more, from sorted pairs (hash, place)."""
    def repeated(pair: Column, i: Column) -> Column:
        before = (i > 0) & (marked[F.greatest(i - 1, F.lit(0))]["g"] == pair["g"])
        return before | (F.get(marked, i + 1)["g"] == pair["g"])
    return F.sort_array(F.transform(F.filter(marked, repeated), lambda pair: pair["i"]))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows found twice or more in ``words``, the first copy included.

    The windows' hashes are sorted with their places, which brings copies together.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    covered = lambda places: F.aggregate(
        places, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda so_far, i: F.struct(i.alias("last"), (so_far["n"] + F.least(F.lit(3), i - so_far["last"])).alias("n")),
        lambda so_far: so_far["n"])
    pairs = lambda hashes: F.sort_array(F.transform(hashes, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    return _bind(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _bind(pairs(hashes), lambda marked: covered(_repeated_places(marked)))))


def text_measures(text: Column) -> dict[str, Column]:
    """What the rules look at, each as an expression of the whole text.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = F.btrim(single_spaced(text))
    words = F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(spaced) - F.greatest(F.size(words) - 1, F.lit(0))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _bind(words, lambda w: F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(_repeat_words(w))),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """A text fails when ``fails`` holds for its measures."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 2 * m["n_words"]),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("capitals", lambda m: 10 * m["n_capital_runs"] > 4 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)


def order_rules(docs: DataFrame, measures: Mapping[str, Column], rules=RULES,
                sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules`` by their share of rejected texts per second, on the first ``sample`` rows."""
    rows = stored(docs.limit(sample), "rule-sample")

    def tried(rule: Rule) -> tuple[int, float]:
        rejected = rows.agg(F.count_if(F.coalesce(rule.fails(measures), F.lit(False))))
        rejected.first()  # compiles the expression
        start = time.perf_counter()
        return rejected.first()[0], time.perf_counter() - start

    worth = {rule.name: (lambda n, seconds: n / seconds)(*tried(rule)) for rule in rules}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_failed(measures: Mapping[str, Column], rules) -> Column:
    """The name of the first of ``rules`` that a text fails, or null. Rules after it are not evaluated."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.fails(measures), F.lit(rule.name))
    return cascade.otherwise(F.lit(None).cast("string"))


def drop_low_quality(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """``docs`` without the texts that fail a rule. Null and empty texts are too
    short; repeated rows share their fate; an empty table stays empty."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    measures = text_measures(F.col("text"))
    ordered = order_rules(whole.select("text"), measures, rules)
    return whole.where(first_failed(measures, ordered).isNull()).select("row.*")


def run_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = text_measures(F.col("text"))
    ordered = order_rules(docs.select("text"), measured)
    known = {name: F.col(name) for name in measured}
    base = [r for r in ordered if r in BASE_RULES]
    return (docs.select("doc_id", *[c.alias(name) for name, c in measured.items()])
                .withColumn("base_failed", first_failed(known, base).isNotNull())
                .withColumn("failed_rule", first_failed(known, ordered))
                .withColumn("kept", F.col("failed_rule").isNull()))
