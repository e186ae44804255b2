"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by pattern. Information theory
finds the rest: where a word, seen alone, leaves almost no doubt which
protected value stands near it, the word discloses the value, and is
generalised wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesframe.llm.frames import membership, stored
from salesframe.sources.tables import read_table

# Patterns by kind. They never give characters back (++), and start only where a
# run of their characters starts or the last match ended (\G), so that the time
# on long runs stays in proportion to their length.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
WORD = r"\p{L}{3,}"
REACH_CHARS = 60
MARGIN_CHARS = 200  # beyond the reach, for the words around those within it
AROUND_WORDS = 5  # on each side of a word, they tell its passage
COPIED_WORDS = 5  # fewer equal words are no copy
MIN_WORDINGS = 3
MAX_DOUBT_BITS = 1.0
FILTER_SLOTS = 1 << 18

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighted(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weighted(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.lpad(part(p), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """All valid matches of a kind, with their places counted in characters."""
    pattern = KINDS[kind]
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def step(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNotNull() & _valid(kind, pair["value"]), F.concat(
            found["spans"], F.array(one))).otherwise(found["spans"]).alias("spans"))

    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda found: found["spans"])
    return F.when(text.rlike(pattern), located).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) by kind, then place; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(text, kind) for kind in KINDS])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _passage(words: Column, i: Column) -> Column:
    """A hash of the i-th word with those around it; null where they are so few that they may recur without being copied."""
    first = F.greatest(i - AROUND_WORDS, F.lit(0))
    around = F.slice(words, first + 1, i - first + AROUND_WORDS + 1)
    return F.when(F.size(around) >= COPIED_WORDS, F.xxhash64(i - first, around))


def disclosing_terms(docs: DataFrame, min_wordings: int = MIN_WORDINGS, max_doubt: float = MAX_DOUBT_BITS,
                     reach: int = REACH_CHARS, slots: int = FILTER_SLOTS) -> DataFrame:
    """Words that disclose a protected value, as column ``word``.

    ``docs`` has ``_text`` and ``_spans``. For a word t and a value e, the doubt
    that t leaves is the information of e less what t and e share,
    IC(e) - PMI(t; e) = -log2 P(e | t), taken over all passages of the corpus
    that hold t. It must be at most ``max_doubt`` bits, on evidence of at least
    ``min_wordings`` different passages. Copies of a passage count once, beside
    the value and elsewhere; only short phrases elsewhere count each time.
    """
    wide = reach + MARGIN_CHARS
    close = lambda side, cut: F.size(_words(F.when(F.length(side) < reach, side).otherwise(F.regexp_replace(side, cut, ""))))
    near = (docs.where(F.size("_spans") > 0).select("_text", F.explode("_spans").alias("s"))
            .select(F.lower("s.value").alias("value"),
                    F.expr(f"substring(_text, greatest(s.start - {wide}, 0) + 1, least(s.start, {wide}))").alias("before"),
                    F.expr(f"substring(_text, s.end + 1, {wide})").alias("after"))
            # Words that the reach may have cut are left out.
            .select("value", F.concat(_words(F.col("before")), _words(F.col("value")), _words(F.col("after"))).alias("words"),
                    F.size(_words(F.col("before"))).alias("start"), F.size(_words(F.col("value"))).alias("inside"),
                    close(F.right("before", F.lit(reach)), r"^\p{L}++").alias("n_before"),
                    close(F.left("after", F.lit(reach)), r"\p{L}++$").alias("n_after"))
            .select("*", F.posexplode("words").alias("i", "word"))
            .where("i between start - n_before and start - 1 or i between start + inside and start + inside + n_after - 1")
            .select("value", "word", _passage(F.col("words"), F.col("i")).alias("passage"), F.xxhash64("words", "i").alias("wording")))
    counted = F.sum(F.when(F.col("passage").isNull(), F.col("n")).otherwise(1))
    near = stored(near.groupBy("value", "word", "passage", F.when(F.col("passage").isNull(), F.col("wording")).alias("wording"))
                      .agg(F.count(F.lit(1)).alias("n")), "words-near-values")
    # A word with too many passages beside other values needs no search of the corpus.
    least = near.groupBy("word").agg(F.count_distinct("passage").alias("least"))
    pairs = stored(near.groupBy("value", "word").agg(F.count(F.lit(1)).alias("together"), counted.alias("beside"))
                       .where(F.col("together") >= min_wordings).join(least, "word")
                       .where(F.col("least") <= F.col("together") * 2.0 ** max_doubt), "disclosing-pairs")
    asked = membership(pairs.select("word"), slots)
    if asked is None:
        return pairs.select("word")
    held = F.transform(F.array(_words(F.col("_text"))), lambda words: F.filter(F.transform(words, lambda word, i: F.when(
        asked(word), F.struct(word.alias("word"), _passage(words, i).alias("passage")))), lambda found: found.isNotNull()))[0]
    anywhere = (docs.select(F.explode(held).alias("o")).groupBy("o.word", "o.passage").agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("word").agg(counted.alias("anywhere")))
    doubt = F.log2(F.col("together") + F.greatest(F.col("anywhere") - F.col("beside"), F.lit(0))) - F.log2("together")
    return stored(pairs.join(anywhere, "word").where(doubt <= max_doubt).select("word").distinct(), "disclosing-terms")


def find_personal_data(docs: DataFrame, text_col: str = "text", **thresholds) -> DataFrame:
    """``docs`` as column ``row``, with ``text`` and all ``spans`` (kind, start, end).

    Spans count characters from 0, the end is exclusive, and they are in the
    order of kinds, then places; disclosing words are of the kind ``term``. A null
    text has no spans and stays null. Repeated rows are treated alike.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"),
                        base_spans(F.col(text_col)).alias("_spans"))
    terms = disclosing_terms(whole.select("_text", "_spans"), **thresholds)
    listed = membership(terms, FILTER_SLOTS)
    base = F.col("_spans").cast("array<struct<kind:string,start:int,end:int,value:string>>")
    plain = F.transform(base, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    whole = whole.select("row", F.col("_text").alias("text"), plain.alias("spans"))
    if listed is None:
        return whole
    flag = F.coalesce(F.exists(_words(F.col("text")), listed), F.lit(False))
    holding = stored(whole.where(flag).withColumn("number", F.monotonically_increasing_id()), "texts-with-terms")
    # Cut where letters begin and end, the pieces of a text add up to it.
    pieces = (holding.select("number", F.posexplode(F.split("text", r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")).alias("i", "piece"))
              .withColumn("end", F.sum(F.length("piece")).over(Window.partitionBy("number").orderBy("i")).cast("int"))
              .withColumn("word", F.lower("piece")))
    found = (pieces.where(listed(F.col("word"))).join(terms, "word")
             .select("number", F.struct(F.lit(TERM).alias("kind"), (F.col("end") - F.length("piece")).alias("start"), "end").alias("s"))
             .groupBy("number").agg(F.sort_array(F.collect_list("s")).alias("terms")))
    more = (holding.join(found, "number", "left")
                   .select("row", "text", F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))).alias("spans")))
    return whole.where(~flag).unionByName(more)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with a label such as ``[EMAIL]`` for each span; of overlapping ones the first."""
    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.concat(done["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], out).otherwise(done["out"]).alias("out"))
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(*[s[f].alias(f) for f in ("start", "end", "kind")])))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by labels; other columns unchanged."""
    found = find_personal_data(docs, text_col)
    return found.select(*[masked(F.col("text"), F.col("spans")).alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                          for c in docs.columns])


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("row.doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
