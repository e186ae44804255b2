"""Helpers shared by the text operators: carried rows, stored tables, normal text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.session import scratch_path

# The ASCII white space that separates words: space, and tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"

# Paths of the tables stored since the innermost call of ``settled`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def framed(docs: DataFrame, carry: Sequence[str] | None = None, **inputs: str) -> DataFrame:
    """The carried columns packed as ``_row``, beside the columns an operator reads.

    An operator then works on names of its own, whatever the table's columns
    are called. ``inputs`` maps such a name to a column of ``docs``.
    """
    names = docs.columns if carry is None else list(carry)
    packed = [F.col(quoted(c)).alias(c) for c in names]
    row = F.struct(*packed) if packed else F.struct(F.lit(None).cast("int").alias("_none"))
    return docs.select(row.alias("_row"), *[F.col(quoted(c)).alias(n) for n, c in inputs.items()])


def unframed(rows: DataFrame, carried: Sequence[str], **outputs: Column) -> DataFrame:
    """The carried columns, then an operator's results. A result takes the
    place of a carried column of its name."""
    taken = {n.lower() for n in outputs}
    kept = [F.col("_row").getField(c).alias(c) for c in carried if c.lower() not in taken]
    return rows.select(*kept, *[c.alias(n) for n, c in outputs.items()])


def row_key(id_col: str) -> Column:
    """A key that each row has alone, in the order of ids with null ids last,
    for tables whose ids may be null or shared. It must be stored to last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither
    repeat its work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if _passing.get() is not None:
        _passing.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored result of ``make``. Tables that were stored to make it are
    deleted, so ``make`` must not hand any of them on by another way."""
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        made = make()
    finally:
        _passing.reset(outer)
    kept = stored(made, name)
    session = kept.sparkSession
    for path in passing:
        folder = session.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return kept


def membership(values: DataFrame, slots: int) -> Callable[[Column], Column] | None:
    """A test that holds for every value in the one column of ``values`` and for
    few others, from a bit set of fixed size; None when there are no values."""
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(slots))
    found = (values.select(slot(F.col(values.columns[0])).alias("slot")).groupBy(F.expr("slot div 64").alias("place"))
                   .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).collect())
    if not found:
        return None
    bits = ["0"] * (slots // 64)
    for row in found:
        bits[row["place"]] = str(row["bits"])
    table = F.split(F.lit(",".join(bits)), ",").cast("array<bigint>")
    return lambda value: F.getbit(F.get(table, F.floor(slot(value) / 64).cast("int")), (slot(value) % 64).cast("int")) == 1


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty.

    Most texts hold single spaces and line ends only, which a plain
    replacement settles; the much slower pattern runs on the others.
    """
    text = F.coalesce(text, F.lit(""))
    irregular = F.lit(False)
    for found in ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\x0b", "\x0c"):
        irregular = irregular | text.contains(found)
    return (F.when(irregular, F.regexp_replace(text, f"[{SPACE_CLASS}]+", " "))
             .otherwise(F.replace(text, F.lit("\n"), F.lit(" "))))
