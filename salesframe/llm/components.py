"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Each ``node`` of ``links`` (a, b) that a link joins to another, with its
    ``root``: the smallest node that it is connected with.

    In each round every node goes to its smallest neighbour, and on to where that
    one goes until nothing moves; only links between the nodes reached are left
    for the next round. A chain thus halves its way at each step.
    """
    ends = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    edges = stored(ends.select("e.*").distinct(), "component-links")
    roots = None
    while not edges.isEmpty():
        moves = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "component-moves")
        while True:
            further = moves.select(F.col("a").alias("to"), F.col("to").alias("next"))
            ahead = stored(moves.join(further, "to").select("a", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved")), "component-moves")
            moves = ahead.select("a", "to")
            if ahead.where("moved").isEmpty():
                break
        to = moves.toDF("root", "next")
        roots = (moves.toDF("node", "root") if roots is None else
                 stored(roots.join(to, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "component-roots"))
        edges = stored(edges.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct(), "component-links")
    return edges.toDF("node", "root") if roots is None else roots
