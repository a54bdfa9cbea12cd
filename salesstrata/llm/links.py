"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: root is the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``.  Each round ties every node's larger
    neighbours, then its smaller ones, to its smallest neighbour, until each
    component is a star.  Rounds work on links only, pre-aggregated by node,
    and end in a table in the shared folder.
    """
    downward = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    downward = stored(downward, "links")
    before = None
    while True:
        state = downward.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return downward.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = downward.union(downward.select("b", "a"))
        wide = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = stored(wide.distinct(), "links")
        narrow = wide.join(_smallest_neighbour(wide), "a")
        downward = stored(
            narrow.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(narrow.select("a", F.col("low").alias("b")))
            .distinct(),
            "links",
        )
