"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm.storage import stored


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link every ``to`` of a ``node``, and the node itself, to the least of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    return edges.join(least, "node").select("node", "to", F.least("least", "node").alias("least"))


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) from pairs ``a``, ``b``.

    Only nodes other than the least of their component are listed.  Each round
    hangs neighbours on ever smaller nodes until every component is a star
    (Kiveris et al., 2014); the rounds grow with the logarithm of the size.
    Nothing but the number of changed links reaches the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    links = stored(links, "components")
    for _ in range(max_rounds):
        both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _toward_least(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        small = _toward_least(large.distinct())
        joined = (small.select(F.explode(F.array(
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
            F.struct(F.col("node"), F.col("least").alias("to")))).alias("link"))
            .select("link.*").where("node <> to").distinct())
        joined = stored(joined, "components")
        if joined.exceptAll(links).isEmpty() and links.exceptAll(joined).isEmpty():
            return joined.select("node", F.col("to").alias("component"))
        links = joined
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
