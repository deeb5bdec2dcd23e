"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaisense.llm.text import written


def _hook(links: DataFrame) -> DataFrame:
    """Ties every node's neighbours to the smallest id in its neighbourhood.

    ``links`` point from the larger to the smaller id.  The first step looks
    at all neighbours of a node and moves the larger ones, the second at the
    smaller neighbours; both keep components as they are.

    Links compress so well that the size of their files says little about the
    memory they take, hence the merge joins: a broadcast table must fit the driver.
    """
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    large = both.join(least.hint("merge"), "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    roots = least.where("least < high").select("high", F.col("least").alias("low"))
    large = large.union(roots).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least.hint("merge"), "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of pairs of
    longs; a component is named by its smallest node.

    Each round is written and read back, and only a row count and a checksum
    reach the driver.  Rounds grow with the logarithm of the longest chain.
    Links with a null end or to the node itself say nothing and are left out.
    An empty table gives an empty result.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    table = written(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    state = None
    while True:
        seen = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or not seen[0]:
            break
        state, table = seen, written(_hook(table), "links")
    ends = table.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(table.select("low", "low").distinct())
