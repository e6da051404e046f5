"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates the large-star and small-star steps: each node's neighbours are hung on the
    smallest of them until only stars are left, after about log(n) rounds.  Minima are taken
    by partial aggregation, so a node with very many neighbours is no hot spot, and every
    round is checkpointed to shared storage.  Links with a null end are ignored.
    """
    u, v, low = F.col("u"), F.col("v"), F.col("low")
    pairs = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and u > v").distinct().checkpoint())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64(u, v).cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return pairs.select(u.alias("node"), v.alias("component")).union(
                pairs.select(v, v).distinct())
        seen = state
        both = pairs.union(pairs.select(v, u))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.join(lowest, "u").where(v > u)
                 .select(v.alias("u"), F.least(u, low).alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        pairs = (large.join(lowest, "u")
                 .select(F.when(v == low, u).otherwise(v).alias("u"), low.alias("v"))
                 .distinct().checkpoint())
