"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node of each node's component: ``node``, ``component``, for every node of an edge.

    ``edges`` has ``src`` and ``dst``.  Every round lets each node link its
    larger neighbours to its smallest one, then its smaller neighbours
    likewise, until all links point at the components' smallest nodes; that
    takes about as many rounds as the logarithm of the longest chain.  A node
    with very many links is summed up before the shuffle and its join can be
    split, so no task gets all of them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u"))
    links = links.distinct().checkpoint()
    for _ in range(max_rounds):
        both = links.select(F.col("v").alias("a"), F.col("u").alias("b")).union(links.select("u", "v"))
        # Done when every node is either a root or has one link, to a root.
        ends = both.groupBy("a").agg(F.count_if(F.col("b") < F.col("a")).alias("down"), F.max("b").alias("top"))
        if ends.where("down > 1 or (down = 1 and top > a)").isEmpty():
            break
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("v"), F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        links = small.union(lowest.select("v", "m")).distinct().checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select("u").distinct()
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        roots.select("u", F.col("u").alias("component"))
    )
