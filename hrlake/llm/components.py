"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours
    of every node under the smallest of them, first the larger ones, then the
    smaller; the number of links never grows, and long chains halve. A node
    with many links is a minimum taken in every task and then a join, which
    adaptive execution splits. Links with a null end, and of a node to itself,
    count for nothing.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = (
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        large = large.where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (
            small.select(b.alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .where(a != b)
            .distinct()
            .checkpoint()
        )
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(a.alias("node"), b.alias("component"))
        state = now
