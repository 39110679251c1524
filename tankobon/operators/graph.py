"""Connected components of an edge table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.session import land


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest of them.  The number of steps grows with the logarithm of the
    longest path, and both steps aggregate per node before they join, so a
    node with very many neighbours stays cheap.  Edges with a null end are
    ignored; a node linked only with itself is its own component.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    loops = ends.where("a = b").select("a")
    links = land(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            break
        before = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = land(smaller.union(lowest).distinct(), "links")
    roots = links.select(F.col("b").alias("a")).union(loops).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.join(links, "a", "left_anti").select("a", "a")))
