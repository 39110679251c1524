"""Link analysis over the network of recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.session import land

#: Steps between two looks at the error; each round of them is stored.
ROUND = 10


def recommendation_links(resolved: DataFrame) -> DataFrame:
    """Distinct links ``source``, ``target`` between different titles, from resolved recommendations."""
    whole = F.when(F.col("rec_manga_id").rlike(r"^\d+$"), F.col("rec_manga_id")).try_cast("long")
    return (resolved.select(F.col("manga_id").cast("long").alias("source"), whole.alias("target"))
            .filter("target is not null and source <> target").distinct())


def influence(titles: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``manga_id``, ``score`` and ``recommended_by``: where an endless reader of recommendations spends the time.

    ``titles`` holds ``manga_id``; both ends of every link are added.  At each
    step the reader follows one of the title's links with probability
    ``follow`` and else turns to any title; without links, always to any title.

    Every title weighs 1 and ``follow`` of the weight of the titles that
    recommend it, shared among all that each recommends.  The weights, divided
    by their sum, are the scores: what leaves at dead ends would be spread
    evenly and changes no proportion, so no step needs a total over all titles.
    It ends when a step adds less than ``tolerance`` to any weight; what later
    steps would add is at most six times that.  Weights are summed per task
    before they are shuffled, so a title that most others recommend is no
    bottleneck.
    """
    degree = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    shares = land(links.join(degree, "source").select("source", "target", (F.lit(follow) / F.col("n")).alias("share")),
                  "shares")
    nodes = land(titles.select(F.col("manga_id").cast("long").alias("manga_id"))
                 .union(links.select("source")).union(links.select("target")).distinct(), "linked-titles")
    own = nodes.select("manga_id", F.lit(1.0).alias("weight"))
    state = own
    while True:
        for _ in range(ROUND):
            before = state
            passed = (before.join(shares, F.col("manga_id") == F.col("source"))
                      .select(F.col("target").alias("manga_id"), (F.col("weight") * F.col("share")).alias("weight")))
            state = passed.union(own).groupBy("manga_id").agg(F.sum("weight").alias("weight"))
        both = (state.withColumn("before", F.lit(0.0)).union(before.select("manga_id", F.lit(0.0), "weight"))
                .groupBy("manga_id").agg(F.sum("weight").alias("weight"), F.sum("before").alias("before")))
        stored = land(both, "influence")
        state = stored.select("manga_id", "weight")
        if stored.filter(F.col("weight") - F.col("before") > tolerance * F.col("weight")).isEmpty():
            break
    total = state.agg(F.sum("weight")).scalar()
    known = links.groupBy(F.col("target").alias("manga_id")).agg(F.count(F.lit(1)).alias("recommended_by"))
    return state.join(known, "manga_id", "left").select(
        "manga_id", (F.col("weight") / total).alias("score"),
        F.coalesce("recommended_by", F.lit(0)).cast("long").alias("recommended_by"))
