"""Reviews of all sites in one schema, each once, linked to their catalog titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.numbers import guarded_double
from tankobon.functions.text import not_blank
from tankobon.functions.times import iso_utc
from tankobon.operators.ordering import last_by
from tankobon.operators.titles import linked_sites

CRAWLED_REVIEW = "mal_id string, score string, review string, user struct<username: string>"


def _review(review_id: Column, author: Column, text: Column, score: Column) -> Column:
    number = guarded_double(score)
    return F.struct(*[F.when(not_blank(c), c).alias(name) for c, name in
                      ((review_id, "review_id"), (author, "author"), (text, "text"))],
                    F.when(F.abs(number) < float("inf"), number).alias("score"))


def unified_site_reviews(envelopes: DataFrame, crawled: DataFrame, manga: DataFrame) -> DataFrame:
    """One row per review of any site, in its latest fetched version.

    ``envelopes`` hold reviews as structs; ``crawled`` documents hold those of
    one site as JSON texts, of which only objects are read.  A review without
    an id is told from others by its author and text; one without text is left
    out.  ``manga_id`` is the smallest title that links to the reviewed page,
    NULL if none does.
    """
    r = F.col("r")
    from_envelopes = (envelopes.select("source", "source_id", "fetched_at", F.explode("reviews").alias("r"))
                      .select("source", "source_id", "fetched_at",
                              _review(r["reviewId"], r["author"], r["text"], r["score"]).alias("review")))
    from_crawls = (crawled.select(F.lit("mal").alias("source"), F.col("manga_id").cast("string").alias("source_id"),
                                  "fetched_at", F.explode("reviews").alias("json"))
                   .filter(F.json_object_keys("json").isNotNull())
                   .withColumn("r", F.from_json("json", CRAWLED_REVIEW))
                   .select("source", "source_id", "fetched_at",
                           _review(r["mal_id"], r["user"]["username"], r["review"], r["score"]).alias("review")))
    found = (from_envelopes.unionByName(from_crawls).filter("review.text is not null")
             .select("source", "source_id", "review.*", iso_utc("fetched_at").alias("at")))
    unnamed = F.when(F.col("review_id").isNull(), F.struct("author", "text"))
    latest = last_by(found.withColumn("unnamed", unnamed), ["source", "source_id", "review_id", "unnamed"],
                     [F.col(c) for c in ("at", "text", "author", "score")])
    titles = linked_sites(manga).groupBy("source", "source_id").agg(F.min("manga_id").alias("manga_id"))
    return (latest.join(titles, ["source", "source_id"], "left")
            .select("source", "source_id", "review_id", "author", "score", "text", "manga_id"))
