"""When titles and scanlation groups released: popularity at the time, overlaps, reach and pauses.

A title or a group can hold a large share of all chapters.  Rows are therefore
reduced to days before anything is ordered per title or group, so what one task
sorts is bounded by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.functions.text import not_blank
from tankobon.functions.times import epoch_seconds, iso_utc, utc_date
from tankobon.operators.marts import latest_by
from tankobon.operators.star import chapter_id_col


# ----------------------------------------------------------------------------- popularity at release

def popularity_at_release(chapters: DataFrame, stats: DataFrame) -> DataFrame:
    """Each published chapter with its title's latest snapshot at or before publication.

    An as-of join without comparing chapters and snapshots in pairs.  Within a
    title's day, chapters and snapshots are put in one order and each chapter
    takes the snapshot before it.  A chapter earlier than all snapshots of its
    day takes the last one of the days before, from a table with one row per
    title and day.
    """
    published = (latest_by(chapters.filter(chapter_id_col().isNotNull() & not_blank("mangaId")).select(
        chapter_id_col().alias("chapter_id"), F.col("mangaId").alias("manga_id"), "_id",
        F.col("attributes.version").alias("version"), iso_utc("attributes.publishAt").alias("at")),
        "chapter_id", ["version", "_id"]).filter("at is not null"))
    taken = F.struct(F.col("taken_at").alias("snapshot_at"), F.col("statistics.follows").alias("follows"),
                     F.col("statistics.rating.average").alias("avg_rating"))
    snapshots = (stats.withColumn("taken_at", epoch_seconds("snapshotTime"))
                 .filter(not_blank("mangaId") & F.col("statistics").isNotNull() & (F.unix_micros("taken_at") != 0))
                 .select(F.col("mangaId").alias("manga_id"), F.col("taken_at").alias("at"), "_id", taken.alias("snapshot")))
    day = utc_date("at").alias("day")
    events = (published.select("manga_id", day, "at", F.lit(1).alias("kind"), F.lit("").alias("_id"), "chapter_id",
                               F.lit(None).cast(snapshots.schema["snapshot"].dataType).alias("snapshot"))
              .unionByName(snapshots.select("manga_id", day, "at", F.lit(0).alias("kind"), "_id",
                                            F.lit(None).cast("string").alias("chapter_id"), "snapshot")))
    so_far = Window.partitionBy("manga_id", "day").orderBy("at", "kind", "_id").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("own", F.last("snapshot", ignorenulls=True).over(so_far)).filter("kind = 1")
    before = Window.partitionBy("manga_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("manga_id", "day")
            .agg(F.max_by("snapshot", F.when(F.col("kind") == 0, F.struct("at", "_id"))).alias("last"))
            .select("manga_id", "day", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    found = within.join(days, ["manga_id", "day"]).withColumn("found", F.coalesce("own", "earlier"))
    return found.select("chapter_id", "manga_id", F.col("at").alias("publish_at"), "found.*")


# ----------------------------------------------------------------------------- groups

def group_release_days(chapters: DataFrame) -> DataFrame:
    """``group_id``, ``manga_id`` and ``day`` of every release; repeated ones are left in."""
    return (chapters.filter(not_blank("mangaId"))
            .select(F.col("mangaId").alias("manga_id"), utc_date(iso_utc("attributes.publishAt")).alias("day"),
                    F.explode("relationships").alias("r"))
            .filter((F.col("r.type") == "scanlation_group") & not_blank("r.id") & F.col("day").isNotNull())
            .select(F.col("r.id").alias("group_id"), "manga_id", "day"))


def overlapping_serialisations(chapters: DataFrame) -> DataFrame:
    """Per group and title, the period of its releases and how many other titles' periods share a day with it.

    Counted without pairs: of a group's periods, those overlap that have begun
    by the last day and have not ended before the first.  Both numbers are
    running sums over the group's days.
    """
    periods = group_release_days(chapters).groupBy("group_id", "manga_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    ends = (periods.select("group_id", F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("began"),
                                                                  F.lit(0).alias("ended")),
                                                         F.struct(F.col("last_day").alias("day"), F.lit(0).alias("began"),
                                                                  F.lit(1).alias("ended")))).alias("e"))
            .groupBy("group_id", "e.day").agg(F.sum("e.began").alias("began"), F.sum("e.ended").alias("ended")))
    upto = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = ends.select("group_id", "day", F.sum("began").over(upto).alias("begun"),
                          (F.sum("ended").over(upto) - F.col("ended")).alias("over"))
    return (periods.join(counted.select("group_id", F.col("day").alias("last_day"), "begun"), ["group_id", "last_day"])
            .join(counted.select("group_id", F.col("day").alias("first_day"), "over"), ["group_id", "first_day"])
            .select("group_id", "manga_id", "first_day", "last_day",
                    (F.col("begun") - F.col("over") - 1).alias("concurrent_titles")))


#: Size of a distinct-count sketch: 2 to this power registers, a standard error of 0.8 percent.
SKETCH_BITS = 14


def group_day_sketches(chapters: DataFrame) -> DataFrame:
    """``group_id``, ``day`` and ``sketch`` of the titles released; sketches of any days can be merged."""
    return (group_release_days(chapters).groupBy("group_id", "day")
            .agg(F.hll_sketch_agg("manga_id", SKETCH_BITS).alias("sketch")))


def group_reach(sketches: DataFrame, days: int = 365) -> DataFrame:
    """Per group and day with a release, the estimated distinct titles of the ``days`` days up to it.

    A group's day may have several sketches, as when it was stored in parts.
    """
    daily = sketches.groupBy("group_id", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    year = Window.partitionBy("group_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select("group_id", "day", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(year)).alias("titles"))


# ----------------------------------------------------------------------------- pauses

def release_hiatuses(chapters: DataFrame, factor: float = 3) -> DataFrame:
    """Stretches without a release that are more than ``factor`` times as long as the title's usual gap.

    The usual gap is the median between neighbouring release days.  The time
    since the last release counts as a pause too once it is long enough, with
    the latest fetch as today.
    """
    today: Column = chapters.agg(utc_date(F.max(iso_utc("fetched_at")))).scalar()
    days = (chapters.filter(not_blank("mangaId"))
            .select(F.col("mangaId").alias("manga_id"), utc_date(iso_utc("attributes.publishAt")).alias("last_release"))
            .filter(F.col("last_release") <= today).distinct())
    following = F.lead("last_release").over(Window.partitionBy("manga_id").orderBy("last_release"))
    gaps = (days.withColumn("resumed_on", following)
            .withColumn("days", F.date_diff(F.coalesce("resumed_on", today), F.col("last_release"))))
    usual = (gaps.filter("resumed_on is not null").groupBy("manga_id")
             .agg(F.median("days").alias("usual_gap")))
    return (gaps.join(usual, "manga_id").filter(F.col("days") > factor * F.col("usual_gap"))
            .select("manga_id", "last_release", "resumed_on", "days", "usual_gap"))
