"""Title-level marts: rankings, weekly gains, series, change history and site scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.functions.numbers import guarded_double
from tankobon.functions.text import not_blank
from tankobon.functions.times import epoch_seconds, iso_utc, utc_date
from tankobon.operators.graph import connected_components
from tankobon.operators.marts import current_manga
from tankobon.operators.ordering import first_by, global_row_number


def ranked_within(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """Add ``rank`` from 1 within ``group``: greatest ``value`` first, ties by smallest ``key``.

    Groups are few and large, so rows are numbered over all groups in range
    partitions, and each group's first number is taken off; no group is sorted
    in one task.
    """
    ordered = rows.withColumn("__none", F.col(group).isNull()).withColumn("__less", -F.col(value))
    numbered = global_row_number(ordered, ["__none", group, "__less", key], "__row")
    firsts = numbered.groupBy(F.col(group).alias("__group")).agg(F.min("__row").alias("__first"))
    return (numbered.join(firsts, F.col(group).eqNullSafe(F.col("__group")))
            .withColumn("rank", (F.col("__row") - F.col("__first") + 1).cast("int")).select(*rows.columns, "rank"))


def title_popularity_rank(manga: DataFrame, stats: DataFrame) -> DataFrame:
    """Current titles ranked by their summed follows within each publication demographic."""
    follows = (stats.groupBy(F.col("mangaId").alias("manga_id")).agg(F.sum("statistics.follows").alias("follows")))
    titles = current_manga(manga, ("publicationDemographic",)).select(
        F.col("id").alias("manga_id"), F.col("attributes.publicationDemographic").alias("demographic"))
    totals = titles.join(follows, "manga_id", "left").select(
        "manga_id", "demographic", F.coalesce("follows", F.lit(0)).cast("bigint").alias("total_follows"))
    return ranked_within(totals, "demographic", "total_follows", "manga_id")


def trending_titles_weekly(stats: DataFrame) -> DataFrame:
    """Titles ranked within each week by the follows gained since their previous week with a snapshot."""
    at = epoch_seconds("snapshotTime")
    counted = stats.select(F.col("mangaId").alias("manga_id"), at.alias("at"), F.col("statistics.follows").alias("follows"))
    counted = counted.filter(not_blank("manga_id") & F.col("follows").isNotNull() & (F.unix_micros("at") != 0))
    day = utc_date("at")
    weekly = (counted.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "manga_id")
              .agg(F.max_by("follows", F.struct("at", "follows")).alias("follows")))
    before = F.lag("follows").over(Window.partitionBy("manga_id").orderBy("week_start"))
    gains = weekly.withColumn("gain", F.col("follows") - before).filter("gain is not null")
    return ranked_within(gains, "week_start", "gain", "manga_id")


def sequel_series_groups(related: DataFrame) -> DataFrame:
    """Titles joined to whole series by sequel and prequel links over any number of steps."""
    links = (related.select(F.col("_id").alias("a"), F.explode("relationships").alias("r"))
             .filter((F.col("r.type") == "manga") & F.col("r.related").isin("sequel", "prequel") & not_blank("r.id"))
             .select("a", F.col("r.id").alias("b")))
    series = connected_components(links, "a", "b")
    sizes = series.groupBy("component").agg(F.count(F.lit(1)).alias("series_size"))
    return series.join(sizes, "component").select(F.col("node").alias("manga_id"), F.col("component").alias("series_id"),
                                                  "series_size")


TRACKED = {"title_en": "attributes.title.en", "status": "attributes.status",
           "demographic": "attributes.publicationDemographic", "content_rating": "attributes.contentRating",
           "original_language": "attributes.originalLanguage", "year": "attributes.year"}


def title_change_history(manga: DataFrame) -> DataFrame:
    """One row per state of a title's tracked values, with the time span in which it held."""
    docs = manga.filter(not_blank("id")).select(
        F.col("id").alias("manga_id"), "_id", F.col("attributes.version").alias("version"),
        iso_utc("attributes.updatedAt").alias("valid_from"), *[F.col(path).alias(name) for name, path in TRACKED.items()])
    order = Window.partitionBy("manga_id").orderBy(F.col("version").asc_nulls_first(), "_id")
    state = F.struct(*TRACKED)
    opened = (docs.withColumn("first", F.row_number().over(order) == 1).withColumn("before", F.lag(state).over(order))
              .filter(F.col("first") | ~state.eqNullSafe(F.col("before"))))
    later = F.lead(F.struct("valid_from")).over(order)
    return (opened.withColumn("state_no", F.row_number().over(order)).withColumn("later", later)
            .select("manga_id", "state_no", *TRACKED, "valid_from", F.col("later.valid_from").alias("valid_to"),
                    F.col("later").isNull().alias("is_current")))


LINKED_SITES = {"mal": "mal", "al": "anilist", "ap": "animeplanet", "mu": "mangaupdates"}


def linked_sites(manga: DataFrame) -> DataFrame:
    """``manga_id``, ``source`` and ``source_id`` of every review site that a current title links to."""
    def site_id(key: str) -> Column:
        return F.coalesce(F.col("links")[key], F.col("attributes.links")[key])

    return current_manga(manga, ("links",), ("links",)).select(F.col("id").alias("manga_id"), F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), site_id(key).alias("source_id")) for key, source in LINKED_SITES.items()]))
        .alias("s")).select("manga_id", "s.*").filter(not_blank("source_id"))


def title_site_scorecard(manga: DataFrame, envelopes: DataFrame) -> DataFrame:
    """What each linked review site holds on a title, by its first admitted envelope."""
    scores = F.filter(F.transform("reviews", lambda r: guarded_double(r["score"])), lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0.0), lambda a, s: a + s)
    held = envelopes.filter(F.col("status").isin("ok", "no_reviews")).select(
        "source", "source_id", "status", iso_utc("fetched_at").alias("at"),
        F.coalesce(F.size("reviews"), F.lit(0)).alias("review_count"),
        F.coalesce(F.size("recommendations"), F.lit(0)).alias("recommendation_count"),
        F.when(F.size(scores) > 0, total / F.size(scores)).alias("mean_score"))
    stored = first_by(held, ["source", "source_id"], [F.col("at").isNull(), F.col("at"), -F.col("review_count"),
                                                      -F.col("recommendation_count"), F.col("status")])
    zero = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("review_count", "recommendation_count")]
    return linked_sites(manga).join(stored.drop("at"), ["source", "source_id"], "left").select(
        "manga_id", "source", "source_id", "status", *zero, "mean_score")


def chapter_feed(pages: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chapters of landed chapter lists of titles without stored ones, and the lists that broke off.

    A list ends before its first page that is missing, unreadable or empty.
    The second table names the titles whose next page had failed or could not
    be read.
    """
    lists = pages.filter((F.col("source") == "catalog_api") & (F.col("page_type") == "chapters") & (F.col("page_no") >= 1))
    good = lists.filter(F.col("http_code") == 200)
    newest = (good.groupBy(F.col("source_id").alias("manga_id"), "page_no")
              .agg(F.max(F.struct("fetched_at", F.coalesce("body", F.lit("")).alias("body"))).alias("p")))
    known = stored.select(F.col("mangaId").alias("manga_id")).filter("manga_id is not null").distinct()
    data = F.from_json("p.body", "data array<string>")["data"]
    read = (newest.join(known, "manga_id", "left_anti")
            .select("manga_id", "page_no", "p.fetched_at", data.alias("data"), F.json_object_keys("p.body").alias("keys")))
    order = Window.partitionBy("manga_id").orderBy("page_no")
    usable = F.coalesce(F.size("data") > 0, F.lit(False))
    whole = (read.withColumn("gap", ~usable | (F.row_number().over(order) != F.col("page_no")))
             .withColumn("ended", F.max("gap").over(order)).filter("not ended"))
    fields = ("struct<id:string,attributes:struct<volume:string,chapter:string,title:string,translatedLanguage:string,"
              "publishAt:string,version:bigint>>")
    rows = (whole.select("manga_id", "page_no", "fetched_at", F.posexplode("data").alias("at", "element"))
            .withColumn("c", F.from_json("element", fields)).filter(F.col("c.id") != ""))
    kept = first_by(rows.withColumn("chapter_id", F.col("c.id")), ["manga_id", "chapter_id"], [F.col("page_no"), F.col("at")])
    place = F.row_number().over(Window.partitionBy("manga_id").orderBy("page_no", "at")).cast("int")
    a = F.col("c.attributes")
    chapters = kept.select("manga_id", "chapter_id", place.alias("position"), a["volume"].alias("volume"),
                           a["chapter"].alias("chapter"), a["title"].alias("title"),
                           a["translatedLanguage"].alias("translated_language"), a["publishAt"].alias("publish_at"),
                           a["version"].alias("version"), "fetched_at")
    reached = whole.groupBy("manga_id").agg(F.max("page_no").alias("last"))
    titles = lists.select(F.col("source_id").alias("manga_id"), "page_no").distinct().join(known, "manga_id", "left_anti")
    following = titles.join(reached, "manga_id", "left").filter(F.col("page_no") == F.coalesce("last", F.lit(0)) + 1)
    empty = read.filter("keys is not null and (data is null or size(data) = 0)").select("manga_id", "page_no")
    broken = following.join(empty, ["manga_id", "page_no"], "left_anti").select("manga_id", "page_no")
    return chapters, broken
