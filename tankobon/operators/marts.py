"""Aggregates and the title popularity mart.

Each aggregate is grouped by title before any join, so the mart joins five
inputs that are each unique per ``manga_id``: the join shuffles every side
once on the same key and needs no further exchange.  Grouping is done with
partial (map-side) aggregation, so one title holding a large share of the
chapters or snapshots does not load a single reducer with raw rows.  Distinct
counts are planned by Catalyst as a two-level aggregate on (title, chapter),
which spreads a hot title over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.numbers import truncated_long
from tankobon.functions.text import map_get, not_blank
from tankobon.functions.times import utc_date
from tankobon.operators import star
from tankobon.operators.ordering import last_by

POPULARITY_MEASURES = ("avg_rating", "avg_bayesian_rating", "total_follows",
                       "avg_comments_replies", "num_chapters",
                       "avg_days_between_chapters", "num_related_manga")


def latest_by(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` tuple.

    A ``max_by`` aggregate rather than a window: it aggregates partially on
    the map side, so a key with millions of versions costs one row per task
    before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return last_by(df, keys, [F.col(c) if isinstance(c, str) else c for c in order])


def current_manga(manga: DataFrame, attributes: tuple[str, ...] | None = None,
                  top: tuple[str, ...] = ()) -> DataFrame:
    """One document per title id: greatest ``attributes.version``, ties greatest ``_id``.

    ``attributes`` and ``top`` name the fields a caller needs; only those are
    carried through the aggregate (and read from Parquet), and the result
    keeps the document's shape (``id``, ``_id``, ``attributes.<field>``).
    """
    docs = star.valid_manga(manga)
    if attributes is not None:
        attrs = F.struct(*[F.col(f"attributes.{a}").alias(a) for a in attributes],
                         F.col("attributes.version").alias("version"))
        docs = docs.select("id", "_id", *top, attrs.alias("attributes"))
    return latest_by(docs, "id", ["attributes.version", "_id"])


def popularity_metrics(stats: DataFrame, require_store_id: bool = True) -> DataFrame:
    """Per title: mean rating, mean Bayesian rating, summed follows, mean replies.

    Follows are summed over every snapshot of a title, so repeated snapshots
    add up; that is the measure's definition, not an accident.  The mart only
    asks for a title id and a body; the standalone measure also needs a store id.
    """
    if require_store_id:
        s = star.valid_snapshots(stats)
    else:
        s = stats.filter(not_blank("mangaId") & F.col("statistics").isNotNull())
    return (s.groupBy(F.col("mangaId").alias("manga_id"))
            .agg(F.avg("statistics.rating.average").alias("avg_rating"),
                 F.avg("statistics.rating.bayesian").alias("avg_bayesian_rating"),
                 F.sum("statistics.follows").alias("total_follows"),
                 F.avg("statistics.comments.repliesCount").alias("avg_comments_replies")))


def chapter_patterns(chapters: DataFrame) -> DataFrame:
    """Per title: distinct chapters, first and last publish time, days spanned per chapter."""
    return chapter_patterns_of(star.fact_chapters(chapters))


def chapter_patterns_of(facts: DataFrame) -> DataFrame:
    """Chapter patterns from the chapter fact table (see ``chapter_patterns``)."""
    agg = (facts.groupBy("manga_id")
           .agg(F.countDistinct("chapter_id").alias("num_chapters"),
                F.min("publish_at").alias("first_chapter_publish_date"),
                F.max("publish_at").alias("last_chapter_publish_date")))
    days = F.datediff(utc_date("last_chapter_publish_date"), utc_date("first_chapter_publish_date"))
    return agg.withColumn("avg_days_between_chapters",
                          F.try_divide(days.cast("double"), F.col("num_chapters").cast("double")))


def _sorted_join(c: Column) -> Column:
    """Sort a collected list in code-point order and join it; an empty list is NULL."""
    arr = F.array_sort(c)
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))


def tags_aggregated(manga: DataFrame, tags: DataFrame) -> DataFrame:
    """Per current title document, the English tag names joined in code-point order."""
    return tags_of_current(current_manga(manga, ("tags",)), star.dim_tag(tags))


def tags_of_current(current: DataFrame, dim_tag: DataFrame) -> DataFrame:
    """Tag names per current title document, from the tag dimension (see ``tags_aggregated``)."""
    links = (current
             .select(F.col("id").alias("manga_id"), F.explode("attributes.tags").alias("t"))
             .filter(F.col("t.id").isNotNull() & (F.col("t.id") != ""))
             .select("manga_id", F.col("t.id").alias("tag_id")))
    names = dim_tag.select("tag_id", F.col("name_en").alias("name"))
    return (links.join(names, "tag_id", "left")
            .groupBy("manga_id")
            .agg(_sorted_join(F.collect_list("name")).alias("tags_list")))


def related_series(related: DataFrame) -> DataFrame:
    """Per title: distinct related entities of any type, and the sorted relation types."""
    return related_series_of(star.bridge_manga_related(related))


def related_series_of(edges: DataFrame) -> DataFrame:
    """Related entities and types from the table of related edges (see ``related_series``)."""
    b = edges.withColumnRenamed("related_group_id", "manga_id")
    entities = b.groupBy("manga_id").agg(F.countDistinct("entity_id").alias("num_related_manga"))
    # Types are counted before they are gathered, so a title's edges never meet in one list.
    types = (b.filter("relation_type is not null").groupBy("manga_id", "relation_type")
             .agg(F.count(F.lit(1)).cast("int").alias("n")).groupBy("manga_id")
             .agg(F.array_sort(F.collect_list(F.struct("relation_type", "n"))).alias("types")))
    repeated = F.flatten(F.transform("types", lambda t: F.array_repeat(t["relation_type"], t["n"])))
    return entities.join(types, "manga_id", "left").select(
        "manga_id", "num_related_manga", F.array_join(repeated, ", ").alias("related_types"))


MART_COLUMNS = (
    "manga_id", "title_en", "year", "status", "demographic", "content_rating",
    "original_language", "manga_created_at", "manga_updated_at", "avg_rating",
    "avg_bayesian_rating", "total_follows", "avg_comments_replies", "num_chapters",
    "first_chapter_publish_date", "last_chapter_publish_date", "avg_days_between_chapters",
    "tags_list", "num_related_manga", "related_types",
)


def fact_manga_popularity(manga: DataFrame, stats: DataFrame, chapters: DataFrame,
                          tags: DataFrame, related: DataFrame) -> DataFrame:
    """The popularity mart from documents alone: one row per title, measures defaulting to 0."""
    return popularity_mart(manga, stats, star.fact_chapters(chapters), star.dim_tag(tags),
                           star.bridge_manga_related(related))


def popularity_mart(manga: DataFrame, stats: DataFrame, fact_chapters: DataFrame,
                    dim_tag: DataFrame, related_edges: DataFrame) -> DataFrame:
    """The popularity mart over stored star tables of chapters, tags and related edges.

    Titles and snapshots come from their documents: the mart shows texts as
    given, which the title dimension has scrubbed, and counts snapshots
    without a store id, which the statistics table leaves out.
    """
    current = current_manga(manga, ("title", "year", "status", "publicationDemographic",
                                    "contentRating", "originalLanguage", "createdAt",
                                    "updatedAt", "tags"))
    titles = current.select(
        F.col("id").alias("manga_id"),
        map_get("attributes.title", "en").alias("title_en"),
        truncated_long("attributes.year").alias("year"),
        F.col("attributes.status").alias("status"),
        F.col("attributes.publicationDemographic").alias("demographic"),
        F.col("attributes.contentRating").alias("content_rating"),
        F.col("attributes.originalLanguage").alias("original_language"),
        star.iso_utc("attributes.createdAt").alias("manga_created_at"),
        star.iso_utc("attributes.updatedAt").alias("manga_updated_at"),
    )
    joined = (titles
              .join(popularity_metrics(stats, False), "manga_id", "left")
              .join(chapter_patterns_of(fact_chapters), "manga_id", "left")
              .join(tags_of_current(current, dim_tag), "manga_id", "left")
              .join(related_series_of(related_edges), "manga_id", "left"))
    zero_long = {"total_follows", "num_chapters", "num_related_manga"}
    out = []
    for c in MART_COLUMNS:
        if c in POPULARITY_MEASURES:
            zero = F.lit(0).cast("bigint") if c in zero_long else F.lit(0.0)
            out.append(F.coalesce(F.col(c), zero).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


CUBE_DIMENSIONS = {"status": "status", "demographic": "publicationDemographic",
                   "content_rating": "contentRating", "original_language": "originalLanguage"}


def popularity_cube(manga: DataFrame, stats: DataFrame) -> DataFrame:
    """Titles, follows, mean rating and creators for every combination of four dimensions, with all subtotals.

    ``level`` names the dimensions that a row is broken down by, '' for the
    grand total, so a missing value and a subtotal can be told apart.  Titles
    without a rating (0) do not count in the mean.  Creators are extra rows
    without measures, so one aggregate gives both sums and distinct creators.
    """
    current = current_manga(manga, tuple(CUBE_DIMENSIONS.values()), ("relationships",)).select(
        F.col("id").alias("manga_id"), "relationships",
        *[F.col(f"attributes.{field}").alias(name) for name, field in CUBE_DIMENSIONS.items()])
    measures = popularity_metrics(stats, False).select("manga_id", "avg_rating", "total_follows")
    titles = current.drop("relationships").join(measures, "manga_id", "left").select(
        *CUBE_DIMENSIONS, F.lit(1).alias("titles"), F.coalesce("total_follows", F.lit(0)).alias("total_follows"),
        F.when(F.col("avg_rating") != 0, F.col("avg_rating")).alias("avg_rating"), F.lit(None).cast("string").alias("creator"))
    creators = (current.select(*CUBE_DIMENSIONS, F.explode("relationships").alias("r"))
                .filter(F.col("r.type").isin("author", "artist") & not_blank("r.id"))
                .select(*CUBE_DIMENSIONS, F.lit(0).alias("titles"), F.lit(0).cast("bigint").alias("total_follows"),
                        F.lit(None).cast("double").alias("avg_rating"), F.col("r.id").alias("creator")))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    return (titles.unionByName(creators).cube(*CUBE_DIMENSIONS)
            .agg(level.alias("level"), F.sum("titles").alias("titles"), F.sum("total_follows").alias("total_follows"),
                 F.avg("avg_rating").alias("avg_rating"), F.countDistinct("creator").alias("creators"))
            .select("level", *CUBE_DIMENSIONS, "titles", "total_follows", "avg_rating", "creators"))


def group_release_activity(chapters: DataFrame) -> DataFrame:
    """Per scanlation group and UTC month of publication: chapters, titles and languages.

    Re-fetched chapters count once (distinct chapter ids).  The chapter-group
    edges and the chapter facts are joined on the chapter id, which is spread
    evenly; the per-group counts aggregate map-side, so a group holding a large
    share of the chapters does not load one reducer with raw rows.
    """
    facts = star.fact_chapters(chapters).select("chapter_id", "manga_id", "translated_language",
                                                "publish_at")
    edges = star.bridge_chapter_group(chapters).select("chapter_id", "group_id").distinct()
    dated = (facts.filter(F.col("publish_at").isNotNull())
             .select("chapter_id", "manga_id", "translated_language",
                     F.date_format(utc_date("publish_at"), "yyyy-MM").alias("month"))
             .distinct())
    return (edges.join(dated, "chapter_id")
            .groupBy("group_id", "month")
            .agg(F.countDistinct("chapter_id").alias("chapters"),
                 F.countDistinct("manga_id").alias("titles"),
                 F.array_sort(F.collect_set("translated_language")).alias("languages")))


def title_follow_growth(stats: DataFrame) -> DataFrame:
    """Per title: follows at its first and last dated snapshot and the change between them.

    First and last are ``min_by``/``max_by`` over (snapshot time, snapshot
    id), aggregated map-side, so a title with very many snapshots is cheap.
    """
    facts = (star.fact_statistics(stats)
             .filter(F.col("snapshot_time").isNotNull() & F.col("follows").isNotNull()))
    order = F.struct("snapshot_time", "stat_id")
    agg = (facts.groupBy("manga_id")
           .agg(F.count(F.lit(1)).alias("snapshots"),
                F.min("snapshot_time").alias("first_snapshot"),
                F.max("snapshot_time").alias("last_snapshot"),
                F.min_by("follows", order).alias("first_follows"),
                F.max_by("follows", order).alias("last_follows")))
    return agg.withColumn("follow_growth", F.col("last_follows") - F.col("first_follows"))


def chapter_translation_coverage(chapters: DataFrame) -> DataFrame:
    """Per title and language, the share of the title's chapter numbers available in it.

    Chapter numbers are the distinct non-NULL ``chapter`` values over all
    languages; everything is counted from distinct (title, language, number)
    rows, so re-fetched chapters and a title with most of the data stay cheap.
    """
    rows = (star.fact_chapters(chapters)
            .filter(F.col("chapter").isNotNull() & F.col("translated_language").isNotNull())
            .select("manga_id", "translated_language", "chapter").distinct())
    per_lang = rows.groupBy("manga_id", "translated_language").agg(
        F.count(F.lit(1)).alias("chapters"))
    totals = (star.fact_chapters(chapters).filter(F.col("chapter").isNotNull())
              .select("manga_id", "chapter").distinct()
              .groupBy("manga_id").agg(F.count(F.lit(1)).alias("total_chapters")))
    return (per_lang.join(totals, "manga_id")
            .withColumn("coverage", F.col("chapters") / F.col("total_chapters")))
