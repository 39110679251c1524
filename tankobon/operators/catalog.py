"""Relational catalog rows: title records, tag links, child rows and credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.functions.numbers import truncated_long
from tankobon.functions.text import localized, not_blank
from tankobon.functions.times import iso_utc
from tankobon.operators import star
from tankobon.operators.marts import current_manga, latest_by


def current_entities(docs: DataFrame, **fields: str) -> DataFrame:
    """One entity per id: the latest ``fetched_at`` (ties greatest ``_id``).

    ``fields`` names the values to keep by their path in the entity, so that
    whole documents are neither read nor shuffled.
    """
    e = star.valid_entities(docs).select(
        F.col("e.id").alias("entity_id"), "_id", iso_utc("fetched_at").alias("fetched_ts"),
        *[F.col(f"e.{path}").alias(name) for name, path in fields.items()])
    return latest_by(e, "entity_id", ["fetched_ts", "_id"])


def catalog_title_record(manga: DataFrame, covers: DataFrame, stats: DataFrame) -> DataFrame:
    """Title row of the relational catalog; the first cover and the mean score are optional."""
    titles = current_manga(manga, ("title", "description", "year"), ("relationships",)).select(
        F.col("id").alias("manga_id"),
        localized("attributes.title").alias("title"),
        localized("attributes.description").alias("description"),
        truncated_long("attributes.year").alias("year"),
        F.try_element_at(F.filter("relationships", lambda r: r["type"] == "cover_art"),
                         F.lit(1))["id"].alias("cover_id"))
    cover_files = current_entities(covers, cover_file_name="attributes.fileName").select(
        F.col("entity_id").alias("cover_id"), "cover_file_name")
    scores = (stats.filter(F.col("statistics").isNotNull() & F.col("mangaId").isNotNull())
              .groupBy(F.col("mangaId").alias("manga_id"))
              .agg(F.avg("statistics.rating.average").alias("avg_score")))
    return (titles.join(cover_files, "cover_id", "left")
            .join(scores, "manga_id", "left")
            .select("manga_id", "title", "description", "year", "cover_file_name", "avg_score"))


def title_tag_links(manga: DataFrame) -> DataFrame:
    """Distinct (manga_id, tag_id) pairs over all title documents."""
    return (star.valid_manga(manga)
            .select(F.col("id").alias("manga_id"), F.explode("attributes.tags").alias("t"))
            .filter(F.col("t.id").isNotNull() & (F.col("t.id") != ""))
            .select("manga_id", F.col("t.id").alias("tag_id"))
            .distinct())


def link_known_tags(manga: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Title-tag links split into known ones (the tag exists) and unknown ones to report.

    A semi join keeps the known links and an anti join reports the rest; the tag
    dimension is tiny, so AQE broadcasts it after measuring it.
    """
    links = title_tag_links(manga)
    tag_ids = tags.select(F.col("_id").alias("tag_id"))
    known = links.join(tag_ids, "tag_id", "left_semi").select("manga_id", "tag_id")
    unknown = links.join(tag_ids, "tag_id", "left_anti").select("manga_id", "tag_id")
    return known, unknown


def catalog_child_rows(manga: DataFrame, creators: DataFrame) -> DataFrame:
    """Distinct available languages per title and one row per creator social link."""
    langs = (star.valid_manga(manga)
             .select(F.lit("language").alias("kind"), F.col("id").alias("parent_id"),
                     F.explode("attributes.availableTranslatedLanguages").alias("name"))
             .filter(F.col("name").isNotNull())
             .withColumn("url", F.lit(None).cast("string")))
    social = (star.valid_entities(creators)
              .select(F.lit("social").alias("kind"), F.col("e.id").alias("parent_id"),
                      F.explode("e.attributes.social").alias("name", "url"))
              .filter(F.col("url").isNotNull()))
    return langs.unionByName(social).distinct()


def referenced_entity_ids(related: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct creator, cover and group ids referenced by relationships and chapters."""
    kind = (F.when(F.col("r.type").isin("author", "artist"), "creator")
            .when(F.col("r.type") == "cover_art", "cover")
            .when(F.col("r.type") == "scanlation_group", "group"))
    from_related = (related.select(F.explode("relationships").alias("r"))
                    .select(kind.alias("kind"), F.col("r.id").alias("entity_id")))
    from_chapters = (chapters.select(F.explode("relationships").alias("r"))
                     .filter(F.col("r.type") == "scanlation_group")
                     .select(F.lit("group").alias("kind"), F.col("r.id").alias("entity_id")))
    return (from_related.unionByName(from_chapters)
            .filter(F.col("kind").isNotNull() & not_blank("entity_id"))
            .distinct())


def merge_creator_roles(manga: DataFrame) -> DataFrame:
    """One credit per creator and title, roles joined once each, author before artist."""
    credits = (star.bridge_manga_creator(manga)
               .filter(F.col("creator_id").isNotNull())
               .groupBy("creator_id", "manga_id")
               .agg(F.max((F.col("role") == "author").cast("int")).alias("a"),
                    F.max((F.col("role") == "artist").cast("int")).alias("b")))
    role = F.array_join(F.array_compact(F.array(
        F.when(F.col("a") == 1, F.lit("author")), F.when(F.col("b") == 1, F.lit("artist")))), ",")
    return credits.select("creator_id", "manga_id", role.alias("role"))
