"""Search and outline jobs with the parameters of the catalog's standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.operators import search, star, title_index
from tankobon.operators.marts import current_manga
from tankobon.plans import duck
from tankobon.session import work_dir
from tankobon.sources.tables import load

TITLE_TEXT = "ka"
TITLE_STATUSES = ["ongoing", "completed"]
TITLE_RATINGS = ["safe", "suggestive"]
CHAPTER_LANGUAGES = ["en", "vi"]
CHAPTERS_SINCE = "2024-01-01T00:00:00Z"
CLOCK = "2025-08-25T00:00:00Z"
RANKED_TEXT = "dark magik school"


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles matching 'ka' with the most linked tag and without the second most linked one."""
    manga = load(spark, root, "manga_docs")
    top = search.most_linked_tags(search.title_tags(current_manga(manga, ("tags",))), 2)
    pair = top.agg(F.struct(F.max(F.when(F.col("rank") == 1, F.col("tag_id"))).alias("t1"),
                            F.max(F.when(F.col("rank") == 2, F.col("tag_id"))).alias("t2"))).scalar()
    return search.search_titles(manga, TITLE_TEXT, [pair["t1"]], [pair["t2"]], TITLE_STATUSES,
                                TITLE_RATINGS, limit=100, offset=0)


def ranked_title_search(spark: SparkSession, root: str) -> DataFrame:
    """Titles by relevance to a free text with a misspelt word; further searches can use the same index."""
    index = work_dir(spark, "title-index")
    title_index.build_index(load(spark, root, "manga_docs"), index)
    return title_index.search(spark, index, RANKED_TEXT)


def search_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Readable en/vi chapters since 2024 of the title with the most chapters."""
    facts = star.fact_chapters(load(spark, root, "chapter_docs"))
    return search.search_chapters(facts, search.title_with_most_chapters(facts),
                                  CHAPTER_LANGUAGES, CHAPTERS_SINCE, CLOCK)


def search_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return search.search_dimensions(load(spark, root, "creator_docs"), load(spark, root, "cover_docs"))


def volume_outline(spark: SparkSession, root: str) -> DataFrame:
    return search.volume_outline(star.fact_chapters(load(spark, root, "chapter_docs")))


def preferred_translation(spark: SparkSession, root: str) -> DataFrame:
    return search.preferred_translation(star.fact_chapters(load(spark, root, "chapter_docs")))


# ----------------------------------------------------------------------------- reference SQL

_FACTS = f"""
SELECT {duck.chapter_id()} AS chapter_id, mangaId AS manga_id, attributes.volume AS volume,
       attributes.chapter AS chapter, attributes.translatedLanguage AS translated_language,
       attributes.externalUrl AS external_url, attributes.isUnavailable AS is_unavailable,
       {duck.iso('attributes.publishAt')} AS publish_at, attributes.pages AS pages,
       attributes.version AS version, {duck.iso('fetched_at')} AS fetched_at
FROM chapter_docs WHERE {duck.not_blank('mangaId')}
"""

PREFERRED_TRANSLATION_SQL = f"""
SELECT manga_id, chapter, chapter_id, translated_language FROM ({_FACTS})
WHERE translated_language IN ('vi', 'en') AND chapter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY manga_id, chapter
  ORDER BY CASE translated_language WHEN 'vi' THEN 0 ELSE 1 END, publish_at ASC NULLS LAST, chapter_id) = 1
"""

VOLUME_OUTLINE_SQL = f"""
WITH d AS (SELECT DISTINCT manga_id, coalesce(volume, 'none') AS volume, chapter FROM ({_FACTS})
           WHERE chapter IS NOT NULL),
k AS (SELECT *, NOT regexp_matches(chapter, '{duck.DECIMAL_PATTERN}') AS text_only,
             CASE WHEN regexp_matches(chapter, '{duck.DECIMAL_PATTERN}')
                  THEN try_cast(trim(chapter) AS DOUBLE) END AS num FROM d)
SELECT manga_id, volume, list(chapter ORDER BY text_only, num, chapter) AS chapters,
       CAST(count(*) AS INTEGER) AS chapter_count
FROM k GROUP BY 1, 2
"""

SEARCH_CHAPTERS_SQL = f"""
WITH f AS ({_FACTS}),
target AS (SELECT manga_id FROM f GROUP BY 1 ORDER BY count(DISTINCT chapter_id) DESC, manga_id LIMIT 1),
cur AS (SELECT * FROM f WHERE manga_id = (SELECT manga_id FROM target)
        QUALIFY row_number() OVER (PARTITION BY chapter_id
                                   ORDER BY version DESC NULLS LAST, fetched_at DESC NULLS LAST) = 1)
SELECT CAST(row_number() OVER (ORDER BY publish_at DESC, chapter_id) AS INTEGER) AS rank,
       chapter_id, chapter, volume, translated_language, publish_at
FROM cur
WHERE translated_language IN ('en', 'vi') AND publish_at >= TIMESTAMP '2024-01-01 00:00:00'
  AND publish_at <= TIMESTAMP '2025-08-25 00:00:00' AND pages IS NOT NULL AND pages <> 0
  AND external_url IS NULL AND NOT coalesce(is_unavailable, false)
QUALIFY rank <= 100
"""

_ENTITY = ("CASE WHEN data IS NOT NULL THEN data ELSE {'id': id, 'type': type, "
           "'relationships': relationships, 'attributes': attributes} END")

SEARCH_DIMENSIONS_SQL = f"""
WITH cur AS (
  SELECT 'creator' AS kind, e.id AS entity_id, e.attributes.name AS label, NULL AS locale, _id,
         {duck.iso('fetched_at')} AS ts FROM (SELECT _id, fetched_at, {_ENTITY} AS e FROM creator_docs)
  WHERE {duck.not_blank('e.id')}
  UNION ALL
  SELECT 'cover', e.id, e.attributes.fileName, e.attributes.locale, _id, {duck.iso('fetched_at')}
  FROM (SELECT _id, fetched_at, {_ENTITY} AS e FROM cover_docs) WHERE {duck.not_blank('e.id')}
), latest AS (
  SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY kind, entity_id
                                               ORDER BY ts DESC NULLS LAST, _id DESC) = 1
), hits AS (
  SELECT kind, entity_id, label FROM latest
  WHERE (kind = 'creator' AND contains(lower(label), 'ri')) OR (kind = 'cover' AND locale = 'ko')
)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY label ASC NULLS LAST, entity_id) AS INTEGER)
         AS rank, entity_id, label
FROM hits QUALIFY rank <= 100
"""

SEARCH_TITLES_SQL = f"""
WITH cand AS (
  SELECT * FROM manga_docs WHERE {duck.not_blank('id')}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) = 1
), links AS (
  SELECT DISTINCT id AS manga_id, t.id AS tag_id
  FROM (SELECT id, unnest(attributes.tags) AS t FROM cand) WHERE t.id IS NOT NULL AND t.id <> ''
), ranked AS (
  SELECT tag_id, row_number() OVER (ORDER BY count(*) DESC, tag_id) AS r FROM links GROUP BY tag_id
), hits AS (
  SELECT c.id AS manga_id, c.attributes.title['en'] AS title_en, c.attributes.status AS status,
         {duck.iso('c.attributes.updatedAt')} AS updated_at
  FROM cand c
  WHERE c.attributes.status IN ('ongoing', 'completed')
    AND c.attributes.contentRating IN ('safe', 'suggestive')
    AND list_bool_or(list_transform(
          list_concat(coalesce(map_values(c.attributes.title), []),
                      coalesce(flatten(list_transform(c.attributes.altTitles, lambda m: map_values(m))), [])),
          lambda v: contains(lower(v), 'ka')))
    AND c.id IN (SELECT manga_id FROM links WHERE tag_id = (SELECT tag_id FROM ranked WHERE r = 1))
    AND c.id NOT IN (SELECT manga_id FROM links WHERE tag_id = (SELECT tag_id FROM ranked WHERE r = 2))
)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, manga_id) AS INTEGER) AS rank,
       manga_id, title_en, status, updated_at
FROM hits QUALIFY rank <= 100
"""
