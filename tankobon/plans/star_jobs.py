"""Jobs that clean and flatten catalog documents into star tables.

Each function reads the collections it needs from ``root`` with their
declared schemas and returns the table lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.functions.text import map_get
from tankobon.operators import cleaning, star
from tankobon.plans import duck
from tankobon.session import work_dir
from tankobon.sources.tables import load


def clean_text_unicode(spark: SparkSession, root: str) -> DataFrame:
    """Chapter titles with line breaks normalised and control characters blanked."""
    return cleaning.clean_text_unicode(load(spark, root, "chapter_docs"), ["attributes.title"])


def clean_text_ascii(spark: SparkSession, root: str) -> DataFrame:
    """English titles reduced to printable ASCII for targets that cannot take Unicode."""
    manga = load(spark, root, "manga_docs")
    return cleaning.clean_text_ascii(manga, {"title_en": map_get("attributes.title", "en")})


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Chapter time texts read as UTC timestamps."""
    return cleaning.normalize_timestamps(load(spark, root, "chapter_docs"), {
        "publish_at": "attributes.publishAt", "readable_at": "attributes.readableAt",
        "created_at": "attributes.createdAt", "updated_at": "attributes.updatedAt",
        "fetched_at": "fetched_at"})


def normalize_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Title years and last chapter or volume numbers read as integers."""
    return cleaning.normalize_numbers(load(spark, root, "manga_docs"), {
        "year": "attributes.year", "last_chapter": "attributes.lastChapter",
        "last_volume": "attributes.lastVolume"})


def nested_projection(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.nested_projection(load(spark, root, "manga_docs"))


def localized_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.localized_text(load(spark, root, "manga_docs"))


def enrich_external_ids(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.enrich_external_ids(load(spark, root, "manga_docs"))


def validate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents per collection and reason.

    Valid documents pass on unchanged (``cleaning.validate_documents`` returns
    them lazily for the next step); rejected ones are kept, with their
    collection, reason and the whole document as JSON, in one written table
    from which the counts are read.
    """
    rejected = None
    for name in cleaning.VALIDATED:
        _, rejects = cleaning.validate_documents(load(spark, root, name), name)
        part = rejects.select(F.lit(name).alias("collection"), "reason",
                              F.to_json(F.struct(*[F.col(c) for c in rejects.columns
                                                   if c != "reason"])).alias("document"))
        rejected = part if rejected is None else rejected.unionByName(part)
    out = work_dir(spark, "rejected")
    rejected.write.mode("overwrite").parquet(out)
    return (spark.read.parquet(out).groupBy("collection", "reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Completeness report of the title dimension under the lean and wide rules."""
    dim = star.dim_manga(load(spark, root, "manga_docs"))
    _, lean = cleaning.drop_incomplete_rows(dim, "lean")
    _, wide = cleaning.drop_incomplete_rows(dim, "wide")
    return lean.unionByName(wide)


def dim_manga(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_manga(load(spark, root, "manga_docs"))


def bridge_manga_alttitle(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_alttitle(load(spark, root, "manga_docs"))


def bridge_manga_description(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_description(load(spark, root, "manga_docs"))


def bridge_manga_links(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_links(load(spark, root, "manga_docs"))


def bridge_manga_tag(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_tag(load(spark, root, "manga_docs"))


def bridge_manga_creator(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_creator(load(spark, root, "manga_docs"))


def bridge_manga_cover(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_cover(load(spark, root, "manga_docs"))


def bridge_manga_relationship(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_relationship(load(spark, root, "manga_docs"))


def dim_creator(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_creator(load(spark, root, "creator_docs"), "wide")


def bridge_creator_biography(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_creator_biography(load(spark, root, "creator_docs"))


def dim_cover_art(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_cover_art(load(spark, root, "cover_docs"))


def dim_group(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_group(load(spark, root, "group_docs"), "wide")


def bridge_group_altname(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_group_altname(load(spark, root, "group_docs"))


def bridge_group_language(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_group_language(load(spark, root, "group_docs"))


def bridge_entity_relationship(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_entity_relationship(
        load(spark, root, "creator_docs"), load(spark, root, "cover_docs"),
        load(spark, root, "chapter_docs"), load(spark, root, "group_docs"))


def bridge_manga_related(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_manga_related(load(spark, root, "related_docs"))


def dim_tag(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_tag(load(spark, root, "tag_docs"))


def bridge_tag_text(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_tag_text(load(spark, root, "tag_docs"))


def fact_statistics(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_statistics(load(spark, root, "stat_snapshots"))


def fact_statistics_comments(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_statistics_comments(load(spark, root, "stat_snapshots"))


def fact_manga_trends(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_manga_trends(load(spark, root, "stat_snapshots"))


def fact_chapters(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_chapters(load(spark, root, "chapter_docs"))


def bridge_chapter_group(spark: SparkSession, root: str) -> DataFrame:
    return star.bridge_chapter_group(load(spark, root, "chapter_docs"))


def star_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from tankobon.sources.schemas import CATALOG_COLLECTIONS
    return {n: load(spark, root, n) for n in CATALOG_COLLECTIONS}


# ----------------------------------------------------------------------------- reference SQL

CLEAN_TEXT_UNICODE_SQL = f"SELECT _id, {duck.scrub_unicode('attributes.title')} AS title FROM chapter_docs"

CLEAN_TEXT_ASCII_SQL = """
SELECT _id, trim(regexp_replace(regexp_replace(attributes.title['en'], '\r\n|[\r\n\t]', ' ', 'g'),
                                '[^\x20-\x7E]', ' ', 'g')) AS title_en
FROM manga_docs
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT _id, {duck.iso('attributes.publishAt')} AS publish_at, {duck.iso('attributes.readableAt')} AS readable_at,
       {duck.iso('attributes.createdAt')} AS created_at, {duck.iso('attributes.updatedAt')} AS updated_at,
       {duck.iso('fetched_at')} AS fetched_at
FROM chapter_docs
"""

NORMALIZE_NUMBERS_SQL = f"""
SELECT _id, {duck.number('attributes.year')} AS year, {duck.number('attributes.lastChapter')} AS last_chapter,
       {duck.number('attributes.lastVolume')} AS last_volume
FROM manga_docs
"""

LOCALIZED_TEXT_SQL = """
SELECT _id,
       CASE WHEN map_contains(attributes.title, 'en') THEN attributes.title['en']
            ELSE coalesce(map_values(attributes.title)[1], '') END AS title,
       CASE WHEN map_contains(attributes.description, 'en') THEN attributes.description['en']
            ELSE coalesce(map_values(attributes.description)[1], '') END AS description
FROM manga_docs
"""

ENRICH_EXTERNAL_IDS_SQL = """
SELECT _id, id,
  CASE WHEN map_contains(links, 'al') THEN links['al'] ELSE attributes.links['al'] END AS anilist_id,
  CASE WHEN map_contains(links, 'ap') THEN links['ap'] ELSE attributes.links['ap'] END AS ap_slug,
  CASE WHEN map_contains(links, 'mu') THEN links['mu'] ELSE attributes.links['mu'] END AS mu_id,
  CASE WHEN map_contains(links, 'mal') THEN links['mal'] ELSE attributes.links['mal'] END AS mal_id
FROM manga_docs
"""

VALIDATE_DOCUMENTS_SQL = f"""
SELECT collection, reason, count(*) AS rejected FROM (
  SELECT 'manga_docs' AS collection, CASE WHEN NOT {duck.not_blank('id')} THEN 'missing_id' END AS reason
  FROM manga_docs
  UNION ALL
  SELECT 'stat_snapshots', CASE WHEN NOT {duck.not_blank('_id')} OR NOT {duck.not_blank('mangaId')} THEN 'missing_id'
                                WHEN statistics IS NULL THEN 'missing_body' END FROM stat_snapshots
  UNION ALL
  SELECT 'chapter_docs', CASE WHEN NOT {duck.not_blank(duck.chapter_id())} OR NOT {duck.not_blank('mangaId')}
                              THEN 'missing_id' END FROM chapter_docs
  UNION ALL
  SELECT 'creator_docs', CASE WHEN NOT {duck.not_blank('CASE WHEN data IS NOT NULL THEN data.id ELSE id END')}
                              THEN 'missing_id' END FROM creator_docs
  UNION ALL
  SELECT 'group_docs', CASE WHEN NOT {duck.not_blank('CASE WHEN data IS NOT NULL THEN data.id ELSE id END')}
                            THEN 'missing_id' END FROM group_docs
  UNION ALL
  SELECT 'cover_docs', CASE WHEN NOT {duck.not_blank('CASE WHEN data IS NOT NULL THEN data.id ELSE id END')}
                            THEN 'missing_id' END FROM cover_docs
  UNION ALL
  SELECT 'related_docs', CASE WHEN NOT {duck.not_blank('_id')} THEN 'missing_id' END FROM related_docs
) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DIM_MANGA_SQL = f"""
SELECT id AS manga_id, {duck.scrub_unicode("attributes.title['en']")} AS title_en,
       {duck.scrub_unicode("attributes.title['ja']")} AS title_ja, {duck.number('attributes.year')} AS year,
       {duck.scrub_unicode('attributes.status')} AS status,
       {duck.scrub_unicode('attributes.publicationDemographic')} AS demographic,
       {duck.scrub_unicode('attributes.contentRating')} AS content_rating,
       {duck.scrub_unicode('attributes.originalLanguage')} AS original_language,
       {duck.iso('attributes.createdAt')} AS created_at, {duck.iso('attributes.updatedAt')} AS updated_at,
       attributes.isLocked AS is_locked, {duck.scrub_unicode('attributes.lastChapter')} AS last_chapter,
       {duck.scrub_unicode('attributes.lastVolume')} AS last_volume,
       {duck.scrub_unicode('attributes.latestUploadedChapter')} AS latest_uploaded_chapter,
       attributes.version AS version, {duck.scrub_unicode('attributes.state')} AS state,
       attributes.chapterNumbersResetOnNewVolume AS chapter_numbers_reset_on_new_volume
FROM manga_docs WHERE {duck.not_blank('id')}
"""

BRIDGE_MANGA_ALTTITLE_SQL = f"""
SELECT manga_id, e.key AS lang_code, {duck.scrub_unicode('e.value')} AS alt_title
FROM (SELECT manga_id, unnest(map_entries(m)) AS e
      FROM (SELECT id AS manga_id, unnest(attributes.altTitles) AS m FROM manga_docs WHERE {duck.not_blank('id')}))
"""

BRIDGE_MANGA_TAG_SQL = f"""
SELECT manga_id, t.id AS tag_id, t.attributes.name['en'] AS tag_name_en, t.attributes."group" AS tag_group
FROM (SELECT id AS manga_id, unnest(attributes.tags) AS t FROM manga_docs WHERE {duck.not_blank('id')})
WHERE t.id IS NOT NULL AND t.id <> ''
"""

BRIDGE_MANGA_CREATOR_SQL = f"""
SELECT manga_id, r.id AS creator_id, r.type AS role, {duck.iso('r.attributes.createdAt')} AS created_at,
       {duck.iso('r.attributes.updatedAt')} AS updated_at
FROM (SELECT id AS manga_id, unnest(relationships) AS r FROM manga_docs WHERE {duck.not_blank('id')})
WHERE r.type IN ('author', 'artist')
"""

BRIDGE_MANGA_RELATED_SQL = f"""
SELECT _id AS related_group_id, {duck.iso('fetched_at')} AS fetched_at, r.id AS entity_id,
       r.type AS entity_type, r.related AS relation_type
FROM (SELECT _id, fetched_at, unnest(relationships) AS r FROM related_docs)
"""

DIM_TAG_SQL = """
SELECT _id AS tag_id, attributes."group" AS "group", attributes.version AS version,
       attributes.name['en'] AS name_en
FROM tag_docs
"""

BRIDGE_TAG_TEXT_SQL = f"""
SELECT _id AS tag_id, 'name' AS field, e.key AS lang_code, {duck.scrub_unicode('e.value')} AS text
FROM (SELECT _id, unnest(map_entries(attributes.name)) AS e FROM tag_docs)
UNION ALL
SELECT _id, 'description', e.key, {duck.scrub_unicode('e.value')}
FROM (SELECT _id, unnest(map_entries(attributes.description)) AS e FROM tag_docs)
"""

FACT_STATISTICS_SQL = f"""
SELECT _id AS stat_id, mangaId AS manga_id, {duck.epoch('snapshotTime')} AS snapshot_time,
       {duck.iso('fetched_at')} AS fetched_at, source, statistics.follows AS follows,
       statistics.rating.average AS rating_avg, statistics.rating.bayesian AS rating_bayesian,
       statistics.unavailableChaptersCount AS unavailable_chapters_count,
       statistics.comments.threadId AS comments_thread_id,
       statistics.comments.repliesCount AS comments_replies_count
FROM stat_snapshots
WHERE {duck.not_blank('_id')} AND {duck.not_blank('mangaId')} AND statistics IS NOT NULL
"""

FACT_CHAPTERS_SQL = f"""
SELECT {duck.chapter_id()} AS chapter_id, mangaId AS manga_id, attributes.volume AS volume,
       attributes.chapter AS chapter, {duck.scrub_unicode('attributes.title')} AS title,
       attributes.translatedLanguage AS translated_language, attributes.externalUrl AS external_url,
       attributes.isUnavailable AS is_unavailable, {duck.iso('attributes.publishAt')} AS publish_at,
       {duck.iso('attributes.readableAt')} AS readable_at, {duck.iso('attributes.createdAt')} AS created_at,
       {duck.iso('attributes.updatedAt')} AS updated_at, attributes.pages AS pages,
       attributes.version AS version, {duck.iso('fetched_at')} AS fetched_at
FROM chapter_docs WHERE {duck.not_blank('mangaId')}
"""

BRIDGE_CHAPTER_GROUP_SQL = f"""
SELECT chapter_id, r.id AS group_id, {duck.iso('r.attributes.createdAt')} AS created_at,
       {duck.iso('r.attributes.updatedAt')} AS updated_at
FROM (SELECT {duck.chapter_id()} AS chapter_id, unnest(relationships) AS r
      FROM chapter_docs WHERE {duck.not_blank('mangaId')})
WHERE r.type = 'scanlation_group' AND r.id IS NOT NULL AND r.id <> ''
"""

NESTED_PROJECTION_SQL = """
SELECT _id, coalesce(attributes.status, 'unknown') AS status,
       coalesce(list_transform(attributes.tags, lambda t: t.id), []) AS tag_ids,
       coalesce(len(relationships), 0) AS relationship_count,
       coalesce(attributes.availableTranslatedLanguages, []) AS translated_languages
FROM manga_docs
"""

_ENTITY = "CASE WHEN data IS NOT NULL THEN data ELSE {'id': id, 'type': type, 'relationships': relationships, 'attributes': attributes} END"

DIM_CREATOR_SQL = f"""
SELECT e.id AS creator_id, e.type AS type, {duck.scrub_unicode('e.attributes.name')} AS name,
       e.attributes.imageUrl AS image_url, e.attributes.twitter AS twitter, e.attributes.pixiv AS pixiv,
       e.attributes.melonBook AS melon_book, e.attributes.fanBox AS fan_box, e.attributes.booth AS booth,
       e.attributes.namicomi AS namicomi, e.attributes.nicoVideo AS nico_video, e.attributes.skeb AS skeb,
       e.attributes.fantia AS fantia, e.attributes.tumblr AS tumblr, e.attributes.youtube AS youtube,
       e.attributes.weibo AS weibo, e.attributes.naver AS naver, e.attributes.website AS website,
       {duck.iso('e.attributes.createdAt')} AS created_at, {duck.iso('e.attributes.updatedAt')} AS updated_at,
       e.attributes.version AS version
FROM (SELECT {_ENTITY} AS e FROM creator_docs) WHERE {duck.not_blank('e.id')}
"""

DIM_GROUP_SQL = f"""
SELECT e.id AS group_id, e.type AS type, {duck.scrub_unicode('e.attributes.name')} AS name,
       e.attributes.website AS website, e.attributes.ircServer AS irc_server,
       e.attributes.ircChannel AS irc_channel, e.attributes.discord AS discord,
       e.attributes.contactEmail AS contact_email,
       {duck.scrub_unicode('e.attributes.description')} AS description, e.attributes.twitter AS twitter,
       e.attributes.mangaUpdates AS manga_updates, e.attributes.locked AS locked,
       e.attributes.official AS official, e.attributes.verified AS verified,
       e.attributes.inactive AS inactive, e.attributes.publishDelay AS publish_delay,
       {duck.iso('e.attributes.createdAt')} AS created_at, {duck.iso('e.attributes.updatedAt')} AS updated_at,
       e.attributes.version AS version
FROM (SELECT {_ENTITY} AS e FROM group_docs) WHERE {duck.not_blank('e.id')}
"""

DIM_COVER_ART_SQL = f"""
SELECT e.id AS cover_id, e.type AS type, {duck.scrub_unicode('e.attributes.description')} AS description,
       e.attributes.volume AS volume, e.attributes.fileName AS file_name, e.attributes.locale AS locale,
       {duck.iso('e.attributes.createdAt')} AS created_at, {duck.iso('e.attributes.updatedAt')} AS updated_at,
       e.attributes.version AS version
FROM (SELECT {_ENTITY} AS e FROM cover_docs) WHERE {duck.not_blank('e.id')}
"""

BRIDGE_CREATOR_BIOGRAPHY_SQL = f"""
SELECT creator_id, b.key AS lang_code, {duck.scrub_unicode('b.value')} AS biography
FROM (SELECT e.id AS creator_id, unnest(map_entries(e.attributes.biography)) AS b
      FROM (SELECT {_ENTITY} AS e FROM creator_docs) WHERE {duck.not_blank('e.id')})
"""

BRIDGE_GROUP_ALTNAME_SQL = f"""
SELECT group_id, n.key AS lang_code, {duck.scrub_unicode('n.value')} AS alt_name
FROM (SELECT group_id, unnest(map_entries(m)) AS n
      FROM (SELECT e.id AS group_id, unnest(e.attributes.altNames) AS m
            FROM (SELECT {_ENTITY} AS e FROM group_docs) WHERE {duck.not_blank('e.id')}))
"""

BRIDGE_GROUP_LANGUAGE_SQL = f"""
SELECT e.id AS group_id, unnest(e.attributes.focusedLanguages) AS lang_code
FROM (SELECT {_ENTITY} AS e FROM group_docs) WHERE {duck.not_blank('e.id')}
"""

BRIDGE_ENTITY_RELATIONSHIP_SQL = f"""
SELECT owner_kind, owner_id, r.id AS related_id, r.type AS related_type FROM (
  SELECT 'creator' AS owner_kind, e.id AS owner_id, unnest(e.relationships) AS r
  FROM (SELECT {_ENTITY} AS e FROM creator_docs) WHERE {duck.not_blank('e.id')}
  UNION ALL
  SELECT 'cover', e.id, unnest(e.relationships)
  FROM (SELECT {_ENTITY} AS e FROM cover_docs) WHERE {duck.not_blank('e.id')}
  UNION ALL
  SELECT 'chapter', {duck.chapter_id()}, unnest(relationships)
  FROM chapter_docs WHERE {duck.not_blank('mangaId')}
  UNION ALL
  SELECT 'group', e.id, unnest(e.relationships)
  FROM (SELECT {_ENTITY} AS e FROM group_docs) WHERE {duck.not_blank('e.id')}
)
"""

BRIDGE_MANGA_DESCRIPTION_SQL = f"""
SELECT manga_id, d.key AS lang_code, {duck.scrub_unicode('d.value')} AS description
FROM (SELECT id AS manga_id, unnest(map_entries(attributes.description)) AS d
      FROM manga_docs WHERE {duck.not_blank('id')})
"""

BRIDGE_MANGA_LINKS_SQL = f"""
SELECT manga_id, l.key AS link_type, l.value AS url
FROM (SELECT id AS manga_id, unnest(map_entries(attributes.links)) AS l
      FROM manga_docs WHERE {duck.not_blank('id')})
"""

BRIDGE_MANGA_COVER_SQL = f"""
SELECT manga_id, r.id AS cover_id, {duck.iso('r.attributes.createdAt')} AS created_at,
       {duck.iso('r.attributes.updatedAt')} AS updated_at
FROM (SELECT id AS manga_id, unnest(relationships) AS r FROM manga_docs WHERE {duck.not_blank('id')})
WHERE r.type = 'cover_art'
"""

BRIDGE_MANGA_RELATIONSHIP_SQL = f"""
SELECT manga_id, r.id AS related_id, r.type AS related_type, r.related AS relation,
       {duck.iso('r.attributes.createdAt')} AS created_at, {duck.iso('r.attributes.updatedAt')} AS updated_at,
       r.attributes.version AS version, r.attributes.volume AS volume, r.attributes.name AS name,
       r.attributes.fileName AS file_name
FROM (SELECT id AS manga_id, unnest(relationships) AS r FROM manga_docs WHERE {duck.not_blank('id')})
"""

FACT_STATISTICS_COMMENTS_SQL = f"""
SELECT _id AS stat_id, statistics.comments.threadId AS thread_id,
       statistics.comments.repliesCount AS replies_count
FROM stat_snapshots
WHERE {duck.not_blank('_id')} AND {duck.not_blank('mangaId')} AND statistics IS NOT NULL
  AND statistics.comments IS NOT NULL
"""

FACT_MANGA_TRENDS_SQL = f"""
SELECT manga_id, snapshot_time, fetched_at, follows, rating_avg, rating_bayesian
FROM ({FACT_STATISTICS_SQL})
WHERE snapshot_time IS NOT NULL AND snapshot_time <> TIMESTAMP '1970-01-01 00:00:00'
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
WITH d AS ({DIM_MANGA_SQL}),
f AS (
  SELECT manga_id, title_en, title_ja,
         (manga_id IS NOT NULL)::INT + (title_en IS NOT NULL)::INT + (title_ja IS NOT NULL)::INT
         + (year IS NOT NULL)::INT + (status IS NOT NULL)::INT + (demographic IS NOT NULL)::INT
         + (content_rating IS NOT NULL)::INT + (original_language IS NOT NULL)::INT
         + (created_at IS NOT NULL)::INT + (updated_at IS NOT NULL)::INT + (is_locked IS NOT NULL)::INT
         + (last_chapter IS NOT NULL)::INT + (last_volume IS NOT NULL)::INT
         + (latest_uploaded_chapter IS NOT NULL)::INT + (version IS NOT NULL)::INT
         + (state IS NOT NULL)::INT + (chapter_numbers_reset_on_new_volume IS NOT NULL)::INT AS filled
  FROM d
)
SELECT 'lean' AS profile, count(*) AS rows_in, count(*) FILTER (WHERE manga_id IS NOT NULL) AS rows_kept,
       CAST(min(filled) FILTER (WHERE manga_id IS NOT NULL) AS INTEGER) AS min_filled FROM f
UNION ALL
SELECT 'wide', count(*),
       count(*) FILTER (WHERE manga_id IS NOT NULL AND title_en IS NOT NULL AND title_ja IS NOT NULL),
       CAST(min(filled) FILTER (WHERE manga_id IS NOT NULL AND title_en IS NOT NULL
                                  AND title_ja IS NOT NULL) AS INTEGER) FROM f
"""
