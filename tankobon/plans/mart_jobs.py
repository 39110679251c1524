"""Jobs that build the popularity mart, its aggregates and its data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.operators import catalog, cleaning, marts, quality, star
from tankobon.plans import duck
from tankobon.session import land, work_dir
from tankobon.sources.tables import load

# Reference SQL (DuckDB) for the flagship mart over the raw collections.
FACT_MANGA_POPULARITY_SQL = f"""
WITH titles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) AS rn
    FROM manga_docs WHERE {duck.not_blank('id')}
  ) WHERE rn = 1
), stats AS (
  SELECT mangaId AS manga_id,
         avg(statistics.rating.average) AS avg_rating,
         avg(statistics.rating.bayesian) AS avg_bayesian_rating,
         sum(statistics.follows) AS total_follows,
         avg(statistics.comments.repliesCount) AS avg_comments_replies
  FROM stat_snapshots
  WHERE statistics IS NOT NULL AND {duck.not_blank('mangaId')}
  GROUP BY 1
), ch AS (
  SELECT mangaId AS manga_id, {duck.chapter_id()} AS chapter_id,
         {duck.iso('attributes.publishAt')} AS publish_at
  FROM chapter_docs WHERE {duck.not_blank('mangaId')}
), cp AS (
  SELECT manga_id, count(DISTINCT chapter_id) AS num_chapters,
         min(publish_at) AS first_chapter_publish_date, max(publish_at) AS last_chapter_publish_date,
         date_diff('day', CAST(min(publish_at) AS DATE), CAST(max(publish_at) AS DATE))
           / count(DISTINCT chapter_id) AS avg_days_between_chapters
  FROM ch GROUP BY 1
), tg AS (
  SELECT t.id AS manga_id,
         string_agg(d.attributes.name['en'], ', ' ORDER BY d.attributes.name['en']) AS tags_list
  FROM (SELECT id, unnest(attributes.tags).id AS tag_id FROM titles) t
  LEFT JOIN tag_docs d ON d._id = t.tag_id
  WHERE t.tag_id IS NOT NULL AND t.tag_id <> ''
  GROUP BY 1
), rel AS (
  SELECT _id AS manga_id, count(DISTINCT r.id) AS num_related_manga,
         string_agg(r.related, ', ' ORDER BY r.related) AS related_types
  FROM (SELECT _id, unnest(relationships) AS r FROM related_docs) GROUP BY 1
)
SELECT t.id AS manga_id, t.attributes.title['en'] AS title_en,
       {duck.number('t.attributes.year')} AS year,
       t.attributes.status AS status, t.attributes.publicationDemographic AS demographic,
       t.attributes.contentRating AS content_rating, t.attributes.originalLanguage AS original_language,
       {duck.iso('t.attributes.createdAt')} AS manga_created_at,
       {duck.iso('t.attributes.updatedAt')} AS manga_updated_at,
       coalesce(s.avg_rating, 0) AS avg_rating, coalesce(s.avg_bayesian_rating, 0) AS avg_bayesian_rating,
       coalesce(s.total_follows, 0) AS total_follows, coalesce(s.avg_comments_replies, 0) AS avg_comments_replies,
       coalesce(cp.num_chapters, 0) AS num_chapters,
       cp.first_chapter_publish_date, cp.last_chapter_publish_date,
       coalesce(cp.avg_days_between_chapters, 0) AS avg_days_between_chapters,
       tg.tags_list, coalesce(rel.num_related_manga, 0) AS num_related_manga, rel.related_types
FROM titles t
LEFT JOIN stats s ON s.manga_id = t.id
LEFT JOIN cp ON cp.manga_id = t.id
LEFT JOIN tg ON tg.manga_id = t.id
LEFT JOIN rel ON rel.manga_id = t.id
"""

# Reference SQL: per-title measures over valid snapshots.
POPULARITY_METRICS_SQL = f"""
SELECT mangaId AS manga_id, avg(statistics.rating.average) AS avg_rating,
       avg(statistics.rating.bayesian) AS avg_bayesian_rating,
       sum(statistics.follows) AS total_follows,
       avg(statistics.comments.repliesCount) AS avg_comments_replies
FROM stat_snapshots
WHERE {duck.not_blank('_id')} AND {duck.not_blank('mangaId')} AND statistics IS NOT NULL
GROUP BY 1
"""

# Reference SQL: chapter cadence per title.
CHAPTER_PATTERNS_SQL = f"""
WITH ch AS (
  SELECT mangaId AS manga_id, {duck.chapter_id()} AS chapter_id,
         {duck.iso('attributes.publishAt')} AS publish_at
  FROM chapter_docs WHERE {duck.not_blank('mangaId')}
)
SELECT manga_id, count(DISTINCT chapter_id) AS num_chapters,
       min(publish_at) AS first_chapter_publish_date, max(publish_at) AS last_chapter_publish_date,
       date_diff('day', CAST(min(publish_at) AS DATE), CAST(max(publish_at) AS DATE))
         / count(DISTINCT chapter_id) AS avg_days_between_chapters
FROM ch GROUP BY 1
"""

# Reference SQL: English tag names per current title document.
TAGS_AGGREGATED_SQL = f"""
WITH titles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) AS rn
    FROM manga_docs WHERE {duck.not_blank('id')}
  ) WHERE rn = 1
), links AS (
  SELECT id AS manga_id, unnest(attributes.tags).id AS tag_id FROM titles
)
SELECT l.manga_id, string_agg(d.attributes.name['en'], ', ' ORDER BY d.attributes.name['en']) AS tags_list
FROM links l LEFT JOIN tag_docs d ON d._id = l.tag_id
WHERE l.tag_id IS NOT NULL AND l.tag_id <> ''
GROUP BY 1
"""

# Reference SQL: related entities and relation types per title.
RELATED_SERIES_SQL = """
SELECT _id AS manga_id, count(DISTINCT r.id) AS num_related_manga,
       string_agg(r.related, ', ' ORDER BY r.related) AS related_types
FROM (SELECT _id, unnest(relationships) AS r FROM related_docs) GROUP BY 1
"""

# Reference SQL: the mart's four data tests.
MART_DATA_TESTS_SQL = f"""
WITH mart AS ({FACT_MANGA_POPULARITY_SQL})
SELECT 'not_null' AS test_name, 'manga_id' AS column_name,
       count(*) FILTER (WHERE manga_id IS NULL) AS violations,
       count(*) FILTER (WHERE manga_id IS NULL) = 0 AS passed FROM mart
UNION ALL
SELECT 'unique', 'manga_id', coalesce(sum(n), 0), coalesce(sum(n), 0) = 0
FROM (SELECT count(*) AS n FROM mart WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)
UNION ALL
SELECT 'accepted_range', 'avg_rating', count(*) FILTER (WHERE avg_rating < 0 OR avg_rating > 10),
       count(*) FILTER (WHERE avg_rating < 0 OR avg_rating > 10) = 0 FROM mart
UNION ALL
SELECT 'accepted_values', 'status',
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('ongoing', 'completed', 'hiatus', 'cancelled')),
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('ongoing', 'completed', 'hiatus', 'cancelled')) = 0
FROM mart
"""

# Reference SQL: distinct title-tag links flagged when the tag exists.
LINK_KNOWN_TAGS_SQL = f"""
SELECT DISTINCT l.manga_id, l.tag_id, l.tag_id IN (SELECT _id FROM tag_docs) AS known
FROM (SELECT id AS manga_id, unnest(attributes.tags).id AS tag_id
      FROM manga_docs WHERE {duck.not_blank('id')}) l
WHERE l.tag_id IS NOT NULL AND l.tag_id <> ''
"""

# Reference SQL: credits with roles joined author first.
MERGE_CREATOR_ROLES_SQL = f"""
SELECT creator_id, manga_id,
       CASE WHEN bool_or(role = 'author') AND bool_or(role = 'artist') THEN 'author,artist'
            WHEN bool_or(role = 'author') THEN 'author' ELSE 'artist' END AS role
FROM (SELECT id AS manga_id, r.id AS creator_id, r.type AS role
      FROM (SELECT id, unnest(relationships) AS r FROM manga_docs WHERE {duck.not_blank('id')}))
WHERE role IN ('author', 'artist') AND creator_id IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL: ratings outside 0..10.
CHECK_ACCEPTED_RANGE_SQL = f"""
WITH f AS (SELECT _id AS stat_id, statistics.rating.average AS rating_avg,
                  statistics.rating.bayesian AS rating_bayesian
           FROM stat_snapshots
           WHERE {duck.not_blank('_id')} AND {duck.not_blank('mangaId')} AND statistics IS NOT NULL)
SELECT stat_id, 'rating_avg' AS column_name, rating_avg AS value FROM f WHERE rating_avg < 0 OR rating_avg > 10
UNION ALL
SELECT stat_id, 'rating_bayesian', rating_bayesian FROM f WHERE rating_bayesian < 0 OR rating_bayesian > 10
"""

# Reference SQL: key values that occur more than once.
CHECK_UNIQUE_SQL = f"""
SELECT 'fact_chapters' AS table_name, 'chapter_id' AS column_name, {duck.chapter_id()} AS value,
       count(*) AS occurrences
FROM chapter_docs WHERE {duck.not_blank('mangaId')} GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_tag', 'tag_id', _id, count(*) FROM tag_docs WHERE _id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'video_docs', 'video_id', video_id, count(*) FROM video_docs WHERE video_id IS NOT NULL
GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'endpoint_docs', 'manga_id', CAST(manga_id AS VARCHAR), count(*) FROM endpoint_docs
WHERE manga_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""


def _mart_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return tuple(load(spark, root, n) for n in
                 ("manga_docs", "stat_snapshots", "chapter_docs", "tag_docs", "related_docs"))


def fact_manga_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The popularity mart computed lazily from the documents."""
    return marts.fact_manga_popularity(*_mart_inputs(spark, root))


def popularity_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marts.popularity_metrics(load(spark, root, "stat_snapshots"))


def chapter_patterns(spark: SparkSession, root: str) -> DataFrame:
    return marts.chapter_patterns(load(spark, root, "chapter_docs"))


def tags_aggregated(spark: SparkSession, root: str) -> DataFrame:
    return (marts.tags_aggregated(load(spark, root, "manga_docs"), load(spark, root, "tag_docs")))


def related_series(spark: SparkSession, root: str) -> DataFrame:
    return marts.related_series(load(spark, root, "related_docs"))


def build_popularity_mart(spark: SparkSession, docs: dict[str, DataFrame], out: str) -> dict:
    """Documents to mart as one job, landing every intermediate once.

    Writes ``rejects`` (counts per collection and reason), the lean star
    tables, the mart as a full refresh, and the violating rows of each failing
    data test under ``out``.  The mart reads chapters, tags and related edges
    from the star tables just written.  Returns the paths written.
    """
    paths = {}
    cleaning.reject_counts(docs).write.mode("overwrite").parquet(f"{out}/rejects")
    paths["rejects"] = f"{out}/rejects"
    for name, df in star.star_tables(docs, "lean").items():
        df.write.mode("overwrite").parquet(f"{out}/star/{name}")
        paths[name] = f"{out}/star/{name}"
    stored = [spark.read.parquet(paths[n]) for n in ("fact_chapters", "dim_tag", "bridge_manga_related")]
    mart = marts.popularity_mart(docs["manga_docs"], docs["stat_snapshots"], *stored)
    mart.write.mode("overwrite").parquet(f"{out}/fact_manga_popularity")
    paths["fact_manga_popularity"] = f"{out}/fact_manga_popularity"
    landed = spark.read.parquet(f"{out}/fact_manga_popularity")
    quality.run_mart_tests(landed, f"{out}/tests").write.mode("overwrite").parquet(f"{out}/tests/report")
    paths["tests"] = f"{out}/tests"
    return paths


def popularity_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole documents-to-mart job and return the published mart."""
    from tankobon.sources.schemas import CATALOG_COLLECTIONS
    docs = {n: load(spark, root, n) for n in CATALOG_COLLECTIONS}
    out = work_dir(spark, "popularity-mart")
    paths = build_popularity_mart(spark, docs, out)
    return spark.read.parquet(paths["fact_manga_popularity"])


def mart_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The mart's four declared tests; offending rows are kept next to the report."""
    mart = fact_manga_popularity(spark, root)
    out = work_dir(spark, "mart-tests")
    mart.write.mode("overwrite").parquet(f"{out}/mart")
    landed = spark.read.parquet(f"{out}/mart")
    return quality.run_mart_tests(landed, f"{out}/violations")


def catalog_title_record(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_title_record(load(spark, root, "manga_docs"),
                                        load(spark, root, "cover_docs"),
                                        load(spark, root, "stat_snapshots"))


def link_known_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct title-tag links flagged ``known``.

    The known links are written as the link table and the unknown ones as a
    report next to it; the result reads both back.
    """
    known, unknown = catalog.link_known_tags(load(spark, root, "manga_docs"),
                                             load(spark, root, "tag_docs"))
    out = work_dir(spark, "tag-links")
    known.write.mode("overwrite").parquet(f"{out}/known")
    unknown.write.mode("overwrite").parquet(f"{out}/unknown")
    return (spark.read.parquet(f"{out}/known").withColumn("known", F.lit(True))
            .unionByName(spark.read.parquet(f"{out}/unknown").withColumn("known", F.lit(False))))


def catalog_child_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_child_rows(load(spark, root, "manga_docs"),
                                      load(spark, root, "creator_docs"))


def referenced_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    return catalog.referenced_entity_ids(load(spark, root, "related_docs"),
                                         load(spark, root, "chapter_docs"))


def merge_creator_roles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.merge_creator_roles(load(spark, root, "manga_docs"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL keys in the chapter, group-link and related tables.

    The violating rows of each check are written next to the summary.
    """
    chapters = load(spark, root, "chapter_docs")
    facts = star.fact_chapters(chapters)
    checks = [
        ("fact_chapters", "chapter_id", facts),
        ("fact_chapters", "manga_id", facts),
        ("bridge_chapter_group", "group_id", star.bridge_chapter_group(chapters)),
        ("bridge_manga_related", "entity_id",
         star.bridge_manga_related(load(spark, root, "related_docs"))),
    ]
    out = work_dir(spark, "not-null")
    report = None
    for table, col, df in checks:
        path = f"{out}/{table}/{col}"
        quality.not_null_violations(df, col).write.mode("overwrite").parquet(path)
        part = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "violations", (F.col("violations") == 0).alias("passed")))
        report = part if report is None else report.unionByName(part)
    return report


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once in the chapter, tag, video and crawl tables."""
    checks = [
        ("fact_chapters", "chapter_id", star.fact_chapters(load(spark, root, "chapter_docs"))),
        ("dim_tag", "tag_id", star.dim_tag(load(spark, root, "tag_docs"))),
        ("video_docs", "video_id", load(spark, root, "video_docs")),
        ("endpoint_docs", "manga_id", load(spark, root, "endpoint_docs")),
    ]
    out = None
    for table, col, df in checks:
        part = (quality.unique_violations(df, col)
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "value", "occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Ratings outside 0..10 (bounds allowed, NULL never a violation)."""
    facts = star.fact_statistics(load(spark, root, "stat_snapshots"))
    parts = [quality.range_violations(facts, c, 0, 10)
             .select("stat_id", F.lit(c).alias("column_name"), F.col(c).alias("value"))
             for c in ("rating_avg", "rating_bayesian")]
    return parts[0].unionByName(parts[1])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Title statuses outside the four accepted values, case-sensitive."""
    dim = star.dim_manga(load(spark, root, "manga_docs"))
    return (quality.accepted_values_violations(dim, "status", quality.ACCEPTED_STATUSES)
            .select("manga_id", "status").distinct())


_ENTITY = ("CASE WHEN data IS NOT NULL THEN data ELSE {'id': id, 'type': type, "
           "'relationships': relationships, 'attributes': attributes} END")

CATALOG_TITLE_RECORD_SQL = f"""
WITH titles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) AS rn
    FROM manga_docs WHERE {duck.not_blank('id')}
  ) WHERE rn = 1
), covers AS (
  SELECT cover_id, file_name FROM (
    SELECT e.id AS cover_id, e.attributes.fileName AS file_name,
           row_number() OVER (PARTITION BY e.id ORDER BY {duck.iso('fetched_at')} DESC NULLS LAST, _id DESC) AS rn
    FROM (SELECT _id, fetched_at, {_ENTITY} AS e FROM cover_docs) WHERE {duck.not_blank('e.id')}
  ) WHERE rn = 1
), scores AS (
  SELECT mangaId AS manga_id, avg(statistics.rating.average) AS avg_score FROM stat_snapshots
  WHERE statistics IS NOT NULL AND mangaId IS NOT NULL GROUP BY 1
)
SELECT t.id AS manga_id,
       CASE WHEN map_contains(t.attributes.title, 'en') THEN t.attributes.title['en']
            ELSE coalesce(map_values(t.attributes.title)[1], '') END AS title,
       CASE WHEN map_contains(t.attributes.description, 'en') THEN t.attributes.description['en']
            ELSE coalesce(map_values(t.attributes.description)[1], '') END AS description,
       {duck.number('t.attributes.year')} AS year, c.file_name AS cover_file_name, s.avg_score
FROM titles t
LEFT JOIN covers c ON c.cover_id = list_filter(t.relationships, lambda r: r.type = 'cover_art')[1].id
LEFT JOIN scores s ON s.manga_id = t.id
"""

CATALOG_CHILD_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'language' AS kind, id AS parent_id, unnest(attributes.availableTranslatedLanguages) AS name,
         CAST(NULL AS VARCHAR) AS url
  FROM manga_docs WHERE {duck.not_blank('id')}
  UNION ALL
  SELECT 'social', creator_id, s.key, s.value
  FROM (SELECT e.id AS creator_id, unnest(map_entries(e.attributes.social)) AS s
        FROM (SELECT {_ENTITY} AS e FROM creator_docs) WHERE {duck.not_blank('e.id')})
) WHERE name IS NOT NULL AND (kind = 'language' OR url IS NOT NULL)
"""

REFERENCED_ENTITY_IDS_SQL = f"""
SELECT DISTINCT kind, entity_id FROM (
  SELECT CASE WHEN r.type IN ('author', 'artist') THEN 'creator' WHEN r.type = 'cover_art' THEN 'cover'
              WHEN r.type = 'scanlation_group' THEN 'group' END AS kind, r.id AS entity_id
  FROM (SELECT unnest(relationships) AS r FROM related_docs)
  UNION ALL
  SELECT 'group', r.id FROM (SELECT unnest(relationships) AS r FROM chapter_docs)
  WHERE r.type = 'scanlation_group'
) WHERE kind IS NOT NULL AND {duck.not_blank('entity_id')}
"""

CHECK_NOT_NULL_SQL = f"""
WITH f AS (SELECT {duck.chapter_id()} AS chapter_id, mangaId AS manga_id FROM chapter_docs
           WHERE {duck.not_blank('mangaId')}),
g AS (SELECT r.id AS group_id FROM (SELECT unnest(relationships) AS r FROM chapter_docs
                                    WHERE {duck.not_blank('mangaId')})
      WHERE r.type = 'scanlation_group' AND r.id IS NOT NULL AND r.id <> ''),
rel AS (SELECT r.id AS entity_id FROM (SELECT unnest(relationships) AS r FROM related_docs))
SELECT 'fact_chapters' AS table_name, 'chapter_id' AS column_name,
       count(*) FILTER (WHERE chapter_id IS NULL) AS violations,
       count(*) FILTER (WHERE chapter_id IS NULL) = 0 AS passed FROM f
UNION ALL SELECT 'fact_chapters', 'manga_id', count(*) FILTER (WHERE manga_id IS NULL),
       count(*) FILTER (WHERE manga_id IS NULL) = 0 FROM f
UNION ALL SELECT 'bridge_chapter_group', 'group_id', count(*) FILTER (WHERE group_id IS NULL),
       count(*) FILTER (WHERE group_id IS NULL) = 0 FROM g
UNION ALL SELECT 'bridge_manga_related', 'entity_id', count(*) FILTER (WHERE entity_id IS NULL),
       count(*) FILTER (WHERE entity_id IS NULL) = 0 FROM rel
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT DISTINCT id AS manga_id, {duck.scrub_unicode('attributes.status')} AS status
FROM manga_docs
WHERE {duck.not_blank('id')} AND attributes.status IS NOT NULL
  AND {duck.scrub_unicode('attributes.status')} NOT IN ('ongoing', 'completed', 'hiatus', 'cancelled')
"""


def group_release_activity(spark: SparkSession, root: str) -> DataFrame:
    """Chapters, titles and languages per scanlation group and month of publication."""
    return marts.group_release_activity(load(spark, root, "chapter_docs"))


def title_follow_growth(spark: SparkSession, root: str) -> DataFrame:
    """Follows at the first and last dated snapshot of each title, and the growth."""
    return marts.title_follow_growth(load(spark, root, "stat_snapshots"))


GROUP_RELEASE_ACTIVITY_SQL = f"""
WITH facts AS (
  SELECT DISTINCT {duck.chapter_id()} AS chapter_id, mangaId AS manga_id,
         attributes.translatedLanguage AS translated_language,
         strftime({duck.iso('attributes.publishAt')}, '%Y-%m') AS month
  FROM chapter_docs WHERE {duck.not_blank('mangaId')} AND {duck.iso('attributes.publishAt')} IS NOT NULL
), edges AS (
  SELECT DISTINCT chapter_id, r.id AS group_id
  FROM (SELECT {duck.chapter_id()} AS chapter_id, unnest(relationships) AS r
        FROM chapter_docs WHERE {duck.not_blank('mangaId')})
  WHERE r.type = 'scanlation_group' AND r.id IS NOT NULL AND r.id <> ''
)
SELECT group_id, month, count(DISTINCT chapter_id) AS chapters, count(DISTINCT manga_id) AS titles,
       list_sort(list_distinct(list(translated_language))) AS languages
FROM edges JOIN facts USING (chapter_id)
GROUP BY 1, 2
"""

TITLE_FOLLOW_GROWTH_SQL = f"""
WITH f AS (
  SELECT _id AS stat_id, mangaId AS manga_id, {duck.epoch('snapshotTime')} AS snapshot_time,
         statistics.follows AS follows
  FROM stat_snapshots
  WHERE {duck.not_blank('_id')} AND {duck.not_blank('mangaId')} AND statistics IS NOT NULL
), d AS (SELECT * FROM f WHERE snapshot_time IS NOT NULL AND follows IS NOT NULL)
SELECT manga_id, count(*) AS snapshots, min(snapshot_time) AS first_snapshot,
       max(snapshot_time) AS last_snapshot,
       arg_min(follows, (snapshot_time, stat_id)) AS first_follows,
       arg_max(follows, (snapshot_time, stat_id)) AS last_follows,
       arg_max(follows, (snapshot_time, stat_id)) - arg_min(follows, (snapshot_time, stat_id)) AS follow_growth
FROM d GROUP BY 1
"""


def chapter_translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each title's chapter numbers available per translated language."""
    return marts.chapter_translation_coverage(load(spark, root, "chapter_docs"))


CHAPTER_TRANSLATION_COVERAGE_SQL = f"""
WITH f AS (SELECT mangaId AS manga_id, attributes.translatedLanguage AS translated_language,
                  attributes.chapter AS chapter
           FROM chapter_docs WHERE {duck.not_blank('mangaId')} AND attributes.chapter IS NOT NULL),
t AS (SELECT manga_id, count(DISTINCT chapter) AS total_chapters FROM f GROUP BY 1),
l AS (SELECT manga_id, translated_language, count(DISTINCT chapter) AS chapters FROM f
      WHERE translated_language IS NOT NULL GROUP BY 1, 2)
SELECT l.manga_id, l.translated_language, l.chapters, t.total_chapters,
       l.chapters / t.total_chapters AS coverage
FROM l JOIN t USING (manga_id)
"""


def popularity_cube(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures of the catalog with all subtotals, written as a mart table."""
    return land(marts.popularity_cube(load(spark, root, "manga_docs"), load(spark, root, "stat_snapshots")), "popularity-cube")


_TOTALS = "nullif(avg_rating, 0) AS rating, status, demographic, content_rating, original_language"
_LEVEL = ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in marts.CUBE_DIMENSIONS)
POPULARITY_CUBE_SQL = f"""
WITH mart AS ({FACT_MANGA_POPULARITY_SQL}), current AS (
  SELECT id, relationships FROM manga_docs WHERE {duck.not_blank('id')}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) = 1
), t AS (
  SELECT total_follows, {_TOTALS}, list_transform(list_filter(relationships,
         lambda r: r.type IN ('author', 'artist') AND {duck.not_blank('r.id')}), lambda r: r.id) AS people
  FROM mart JOIN current ON id = manga_id
)
SELECT concat_ws(',', {_LEVEL}) AS level, status, demographic, content_rating, original_language,
       count(*) AS titles, CAST(sum(total_follows) AS BIGINT) AS total_follows, avg(rating) AS avg_rating,
       coalesce(len(list_distinct(flatten(list(people)))), 0) AS creators
FROM t GROUP BY CUBE (status, demographic, content_rating, original_language)
HAVING count(*) > 0
"""


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Links between collections whose target document is missing, per kind of link."""
    return quality.relationship_violations({n: load(spark, root, n) for n in (
        "manga_docs", "related_docs", "chapter_docs", "stat_snapshots", "video_docs",
        "creator_docs", "cover_docs", "group_docs", "tag_docs")})


CHECK_RELATIONSHIPS_SQL = f"""
WITH related AS (SELECT unnest(relationships) AS r FROM related_docs), l AS (
  SELECT 'chapter_title' AS link, mangaId AS id, id IN (SELECT id FROM manga_docs WHERE id IS NOT NULL) AS found
  FROM (SELECT mangaId, mangaId AS id FROM chapter_docs)
  UNION ALL SELECT 'statistics_title', mangaId, mangaId IN (SELECT id FROM manga_docs WHERE id IS NOT NULL) FROM stat_snapshots
  UNION ALL SELECT 'video_title', v, v IN (SELECT id FROM manga_docs WHERE id IS NOT NULL)
  FROM (SELECT unnest(manga_ids) AS v FROM video_docs)
  UNION ALL SELECT 'related_title', r.id, r.id IN (SELECT id FROM manga_docs WHERE id IS NOT NULL) FROM related WHERE r.type = 'manga'
  UNION ALL SELECT 'creator', r.id, r.id IN (SELECT coalesce(data.id, id) FROM creator_docs WHERE coalesce(data.id, id) IS NOT NULL)
  FROM related WHERE r.type IN ('author', 'artist')
  UNION ALL SELECT 'cover', r.id, r.id IN (SELECT coalesce(data.id, id) FROM cover_docs WHERE coalesce(data.id, id) IS NOT NULL)
  FROM related WHERE r.type = 'cover_art'
  UNION ALL SELECT 'group', r.id, r.id IN (SELECT coalesce(data.id, id) FROM group_docs WHERE coalesce(data.id, id) IS NOT NULL)
  FROM (SELECT unnest(relationships) AS r FROM chapter_docs) WHERE r.type = 'scanlation_group'
  UNION ALL SELECT 'tag', t.id, t.id IN (SELECT _id FROM tag_docs) FROM (SELECT unnest(attributes.tags) AS t FROM manga_docs)
), kinds(link) AS (VALUES ('chapter_title'), ('statistics_title'), ('video_title'), ('related_title'),
                          ('creator'), ('cover'), ('group'), ('tag'))
SELECT link, count(id) AS links, count(id) FILTER (NOT found) AS dangling, count(DISTINCT id) FILTER (NOT found) AS missing_ids
FROM kinds LEFT JOIN (SELECT * FROM l WHERE {duck.not_blank('id')}) USING (link) GROUP BY link
"""
