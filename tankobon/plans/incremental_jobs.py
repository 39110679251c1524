"""Jobs that plan collection work and keep stores current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.operators import incremental, star
from tankobon.plans import duck
from tankobon.sources.tables import load

WANTED_FIRST_ID = 1
WANTED_LAST_ID = 150000
# Chapters fetched before this instant count as already stored by the cursor job.
CURSOR_STORED_BEFORE = "2025-08-15T00:00:00Z"


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """Site ids in the wanted range without a stored crawl document (404 tombstones count)."""
    return incremental.pending_work(spark, load(spark, root, "endpoint_docs"), "manga_id",
                                    WANTED_FIRST_ID, WANTED_LAST_ID)


def assign_batches(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """The pending work list numbered into request batches of ``size``."""
    return incremental.assign_batches(pending_work(spark, root), "manga_id", size)


def incremental_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Chapters created after the stored high-water mark on (created_at, chapter_id)."""
    facts = (star.fact_chapters(load(spark, root, "chapter_docs"))
             .filter(F.col("created_at").isNotNull()))
    stored = facts.filter(F.col("fetched_at") < F.to_timestamp(F.lit(CURSOR_STORED_BEFORE)))
    fresh = incremental.incremental_cursor(facts, stored, "created_at", "chapter_id")
    return fresh.select("chapter_id", "created_at").distinct()


def merge_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The envelope store built from an empty store: first admitted document per id wins."""
    return incremental.envelope_store_first_wins(None, load(spark, root, "source_envelopes"))


def merge_replace_document(spark: SparkSession, root: str) -> DataFrame:
    """The latest document per id, even when the latest fetch failed."""
    return incremental.envelope_store_latest(load(spark, root, "source_envelopes"))


def classify_endpoint_results(spark: SparkSession, root: str) -> DataFrame:
    return incremental.classify_endpoint_results(load(spark, root, "endpoint_docs"))


def collection_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per collection phase, the ids still to fetch given what is stored."""
    return incremental.collection_resume_plan(*[load(spark, root, n) for n in (
        "manga_docs", "related_docs", "stat_snapshots", "chapter_docs",
        "creator_docs", "cover_docs", "group_docs")])


# ----------------------------------------------------------------------------- reference SQL

PENDING_WORK_SQL = f"""
SELECT range AS manga_id FROM range({WANTED_FIRST_ID}, {WANTED_LAST_ID + 1})
WHERE range NOT IN (SELECT manga_id FROM endpoint_docs WHERE manga_id IS NOT NULL)
"""

ASSIGN_BATCHES_SQL = f"""
SELECT manga_id, (k - 1) // 100 AS batch_no, CAST((k - 1) % 100 AS INTEGER) AS slot
FROM (SELECT manga_id, row_number() OVER (ORDER BY manga_id) AS k FROM ({PENDING_WORK_SQL}))
"""

_ENVELOPE_FACTS = f"""
SELECT _id, source, source_id, {duck.iso('fetched_at')} AS fetched_at, status, http.code AS http_code,
       CAST(coalesce(len(reviews), 0) AS INTEGER) AS review_count,
       CAST(coalesce(len(recommendations), 0) AS INTEGER) AS recommendation_count
FROM source_envelopes
"""

MERGE_INSERT_IF_ABSENT_SQL = f"""
SELECT _id, source, source_id, fetched_at, status, review_count, recommendation_count FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at ASC NULLS LAST, review_count DESC,
                               recommendation_count DESC, status, source, source_id) AS rn
  FROM ({_ENVELOPE_FACTS}) WHERE status IN ('ok', 'no_reviews')
) WHERE rn = 1
"""

MERGE_REPLACE_DOCUMENT_SQL = f"""
SELECT _id, source, source_id, fetched_at, status, http_code, review_count, recommendation_count FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC NULLS LAST, review_count DESC,
                               recommendation_count DESC, status DESC, http_code DESC,
                               source DESC, source_id DESC) AS rn
  FROM ({_ENVELOPE_FACTS})
) WHERE rn = 1
"""

INCREMENTAL_CURSOR_SQL = f"""
WITH f AS (
  SELECT {duck.chapter_id()} AS chapter_id, {duck.iso('attributes.createdAt')} AS created_at,
         {duck.iso('fetched_at')} AS fetched_at
  FROM chapter_docs WHERE {duck.not_blank('mangaId')}
), rows AS (SELECT * FROM f WHERE created_at IS NOT NULL),
mark AS (SELECT created_at, chapter_id FROM rows WHERE fetched_at < TIMESTAMP '2025-08-15 00:00:00'
         ORDER BY created_at DESC, chapter_id DESC LIMIT 1)
SELECT DISTINCT chapter_id, created_at FROM rows
WHERE NOT EXISTS (SELECT 1 FROM mark)
   OR created_at > (SELECT created_at FROM mark)
   OR (created_at = (SELECT created_at FROM mark) AND chapter_id > (SELECT chapter_id FROM mark))
"""

CLASSIFY_ENDPOINT_RESULTS_SQL = """
SELECT manga_id,
       CASE WHEN len(coalesce(map_keys(errors), [])) > 0 THEN 'partial_error'
            WHEN metadata IS NOT NULL OR coalesce(len(recommendations), 0) > 0
                 OR coalesce(len(reviews), 0) > 0 THEN 'ok' ELSE 'no_data' END AS status,
       (metadata IS NOT NULL OR coalesce(len(recommendations), 0) > 0
        OR coalesce(len(reviews), 0) > 0) AS has_data,
       list_sort(coalesce(map_keys(errors), [])) AS failed_endpoints,
       http.metadata AS metadata_code
FROM endpoint_docs
"""

COLLECTION_RESUME_PLAN_SQL = f"""
WITH titles AS (SELECT DISTINCT id AS entity_id FROM manga_docs WHERE {duck.not_blank('id')}),
rel AS (SELECT unnest(relationships) AS r FROM related_docs),
chr AS (SELECT unnest(relationships) AS r FROM chapter_docs),
ent AS (
  SELECT 'creators' AS phase, CASE WHEN data IS NOT NULL THEN data.id ELSE id END AS entity_id FROM creator_docs
  UNION ALL SELECT 'covers', CASE WHEN data IS NOT NULL THEN data.id ELSE id END FROM cover_docs
  UNION ALL SELECT 'groups', CASE WHEN data IS NOT NULL THEN data.id ELSE id END FROM group_docs
), wanted AS (
  SELECT 'related' AS phase, entity_id FROM titles
  UNION ALL SELECT 'statistics', entity_id FROM titles
  UNION ALL SELECT 'chapters', entity_id FROM titles
  UNION SELECT 'creators', r.id FROM rel WHERE r.type IN ('author', 'artist') AND {duck.not_blank('r.id')}
  UNION SELECT 'covers', r.id FROM rel WHERE r.type = 'cover_art' AND {duck.not_blank('r.id')}
  UNION SELECT 'groups', r.id FROM chr WHERE r.type = 'scanlation_group' AND {duck.not_blank('r.id')}
), stored AS (
  SELECT 'related' AS phase, _id AS entity_id FROM related_docs
  UNION ALL SELECT 'statistics', mangaId FROM stat_snapshots
  UNION ALL SELECT 'chapters', mangaId FROM chapter_docs
  UNION ALL SELECT phase, entity_id FROM ent
)
SELECT DISTINCT phase, entity_id FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.phase = w.phase AND s.entity_id = w.entity_id)
"""
