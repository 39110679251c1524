"""Jobs on releases over time: popularity at release, overlaps, yearly reach and pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tankobon.operators import releases
from tankobon.plans import duck
from tankobon.session import work_dir
from tankobon.sources.tables import load


def popularity_at_release(spark: SparkSession, root: str) -> DataFrame:
    return releases.popularity_at_release(load(spark, root, "chapter_docs"), load(spark, root, "stat_snapshots"))


def overlapping_serialisations(spark: SparkSession, root: str) -> DataFrame:
    return releases.overlapping_serialisations(load(spark, root, "chapter_docs"))


def add_release_days(chapters: DataFrame, table: str) -> None:
    """Add the sketches of newly landed chapters to a stored table; what it holds is not read."""
    releases.group_day_sketches(chapters).write.mode("append").parquet(table)


def group_yearly_reach(spark: SparkSession, root: str) -> DataFrame:
    """Titles per group and year up to each release day, from a stored table of daily sketches."""
    table = work_dir(spark, "group-day-sketches")
    add_release_days(load(spark, root, "chapter_docs"), table)
    return releases.group_reach(spark.read.parquet(table))


def release_hiatuses(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_hiatuses(load(spark, root, "chapter_docs"))


# ----------------------------------------------------------------------------- reference SQL

POPULARITY_AT_RELEASE_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT {duck.chapter_id()} AS chapter_id, mangaId AS manga_id, {duck.iso('attributes.publishAt')} AS publish_at
    FROM chapter_docs WHERE {duck.not_blank('mangaId')}
    QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY attributes.version DESC NULLS LAST, _id DESC) = 1)
  WHERE publish_at IS NOT NULL
), s AS (
  SELECT mangaId AS manga_id, _id, {duck.epoch('snapshotTime')} AS at, statistics.follows AS follows,
         statistics.rating.average AS avg_rating
  FROM stat_snapshots WHERE statistics IS NOT NULL AND {duck.not_blank('mangaId')}
)
SELECT chapter_id, c.manga_id, publish_at, s.at AS snapshot_at, follows, avg_rating
FROM c LEFT JOIN s ON s.manga_id = c.manga_id AND s.at <= publish_at AND s.at <> TIMESTAMP '1970-01-01'
QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY s.at DESC NULLS LAST, s._id DESC) = 1
"""

_GROUP_RELEASES = f"""
SELECT r.id AS group_id, manga_id, day
FROM (SELECT mangaId AS manga_id, CAST({duck.iso('attributes.publishAt')} AS DATE) AS day, unnest(relationships) AS r
      FROM chapter_docs WHERE {duck.not_blank('mangaId')})
WHERE r.type = 'scanlation_group' AND {duck.not_blank('r.id')} AND day IS NOT NULL
"""

OVERLAPPING_SERIALISATIONS_SQL = f"""
WITH p AS (SELECT group_id, manga_id, min(day) AS first_day, max(day) AS last_day FROM ({_GROUP_RELEASES}) GROUP BY ALL)
SELECT a.group_id, a.manga_id, a.first_day, a.last_day, count(b.manga_id) AS concurrent_titles
FROM p a LEFT JOIN p b ON a.group_id = b.group_id AND a.manga_id <> b.manga_id
                      AND b.first_day <= a.last_day AND b.last_day >= a.first_day
GROUP BY ALL
"""

RELEASE_HIATUSES_SQL = f"""
WITH t AS (SELECT max(CAST({duck.iso('fetched_at')} AS DATE)) AS today FROM chapter_docs),
d AS (SELECT DISTINCT mangaId AS manga_id, CAST({duck.iso('attributes.publishAt')} AS DATE) AS day
      FROM chapter_docs WHERE {duck.not_blank('mangaId')}),
g AS (SELECT manga_id, day, lead(day) OVER (PARTITION BY manga_id ORDER BY day) AS resumed_on, today FROM d, t WHERE day <= today),
u AS (SELECT manga_id, median(resumed_on - day) AS usual_gap FROM g WHERE resumed_on IS NOT NULL GROUP BY 1)
SELECT manga_id, day AS last_release, resumed_on, CAST(coalesce(resumed_on, today) - day AS INTEGER) AS days, usual_gap
FROM g JOIN u USING (manga_id) WHERE coalesce(resumed_on, today) - day > 3 * usual_gap
"""
