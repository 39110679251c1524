"""Jobs on titles as a whole: rankings, series, history, site scorecards and chapter feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tankobon.operators import linkage, reviews, titles
from tankobon.plans import duck
from tankobon.session import land
from tankobon.sources.tables import load


def title_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_popularity_rank(load(spark, root, "manga_docs"), load(spark, root, "stat_snapshots"))


def trending_titles_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The weekly trending mart, written as a table."""
    return land(titles.trending_titles_weekly(load(spark, root, "stat_snapshots")), "trending-titles")


def sequel_series_groups(spark: SparkSession, root: str) -> DataFrame:
    return titles.sequel_series_groups(load(spark, root, "related_docs"))


def title_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The change history of all titles, written as a table."""
    return land(titles.title_change_history(load(spark, root, "manga_docs")), "title-history")


def title_site_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_site_scorecard(load(spark, root, "manga_docs"), load(spark, root, "source_envelopes"))


def unified_site_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews of all sites in one schema, written as a table."""
    return land(reviews.unified_site_reviews(*[load(spark, root, n) for n in
                                               ("source_envelopes", "endpoint_docs", "manga_docs")]), "site-reviews")


def match_unlinked_titles(spark: SparkSession, root: str) -> DataFrame:
    """Proposed links to review sites for titles without one, written as a table.

    Beside it stands a report of how well links that were known and hidden for
    a trial are found again.
    """
    known, envelopes = land(linkage.site_ids(load(spark, root, "manga_docs")), "site-ids"), load(spark, root, "source_envelopes")
    land(linkage.trial(known, envelopes), "linkage-trial")
    return land(linkage.match_unlinked_titles(known, envelopes), "proposed-links")


def chapter_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """New chapters from landed chapter lists.

    They are written as an addition to the stored chapters, next to a report of
    the titles whose list broke off at a failed or unreadable page.
    """
    chapters, broken = titles.chapter_feed(load(spark, root, "source_pages"), load(spark, root, "chapter_docs"))
    land(broken, "broken-chapter-lists")
    return land(chapters, "new-chapters")


# ----------------------------------------------------------------------------- reference SQL

UNIFIED_SITE_REVIEWS_SQL = f"""
WITH given AS (
  SELECT source, source_id, fetched_at, r.reviewId AS review_id, r.author AS author, r.score AS score, r.text AS text
  FROM (SELECT source, source_id, fetched_at, unnest(reviews) AS r FROM source_envelopes)
  UNION ALL
  SELECT 'mal', CAST(manga_id AS VARCHAR), fetched_at, r ->> '$.mal_id', r ->> '$.user.username', r ->> '$.score', r ->> '$.review'
  FROM (SELECT manga_id, fetched_at, unnest(reviews) AS r FROM endpoint_docs)
  WHERE CASE WHEN json_valid(r) THEN json_type(r) = 'OBJECT' ELSE false END
), v AS (
  SELECT source, source_id, {duck.iso('fetched_at')} AS seen_at, CASE WHEN {duck.not_blank('review_id')} THEN review_id END AS review_id,
         CASE WHEN {duck.not_blank('author')} THEN author END AS author, text,
         CASE WHEN regexp_matches(score, '{duck.DECIMAL_PATTERN}') AND isfinite(try_cast(trim(score) AS DOUBLE))
              THEN try_cast(trim(score) AS DOUBLE) END AS score
  FROM given WHERE {duck.not_blank('text')}
), latest AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY source, source_id, review_id, CASE WHEN review_id IS NULL THEN author END, CASE WHEN review_id IS NULL THEN text END
    ORDER BY seen_at DESC NULLS LAST, text DESC, author DESC NULLS LAST, score DESC NULLS LAST) = 1
), titles AS (
  SELECT * FROM manga_docs WHERE {duck.not_blank('id')}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) = 1
), sites(key, source) AS (VALUES ('mal', 'mal'), ('al', 'anilist'), ('ap', 'animeplanet'), ('mu', 'mangaupdates')),
linked AS (
  SELECT source, coalesce(links[key], attributes.links[key]) AS source_id, min(id) AS manga_id FROM titles, sites GROUP BY 1, 2
)
SELECT source, source_id, review_id, author, score, text, manga_id FROM latest LEFT JOIN linked USING (source, source_id)
"""

TITLE_POPULARITY_RANK_SQL = """
WITH t AS (
  SELECT id AS manga_id, attributes.publicationDemographic AS demographic FROM manga_docs WHERE trim(id) <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY attributes.version DESC NULLS LAST, _id DESC) = 1
), f AS (SELECT mangaId AS manga_id, sum(statistics.follows) AS follows FROM stat_snapshots GROUP BY 1)
SELECT manga_id, demographic, CAST(coalesce(follows, 0) AS BIGINT) AS total_follows,
       CAST(row_number() OVER (PARTITION BY demographic ORDER BY coalesce(follows, 0) DESC, manga_id) AS INTEGER) AS rank
FROM t LEFT JOIN f USING (manga_id)
"""

SEQUEL_SERIES_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT _id AS a, r.id AS b FROM (SELECT _id, unnest(relationships) AS r FROM related_docs)
  WHERE r.type = 'manga' AND r.related IN ('sequel', 'prequel') AND trim(r.id) <> ''
), e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
reached AS (SELECT a, a AS b FROM e UNION SELECT reached.a, e.b FROM reached JOIN e ON reached.b = e.a)
SELECT a AS manga_id, min(b) AS series_id, count(*) AS series_size FROM reached GROUP BY a
"""

TRENDING_TITLES_WEEKLY_SQL = """
WITH s AS (
  SELECT mangaId AS manga_id, statistics.follows AS follows, TRY_CAST(snapshotTime AS DOUBLE) AS t FROM stat_snapshots
  WHERE trim(mangaId) <> '' AND statistics.follows IS NOT NULL
), w AS (
  SELECT CAST(date_trunc('week', make_timestamp(CAST(t * 1000000 AS BIGINT))) AS DATE) AS week_start, manga_id, follows
  FROM s WHERE t <> 0 AND NOT isnan(t)
  QUALIFY row_number() OVER (PARTITION BY week_start, manga_id ORDER BY t DESC, follows DESC) = 1
), g AS (SELECT *, follows - lag(follows) OVER (PARTITION BY manga_id ORDER BY week_start) AS gain FROM w)
SELECT week_start, manga_id, follows, gain,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, manga_id) AS INTEGER) AS rank
FROM g WHERE gain IS NOT NULL
"""
