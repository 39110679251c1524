"""Jobs over landed pages and crawl documents: extraction, envelopes, videos and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.functions.language import snippet_language, title_language
from tankobon.functions.views import view_count
from tankobon.operators import extract, influence, incremental, sites, videos
from tankobon.operators.ordering import last_by
from tankobon.session import land, work_dir
from tankobon.sources.tables import load


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "landed_pages")


# ----------------------------------------------------------------------------- extraction

def extract_ranking_ids(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_ranking_ids(_pages(spark, root))


def extract_labeled_info(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_labeled_info(_pages(spark, root))


def extract_title_overview(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_title_overview(_pages(spark, root))


def extract_scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_scored_reviews(_pages(spark, root))


def expand_review_reactions(spark: SparkSession, root: str) -> DataFrame:
    return extract.expand_review_reactions(extract.scored_review_rows(_pages(spark, root)))


def extract_comments(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_comments(_pages(spark, root))


def extract_jsonld_reviews(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_jsonld_reviews(_pages(spark, root))


def extract_id_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_id_recommendations(_pages(spark, root))


def extract_series_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Series recommended on landed series pages (repeats kept, no cap)."""
    return extract.extract_series_recommendations(_pages(spark, root))


def extract_slug_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_slug_recommendations(_pages(spark, root))


def extract_rated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with score and date from the structured data of review pages."""
    return extract.extract_rated_reviews(load(spark, root, "source_pages"))


def extract_attributed_comments(spark: SparkSession, root: str) -> DataFrame:
    """Series comments with their commenter and date."""
    return extract.extract_attributed_comments(load(spark, root, "source_pages"))


def extract_anime_info(spark: SparkSession, root: str) -> DataFrame:
    """Information panels of landed animation pages."""
    return extract.extract_anime_info(load(spark, root, "source_pages"))


def normalize_video_text(spark: SparkSession, root: str) -> DataFrame:
    """All comments and the whole transcript of every stored video text."""
    return videos.normalize_video_text(load(spark, root, "video_texts"))


def unreadable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Site pages that the parsers cannot read, with the reason."""
    return extract.unreadable_pages(_pages(spark, root))


def extract_embedded_json(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_embedded_json(_pages(spark, root))


def extract_videos(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_videos(_pages(spark, root))


def extract_video_ids(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_video_ids(_pages(spark, root))


def extract_url_keys(spark: SparkSession, root: str) -> DataFrame:
    return sites.extract_url_keys(_pages(spark, root))


def flag_blocked_pages(spark: SparkSession, root: str) -> DataFrame:
    return sites.flag_blocked_pages(_pages(spark, root))


def chapter_pages(spark: SparkSession, root: str) -> DataFrame:
    return sites.chapter_pages(_pages(spark, root))


def flatten_graphql_media(spark: SparkSession, root: str) -> DataFrame:
    return sites.flatten_graphql_media(_pages(spark, root))


# ----------------------------------------------------------------------------- page merges

REVIEW_PAGE_SIZE = 20
REVIEW_MAX_PAGES = 3


def review_page_counts(pages: DataFrame) -> DataFrame:
    """Latest fetch of each review page with its HTTP code and number of extracted reviews."""
    rp = (pages.filter((F.col("source") == "mal") & (F.col("page_type") == "reviews"))
          .select("source_id", "page_no", "fetched_at", "http_code"))
    latest = (rp.groupBy("source_id", "page_no")
              .agg(F.max_by(F.struct("fetched_at", "http_code"),
                            F.struct("fetched_at", "http_code")).alias("p"))
              .select("source_id", "page_no", "p.fetched_at", "p.http_code"))
    # Only the latest fetch of the pages that can count is parsed.
    wanted = latest.filter(F.col("page_no") <= REVIEW_MAX_PAGES).select("source_id", "page_no", "fetched_at")
    counts = (extract.extract_scored_reviews(pages.join(wanted, ["source_id", "page_no", "fetched_at"], "left_semi"))
              .groupBy("source_id", "page_no", "fetched_at")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return (latest.join(counts, ["source_id", "page_no", "fetched_at"], "left")
            .select("source_id", "page_no", "http_code",
                    F.coalesce("reviews", F.lit(0)).alias("reviews")))


def assemble_paged_results(spark: SparkSession, root: str) -> DataFrame:
    """Review pages concatenated per title up to the first short, empty or failed page."""
    return sites.assemble_paged_results(review_page_counts(_pages(spark, root)),
                                        REVIEW_PAGE_SIZE, REVIEW_MAX_PAGES)


def merge_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment history per series built page by page from an empty store."""
    c = extract.extract_comments(_pages(spark, root)).filter(F.col("source") == "mangaupdates")
    return sites.merge_comments(None, c)


def merge_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return sites.merge_recommendations(extract.extract_slug_recommendations(_pages(spark, root)))


# ----------------------------------------------------------------------------- envelopes

REVIEW_FIELDS = {"reviewId": "review_id", "text": "text", "author": "author", "score": "score",
                 "postTime": "post_time", "episodesSeen": "episodes_seen", "recommendationStatus": "verdict",
                 "profileUrl": "profile_url"}
RECOMMENDATION_FIELDS = {"id": "rec_id", "slug": "slug", "title": "title", "url": "url", "reason": "reason"}


def _packed(rows: DataFrame, fields: dict[str, str], name: str, position: str) -> DataFrame:
    """Rows of one site as (source, source_id, position, struct); fields that the site lacks are NULL."""
    page = F.col("page_no") if "page_no" in rows.columns else F.lit(0)
    packed = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(f) for f, c in fields.items()]
    return rows.select("source", "source_id", F.struct(page.cast("int").alias("page"), position).alias("position"),
                       F.struct(*packed).alias(name)).withColumn(
        "position", F.col("position").cast("struct<page:int,place:int>"))


def _titles(fetched: DataFrame) -> DataFrame:
    """One row per title with any landed page: its latest main page, else its latest other page.

    Only a main page tells the title's HTTP status.
    """
    main = (F.col("page_type").isin("info", "overview")
            | ((F.col("source") == "mangaupdates") & (F.col("page_no") == 1)))
    reviews_blocked = F.max(((F.col("page_type") == "reviews") & F.col("blocked")).cast("int")).alias("reviews_blocked")
    latest = last_by(fetched.select("source", "source_id", "fetched_at", F.col("url").alias("source_url"), main.alias("main"),
                                    F.when(main, F.col("http_code")).alias("http_code"),
                                    (main & F.col("blocked")).alias("blocked")),
                     ["source", "source_id"], [F.col("main"), F.col("fetched_at"), F.col("source_url")])
    return latest.drop("main").join(fetched.groupBy("source", "source_id").agg(reviews_blocked), ["source", "source_id"])


def site_parts(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Info, review and recommendation parts of every title of the four sites, keyed by source and id.

    Page bodies are read and parsed once, into a stored table of their nodes.
    Of a page fetched several times the latest readable fetch counts.
    """
    flagged = pages.withColumn("blocked", sites.blocked(F.col("source"), F.col("http_code"), F.col("body")))
    fetched = land(extract.page_nodes(flagged, *extract.SITE_PAGES, failed=True, carry=["blocked"]), "site-nodes")
    readable = last_by(fetched.filter((F.col("http_code") == 200) & ~F.col("blocked")),
                       ["source", "source_id", "page_type", "page_no"], [F.col("fetched_at"), F.col("body_sha")])

    def of(source: str, page_type: str) -> DataFrame:
        return readable.filter((F.col("source") == source) & (F.col("page_type") == page_type))

    infos = (extract.labeled_info(of("mal", "info")).select("source", "source_id", F.col("eng_name").alias("title"), "synopsis")
             .unionByName(extract.title_overview(of("animeplanet", "overview"))
                          .select("source", "source_id", "title", "synopsis")))
    info = _titles(fetched).join(last_by(infos, ["source", "source_id"], [F.col("title"), F.col("synopsis")]),
                                 ["source", "source_id"], "left")
    # A GraphQL page answers for several titles: one info row per media id on it.
    media_pages = (pages.filter((F.col("source") == "anilist") & (F.col("page_type") == "graphql"))
                   .select("source", "fetched_at", F.col("url").alias("source_url"), "http_code",
                           F.explode(F.from_json("body", sites.GRAPHQL_SCHEMA)["data"]["Page"]["media"]["id"]).alias("media_id"))
                   .filter(F.col("media_id").isNotNull())
                   .select("source", F.col("media_id").cast("string").alias("source_id"), "fetched_at", "source_url",
                           "http_code", F.lit(False).alias("blocked")))
    info = info.unionByName(last_by(media_pages, ["source", "source_id"], [F.col("fetched_at"), F.col("source_url")]),
                            allowMissingColumns=True)

    responses = pages.filter((F.col("source") == "anilist") & (F.col("http_code") == 200))
    latest = responses.groupBy("source_id", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    media = (sites.flatten_graphql_media(responses.join(latest, ["source_id", "page_no", "fetched_at"], "left_semi"))
             .withColumn("source", F.lit("anilist")).withColumn("source_id", F.col("media_id").cast("string")))
    comments = extract.comments(readable.filter(
        ((F.col("source") == "mangaupdates") & (F.col("page_type") == "series"))
        | ((F.col("source") == "animeplanet") & (F.col("page_type") == "reviews"))))
    reviews = [(extract.scored_reviews(of("mal", "reviews"), longest=None), "position"), (comments, "position"),
               (media.filter(F.col("kind") == "review"), "position")]
    merged = sites.merge_recommendations(
        extract.slug_recommendations(readable.filter(F.col("source") == "animeplanet")
                                     .filter(F.col("page_type") != "reviews"), limit=None))
    recommendations = [
        (extract.id_recommendations(of("mal", "recommendations"), limit=None, longest_reason=None), "rank"),
        (extract.series_recommendations(of("mangaupdates", "series")), "rank"),
        (merged.withColumn("source", F.lit("animeplanet")), "rank"),
        (media.filter(F.col("kind") == "recommendation")
         .select("source", "source_id", "position", F.col("target_id").alias("rec_id"), F.col("text").alias("title")), "position")]
    return (info, reduce(DataFrame.unionByName, (_packed(r, REVIEW_FIELDS, "review", p) for r, p in reviews)),
            reduce(DataFrame.unionByName, (_packed(r, RECOMMENDATION_FIELDS, "rec", p) for r, p in recommendations)))


def assemble_source_documents(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes assembled from the landed pages of the four sites."""
    return sites.assemble_source_documents(*site_parts(_pages(spark, root)))


def site_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Extract, assemble and insert new site envelopes into the store (first write wins).

    The current store is built from the stored envelopes; envelopes assembled
    from the landed pages are then inserted when their id is new and their
    status admitted.  The new store version is written and returned.
    """
    store = incremental.envelope_store_first_wins(None, load(spark, root, "source_envelopes"))
    batch = sites.assemble_envelope_facts(*site_parts(_pages(spark, root)))
    merged = incremental.merge_insert_if_absent(
        store, batch, ["_id"], incremental.first_admitted_order(),
        admit=F.col("status").isin(*incremental.ADMITTED))
    out = work_dir(spark, "envelope-store")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resolve_recommendation_ids(spark: SparkSession, root: str) -> DataFrame:
    return sites.resolve_recommendation_ids(load(spark, root, "endpoint_docs"))


def reverse_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Titles recommending the most recommended title."""
    return sites.reverse_recommendations(
        sites.resolve_recommendation_ids(load(spark, root, "endpoint_docs")))


def recommendation_influence(spark: SparkSession, root: str) -> DataFrame:
    """Titles scored by how strongly the whole network of recommendations leads to them."""
    docs = load(spark, root, "endpoint_docs")
    return influence.influence(docs.select("manga_id"),
                               influence.recommendation_links(sites.resolve_recommendation_ids(docs)))


def top_reviewed_titles(spark: SparkSession, root: str) -> DataFrame:
    return sites.top_reviewed_titles(load(spark, root, "endpoint_docs"), 5)


def page_documents(spark: SparkSession, root: str) -> DataFrame:
    return sites.page_documents(load(spark, root, "endpoint_docs"), 10, 20)


def source_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return sites.source_run_summary(load(spark, root, "source_envelopes"))


def source_working_rate(spark: SparkSession, root: str) -> DataFrame:
    return sites.source_working_rate(load(spark, root, "source_envelopes"))


# ----------------------------------------------------------------------------- videos

def title_search_queries(spark: SparkSession, root: str) -> DataFrame:
    return videos.title_search_queries(load(spark, root, "manga_docs"))


def filter_videos(spark: SparkSession, root: str) -> DataFrame:
    return videos.filter_videos(extract.extract_videos(_pages(spark, root)))


def detect_title_language(spark: SparkSession, root: str) -> DataFrame:
    """Language label of every distinct stored or extracted video title."""
    stored = load(spark, root, "video_docs").select("title")
    found = extract.extract_videos(_pages(spark, root)).select("title")
    titles = stored.unionByName(found).filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", title_language("title").alias("language"))


def parse_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Integer value of every distinct stored or extracted view-count text."""
    stored = load(spark, root, "video_docs").select(F.col("raw_view_text").alias("view_text"))
    found = extract.extract_videos(_pages(spark, root)).select("view_text")
    texts = stored.unionByName(found).filter(F.col("view_text").isNotNull()).distinct()
    return texts.select("view_text", view_count("view_text").alias("view_count"))


def detect_snippet_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each video snippet found on search pages: hints, diacritics, English words."""
    rows = extract.video_rows(_pages(spark, root))
    return rows.select("source_id", "fetched_at", "position", "video_id", "title",
                       snippet_language(F.col("audio_language"), F.col("default_language"),
                                        F.col("title"), F.col("description")).alias("language"))


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    accepted = videos.accept_videos(extract.extract_videos(_pages(spark, root)))
    queries = videos.title_search_queries(load(spark, root, "manga_docs"))
    return videos.sightings(accepted, queries)


def merge_video_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Stored videos merged with accepted sightings, written as a new table version."""
    merged = videos.merge_video_sightings(load(spark, root, "video_docs"),
                                          _sightings(spark, root), extract.VIDEO_BASE)
    out = work_dir(spark, "videos")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def video_discovery_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole video job: search texts, sightings, filters, and the store merge."""
    return merge_video_sightings(spark, root)


def videos_per_title(spark: SparkSession, root: str) -> DataFrame:
    queries = videos.title_search_queries(load(spark, root, "manga_docs"))
    accepted = videos.filter_videos(extract.extract_videos(_pages(spark, root)))
    return videos.videos_per_title(queries, accepted)


# ----------------------------------------------------------------------------- reference SQL

SOURCE_RUN_SUMMARY_SQL = """
SELECT source, count(*) AS rows, sum(coalesce(len(reviews), 0)) AS reviews,
       sum(coalesce(len(recommendations), 0)) AS recommendations,
       count(*) FILTER (WHERE status IN ('ok', 'no_reviews') OR coalesce(len(reviews), 0) > 0
                        OR coalesce(len(recommendations), 0) > 0) AS successes,
       100.0 * count(*) FILTER (WHERE status IN ('ok', 'no_reviews') OR coalesce(len(reviews), 0) > 0
                                OR coalesce(len(recommendations), 0) > 0) / count(*) AS success_rate
FROM source_envelopes GROUP BY ROLLUP (source)
"""

SOURCE_WORKING_RATE_SQL = """
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(len(reviews), 0) > 0 OR coalesce(len(recommendations), 0) > 0
                        OR coalesce(main.title, '') <> '' OR coalesce(main.synopsis, '') <> '') AS working,
       100.0 * count(*) FILTER (WHERE coalesce(len(reviews), 0) > 0 OR coalesce(len(recommendations), 0) > 0
                        OR coalesce(main.title, '') <> '' OR coalesce(main.synopsis, '') <> '') / count(*)
         AS working_rate
FROM source_envelopes GROUP BY source
"""

TOP_REVIEWED_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, manga_id) AS INTEGER) AS rank, manga_id,
       review_count
FROM (SELECT manga_id, CAST(coalesce(len(reviews), 0) AS INTEGER) AS review_count FROM endpoint_docs)
QUALIFY rank <= 5
"""

PAGE_DOCUMENTS_SQL = """
SELECT position, manga_id, review_count FROM (
  SELECT CAST(row_number() OVER (ORDER BY manga_id) AS INTEGER) AS position, manga_id,
         CAST(len(reviews) AS INTEGER) AS review_count
  FROM endpoint_docs WHERE coalesce(len(reviews), 0) > 0
) WHERE position BETWEEN 11 AND 30
"""

FLAG_BLOCKED_PAGES_SQL = """
SELECT source, source_id, page_type, page_no, fetched_at,
       CASE WHEN source = 'video' THEN http_code = 429
              OR contains(coalesce(body, ''), 'Our systems have detected unusual traffic')
              OR contains(coalesce(body, ''), 'verify you are human')
            ELSE http_code = 403 OR list_bool_or(list_transform(
              ['verifying you are human', 'just a moment', 'cdn-cgi/challenge-platform', '__cf_chl_tk',
               'turnstile', 'cf_chl_', 'ray id:', 'challenge-platform'],
              lambda m: contains(lower(coalesce(body, '')), m))) END AS blocked
FROM landed_pages
"""

EXTRACT_URL_KEYS_SQL = """
SELECT url, source,
  CASE WHEN source = 'mal' THEN nullif(regexp_extract(url, '^.*?/manga/(\\d*)', 1), '')
       WHEN source = 'animeplanet' THEN CASE WHEN contains(url, '/manga/') THEN nullif(
            regexp_extract(url, '^.*/manga/+([^/?#]*)', 1), '') END
       WHEN source = 'mangaupdates' THEN CASE WHEN contains(url, '/series/')
            THEN regexp_extract(url, '/series/([^/?#]*)', 1) END END AS site_key
FROM (SELECT url, min(source) AS source FROM landed_pages
      WHERE source IN ('mal', 'animeplanet', 'mangaupdates') GROUP BY url)
"""

CHAPTER_PAGES_SQL = """
WITH m AS (
  SELECT source_id AS chapter_id, fetched_at, body,
         json_extract_string(body, '$.baseUrl') AS base, json_extract_string(body, '$.chapter.hash') AS hash,
         CAST(json_extract(body, '$.chapter.data') AS VARCHAR[]) AS files
  FROM landed_pages
  WHERE source = 'catalog_api' AND page_type = 'manifest' AND http_code = 200 AND body IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT'
), ok AS (
  SELECT * FROM m WHERE base IS NOT NULL AND hash IS NOT NULL AND files IS NOT NULL
), latest AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY fetched_at DESC, body DESC) = 1
)
SELECT chapter_id, CAST(i AS INTEGER) AS page_number,
       base || '/data/' || hash || '/' || files[i] AS url, CAST(len(files) AS INTEGER) AS total_pages
FROM latest, range(1, len(files) + 1) AS r(i)
"""
