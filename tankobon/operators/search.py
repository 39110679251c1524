"""Searches, outlines and ranked lists over the star tables.

Filters are plain predicates (pushed to the scan where they touch stored
columns), tag rules are semi and anti joins, and pages are a distributed
top-k (``orderBy().limit()`` plans as a per-task top-k plus one merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.functions.numbers import DECIMAL_PATTERN, truncated_long
from tankobon.functions.times import iso_utc
from tankobon.operators import star
from tankobon.operators.catalog import current_entities
from tankobon.operators.marts import current_manga
from tankobon.operators.ordering import first_by, last_by

MAX_PAGE = 100


def _ranked_page(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; the window numbers
    only the at most ``limit`` rows that are left.
    """
    limit = min(limit, MAX_PAGE)
    page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
                           .cast("int"))


# ----------------------------------------------------------------------------- titles

def title_tags(candidates: DataFrame) -> DataFrame:
    return (candidates.select(F.col("id").alias("manga_id"), F.explode("attributes.tags").alias("t"))
            .filter(F.col("t.id").isNotNull() & (F.col("t.id") != ""))
            .select("manga_id", F.col("t.id").alias("tag_id")).distinct())


def most_linked_tags(links: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` tag ids linked to the most titles (ties: smaller id), with their rank."""
    counts = links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("titles"))
    return _ranked_page(counts, [F.col("titles").desc(), F.col("tag_id").asc()], n)


def search_titles(manga: DataFrame, text: str | None = None,
                  include_tags: list[Column] | None = None, exclude_tags: list[Column] | None = None,
                  statuses: list[str] | None = None, ratings: list[str] | None = None,
                  limit: int = MAX_PAGE, offset: int = 0, *,
                  ids: list[str] | None = None, year: int | None = None,
                  demographics: list[str] | None = None,
                  original_languages: list[str] | None = None,
                  translated_languages: list[str] | None = None,
                  creators: list[str] | None = None,
                  created_since: str | None = None, updated_since: str | None = None,
                  with_related: bool = False, chapters: DataFrame | None = None,
                  chapter_languages: list[str] | None = None,
                  groups: list[str] | None = None) -> DataFrame:
    """Current titles matching text, tags, status, rating class and the optional filters.

    Ordered by update time (newest first, unknown last) then id; ``limit`` is
    capped at 100.  ``creators`` keeps titles with one of the people as author
    or artist; ``translated_languages`` keeps titles available in any of them;
    ``with_related`` adds the related entity ids of each hit.  With the chapter
    documents given, ``chapter_languages`` keeps titles that have a chapter
    in one of those languages and ``groups`` titles with a chapter by one of
    those scanlation groups (both semi joins on the title id).
    """
    attrs = ("title", "altTitles", "status", "contentRating", "updatedAt", "createdAt", "tags",
             "year", "publicationDemographic", "originalLanguage", "availableTranslatedLanguages")
    cand = current_manga(manga, attrs, ("relationships",))
    cond = F.lit(True)
    if text:
        needle = F.lit(text.lower())
        values = F.concat(
            F.coalesce(F.map_values("attributes.title"), F.array().cast("array<string>")),
            F.flatten(F.coalesce(F.transform("attributes.altTitles", lambda m: F.map_values(m)),
                                 F.array().cast("array<array<string>>"))))
        cond = cond & F.exists(values, lambda v: F.lower(v).contains(needle))
    if statuses:
        cond = cond & F.col("attributes.status").isin(*statuses)
    if ratings:
        cond = cond & F.col("attributes.contentRating").isin(*ratings)
    if ids:
        cond = cond & F.col("id").isin(*ids)
    if year is not None:
        cond = cond & (truncated_long("attributes.year") == year)
    if demographics:
        cond = cond & F.col("attributes.publicationDemographic").isin(*demographics)
    if original_languages:
        cond = cond & F.col("attributes.originalLanguage").isin(*original_languages)
    if translated_languages:
        cond = cond & F.exists(F.coalesce("attributes.availableTranslatedLanguages",
                                          F.array().cast("array<string>")),
                               lambda l: l.isin(*translated_languages))
    if creators:
        cond = cond & F.exists(F.coalesce("relationships", F.array().cast(
            "array<struct<id:string,type:string,related:string,attributes:struct<createdAt:string,"
            "updatedAt:string,version:bigint,volume:string,name:string,fileName:string>>>")),
            lambda r: r["type"].isin("author", "artist") & r["id"].isin(*creators))
    if created_since:
        cond = cond & (iso_utc("attributes.createdAt") >= F.to_timestamp(F.lit(created_since)))
    if updated_since:
        cond = cond & (iso_utc("attributes.updatedAt") >= F.to_timestamp(F.lit(updated_since)))
    tag_ids = F.transform("attributes.tags", lambda t: t["id"])
    for tag in include_tags or []:
        cond = cond & F.coalesce(F.array_contains(tag_ids, tag), F.lit(False))
    for tag in exclude_tags or []:
        cond = cond & ~F.coalesce(F.array_contains(tag_ids, tag), F.lit(False))
    hits = cand.filter(cond)
    if chapters is not None and (chapter_languages or groups):
        facts = star.fact_chapters(chapters)
        if chapter_languages:
            with_lang = (facts.filter(F.col("translated_language").isin(*chapter_languages))
                         .select(F.col("manga_id").alias("id")).distinct())
            hits = hits.join(with_lang, "id", "left_semi")
        if groups:
            by_group = (star.bridge_chapter_group(chapters).filter(F.col("group_id").isin(*groups))
                        .join(facts.select("chapter_id", "manga_id"), "chapter_id")
                        .select(F.col("manga_id").alias("id")).distinct())
            hits = hits.join(by_group, "id", "left_semi")
    extra = [F.transform("relationships", lambda r: r["id"]).alias("related_ids")] \
        if with_related else []
    rows = hits.select(F.col("id").alias("manga_id"),
                       F.try_element_at("attributes.title", F.lit("en")).alias("title_en"),
                       F.col("attributes.status").alias("status"),
                       iso_utc("attributes.updatedAt").alias("updated_at"), *extra)
    page = _ranked_page(rows, [F.col("updated_at").desc_nulls_last(), F.col("manga_id").asc()],
                        limit, offset)
    return page.select("rank", "manga_id", "title_en", "status", "updated_at",
                       *(["related_ids"] if with_related else []))


# ----------------------------------------------------------------------------- chapters

def current_chapters(facts: DataFrame) -> DataFrame:
    """One row per chapter id: greatest version, then latest fetch."""
    return last_by(facts, ["chapter_id"], [F.col("version"), F.col("fetched_at")])


def title_with_most_chapters(facts: DataFrame) -> Column:
    counts = facts.groupBy("manga_id").agg(F.countDistinct("chapter_id").alias("n"))
    return counts.agg(F.min_by("manga_id", F.struct(-F.col("n"), F.col("manga_id")))).scalar()


def search_chapters(facts: DataFrame, manga_id: Column | None, languages: list[str],
                    since: str, clock: str, limit: int = MAX_PAGE, *,
                    chapter_ids: list[str] | None = None,
                    group_links: DataFrame | None = None, groups: list[str] | None = None,
                    include_future: bool = False, include_empty: bool = False,
                    include_external: bool = False, include_unavailable: bool = False
                    ) -> DataFrame:
    """Readable chapters of a title: published since ``since`` and not after ``clock``.

    Future, empty (no pages), external and unavailable chapters are excluded
    unless asked for.  ``groups`` keeps chapters linked to one of the groups
    (``group_links`` is the chapter-group bridge).
    """
    scope = facts if manga_id is None else facts.filter(F.col("manga_id") == manga_id)
    if chapter_ids:
        scope = scope.filter(F.col("chapter_id").isin(*chapter_ids))
    cur = current_chapters(scope)
    if groups and group_links is not None:
        linked = group_links.filter(F.col("group_id").isin(*groups)).select("chapter_id")
        cur = cur.join(linked, "chapter_id", "left_semi")
    t_since, t_clock = F.to_timestamp(F.lit(since)), F.to_timestamp(F.lit(clock))
    ok = F.col("translated_language").isin(*languages) & (F.col("publish_at") >= t_since)
    if not include_future:
        ok = ok & (F.col("publish_at") <= t_clock)
    if not include_empty:
        ok = ok & F.col("pages").isNotNull() & (F.col("pages") != 0)
    if not include_external:
        ok = ok & F.col("external_url").isNull()
    if not include_unavailable:
        ok = ok & ~F.coalesce(F.col("is_unavailable"), F.lit(False))
    page = _ranked_page(cur.filter(ok), [F.col("publish_at").desc(), F.col("chapter_id").asc()],
                        limit)
    return page.select("rank", "chapter_id", "chapter", "volume", "translated_language",
                       "publish_at")


def volume_outline(facts: DataFrame) -> DataFrame:
    """Per title and volume (NULL shown as 'none'), the chapter numbers it holds."""
    rows = (facts.filter(F.col("chapter").isNotNull())
            .select("manga_id", F.coalesce("volume", F.lit("none")).alias("volume"), "chapter")
            .distinct())
    numeric = F.col("chapter").rlike(DECIMAL_PATTERN)
    key = F.struct((~numeric).alias("text_only"),
                   F.when(numeric, F.trim("chapter").try_cast("double")).alias("num"),
                   F.col("chapter").alias("chapter"))
    return (rows.groupBy("manga_id", "volume")
            .agg(F.sort_array(F.collect_list(key)).alias("ks"))
            .select("manga_id", "volume",
                    F.transform("ks", lambda k: k["chapter"]).alias("chapters"),
                    F.size("ks").cast("int").alias("chapter_count")))


LANGUAGE_PRIORITY = ("vi", "en")


def preferred_translation(facts: DataFrame, priority: tuple[str, ...] = LANGUAGE_PRIORITY) -> DataFrame:
    """One chapter per title and number in the preferred language; others are dropped."""
    rank = F.lit(len(priority))
    for i, lang in reversed(list(enumerate(priority))):
        rank = F.when(F.col("translated_language") == lang, F.lit(i)).otherwise(rank)
    cand = (facts.filter(F.col("translated_language").isin(*priority) & F.col("chapter").isNotNull())
            .select("manga_id", "chapter", "chapter_id", "translated_language", "publish_at"))
    best = first_by(cand, ["manga_id", "chapter"],
                    [rank, F.col("publish_at").isNull(), F.col("publish_at"), F.col("chapter_id")])
    return best.select("manga_id", "chapter", "chapter_id", "translated_language")


# ----------------------------------------------------------------------------- dimensions

def search_creators(creators: DataFrame, name_part: str | None = None,
                    ids: list[str] | None = None) -> DataFrame:
    """Current creators whose name contains ``name_part`` (any case) or whose id is listed."""
    cr = current_entities(creators, label="attributes.name").select("entity_id", "label")
    if name_part:
        cr = cr.filter(F.lower("label").contains(name_part.lower()))
    if ids:
        cr = cr.filter(F.col("entity_id").isin(*ids))
    return cr


def search_covers(covers: DataFrame, locale: str | None = None, ids: list[str] | None = None,
                  titles: list[str] | None = None, uploaders: list[str] | None = None) -> DataFrame:
    """Current covers by locale, cover id, title (``manga`` edge) or uploader (``user`` edge)."""
    edges = {"relationships": "relationships"} if titles or uploaders else {}
    co = current_entities(covers, label="attributes.fileName", locale="attributes.locale", **edges)
    if locale is not None:
        co = co.filter(F.col("locale") == locale)
    if ids:
        co = co.filter(F.col("entity_id").isin(*ids))
    for kind, wanted in (("manga", titles), ("user", uploaders)):
        if wanted:
            co = co.filter(F.exists(F.coalesce("relationships", F.array()),
                                    lambda r: (r["type"] == kind) & r["id"].isin(*wanted)))
    return co.select("entity_id", "label")


def list_tags(tags: DataFrame) -> DataFrame:
    """Every tag with its English name as the label."""
    return tags.select(F.col("_id").alias("entity_id"),
                       F.try_element_at("attributes.name", F.lit("en")).alias("label"))


def statistics_for_titles(stats: DataFrame, titles: list[str]) -> DataFrame:
    """Snapshots of the listed titles, labelled with their snapshot id."""
    return (stats.filter(F.col("mangaId").isin(*titles) & F.col("statistics").isNotNull())
            .select(F.col("mangaId").alias("entity_id"), F.col("_id").alias("label")))


def search_dimensions(creators: DataFrame, covers: DataFrame, name_part: str = "ri",
                      locale: str = "ko", limit: int = MAX_PAGE) -> DataFrame:
    """Creators whose name contains ``name_part`` and covers in ``locale``, ranked by label."""
    order = [F.col("label").asc_nulls_last(), F.col("entity_id").asc()]
    # one distributed top-k per kind, rather than one window holding every hit of a kind
    parts = [_ranked_page(hits, order, limit).select(F.lit(kind).alias("kind"), "rank",
                                                      "entity_id", "label")
             for kind, hits in (("creator", search_creators(creators, name_part)),
                                ("cover", search_covers(covers, locale)))]
    return parts[0].unionByName(parts[1])
