"""Flattening catalog documents into the star schema.

Every table here is a narrow transformation (select, filter, explode) of one
collection: no shuffle, whole-stage codegen end to end, and nested-column
pruning reaches the Parquet scan.  Explodes are inner, so an empty or NULL
list gives no row; repeated documents give repeated rows, as the star schema
keeps every fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.numbers import truncated_long
from tankobon.functions.text import map_get, not_blank, scrub_unicode
from tankobon.functions.times import epoch_seconds, iso_utc

A = "attributes"


def _a(name: str) -> Column:
    return F.col(f"{A}.{name}")


# --------------------------------------------------------------------------- titles

def valid_manga(manga: DataFrame) -> DataFrame:
    """Title documents with a usable title id."""
    return manga.filter(not_blank("id"))


def dim_manga(manga: DataFrame, profile: str = "lean") -> DataFrame:
    """The title dimension: one row per valid title document, typed and scrubbed."""
    cols = [
        F.col("id").alias("manga_id"),
        scrub_unicode(map_get(_a("title"), "en")).alias("title_en"),
        scrub_unicode(map_get(_a("title"), "ja")).alias("title_ja"),
        truncated_long(_a("year")).alias("year"),
        scrub_unicode(_a("status")).alias("status"),
        scrub_unicode(_a("publicationDemographic")).alias("demographic"),
        scrub_unicode(_a("contentRating")).alias("content_rating"),
        scrub_unicode(_a("originalLanguage")).alias("original_language"),
        iso_utc(_a("createdAt")).alias("created_at"),
        iso_utc(_a("updatedAt")).alias("updated_at"),
        _a("isLocked").alias("is_locked"),
        scrub_unicode(_a("lastChapter")).alias("last_chapter"),
        scrub_unicode(_a("lastVolume")).alias("last_volume"),
        scrub_unicode(_a("latestUploadedChapter")).alias("latest_uploaded_chapter"),
        _a("version").alias("version"),
        scrub_unicode(_a("state")).alias("state"),
        _a("chapterNumbersResetOnNewVolume").alias("chapter_numbers_reset_on_new_volume"),
    ]
    if profile == "wide":
        cols.append(F.col("type"))
    return valid_manga(manga).select(*cols)


def bridge_manga_alttitle(manga: DataFrame) -> DataFrame:
    """One row per alternate title and language; a language may repeat."""
    return (valid_manga(manga)
            .select(F.col("id").alias("manga_id"), F.explode(_a("altTitles")).alias("m"))
            .select("manga_id", F.explode("m").alias("lang_code", "alt_title"))
            .withColumn("alt_title", scrub_unicode("alt_title")))


def bridge_manga_description(manga: DataFrame) -> DataFrame:
    return (valid_manga(manga)
            .select(F.col("id").alias("manga_id"),
                    F.explode(_a("description")).alias("lang_code", "description"))
            .withColumn("description", scrub_unicode("description")))


def bridge_manga_links(manga: DataFrame) -> DataFrame:
    """External links from ``attributes.links`` (the top-level map is enrichment input only)."""
    return (valid_manga(manga)
            .select(F.col("id").alias("manga_id"),
                    F.explode(_a("links")).alias("link_type", "url")))


def bridge_manga_tag(manga: DataFrame) -> DataFrame:
    return (valid_manga(manga)
            .select(F.col("id").alias("manga_id"), F.explode(_a("tags")).alias("t"))
            .filter(F.col("t.id").isNotNull() & (F.col("t.id") != ""))
            .select("manga_id",
                    F.col("t.id").alias("tag_id"),
                    map_get("t.attributes.name", "en").alias("tag_name_en"),
                    F.col("t.attributes.group").alias("tag_group")))


def _manga_relationships(manga: DataFrame) -> DataFrame:
    return (valid_manga(manga)
            .select(F.col("id").alias("manga_id"), F.explode("relationships").alias("r")))


def bridge_manga_creator(manga: DataFrame) -> DataFrame:
    """Author and artist edges; one person in both roles gives two rows."""
    return (_manga_relationships(manga)
            .filter(F.col("r.type").isin("author", "artist"))
            .select("manga_id",
                    F.col("r.id").alias("creator_id"),
                    F.col("r.type").alias("role"),
                    iso_utc("r.attributes.createdAt").alias("created_at"),
                    iso_utc("r.attributes.updatedAt").alias("updated_at")))


def bridge_manga_cover(manga: DataFrame) -> DataFrame:
    return (_manga_relationships(manga)
            .filter(F.col("r.type") == "cover_art")
            .select("manga_id",
                    F.col("r.id").alias("cover_id"),
                    iso_utc("r.attributes.createdAt").alias("created_at"),
                    iso_utc("r.attributes.updatedAt").alias("updated_at")))


def bridge_manga_relationship(manga: DataFrame) -> DataFrame:
    """Every relationship with its role and expanded attributes (wide profile)."""
    return (_manga_relationships(manga)
            .select("manga_id",
                    F.col("r.id").alias("related_id"),
                    F.col("r.type").alias("related_type"),
                    F.col("r.related").alias("relation"),
                    iso_utc("r.attributes.createdAt").alias("created_at"),
                    iso_utc("r.attributes.updatedAt").alias("updated_at"),
                    F.col("r.attributes.version").alias("version"),
                    F.col("r.attributes.volume").alias("volume"),
                    F.col("r.attributes.name").alias("name"),
                    F.col("r.attributes.fileName").alias("file_name")))


# --------------------------------------------------------------------------- entities

def entity(docs: DataFrame) -> DataFrame:
    """Unwrap entity documents: ``data`` when present, else the top-level fields.

    Returns ``_id, fetched_at, e`` where ``e`` is ``struct<id, type, relationships, attributes>``.
    """
    top = F.struct(F.col("id"), F.col("type"), F.col("relationships"), F.col("attributes"))
    e = F.when(F.col("data").isNotNull(), F.col("data")).otherwise(top)
    return docs.select("_id", "fetched_at", e.alias("e"))


def valid_entities(docs: DataFrame) -> DataFrame:
    return entity(docs).filter(not_blank("e.id"))


_CREATOR_LINKS = [
    ("twitter", "twitter"), ("pixiv", "pixiv"), ("melonBook", "melon_book"),
    ("fanBox", "fan_box"), ("booth", "booth"), ("namicomi", "namicomi"),
    ("nicoVideo", "nico_video"), ("skeb", "skeb"), ("fantia", "fantia"),
    ("tumblr", "tumblr"), ("youtube", "youtube"), ("weibo", "weibo"),
    ("naver", "naver"), ("website", "website"),
]


def dim_creator(creators: DataFrame, profile: str = "lean") -> DataFrame:
    cols = [F.col("e.id").alias("creator_id"),
            F.col("e.type").alias("type"),
            scrub_unicode("e.attributes.name").alias("name"),
            F.col("e.attributes.imageUrl").alias("image_url")]
    cols += [F.col(f"e.attributes.{src}").alias(dst) for src, dst in _CREATOR_LINKS]
    cols += [iso_utc("e.attributes.createdAt").alias("created_at"),
             iso_utc("e.attributes.updatedAt").alias("updated_at"),
             F.col("e.attributes.version").alias("version")]
    if profile == "lean":
        cols = [c for i, c in enumerate(cols) if i not in (1, 3)]
    return valid_entities(creators).select(*cols)


def bridge_creator_biography(creators: DataFrame) -> DataFrame:
    return (valid_entities(creators)
            .select(F.col("e.id").alias("creator_id"),
                    F.explode("e.attributes.biography").alias("lang_code", "biography"))
            .withColumn("biography", scrub_unicode("biography")))


def dim_cover_art(covers: DataFrame) -> DataFrame:
    return valid_entities(covers).select(
        F.col("e.id").alias("cover_id"),
        F.col("e.type").alias("type"),
        scrub_unicode("e.attributes.description").alias("description"),
        F.col("e.attributes.volume").alias("volume"),
        F.col("e.attributes.fileName").alias("file_name"),
        F.col("e.attributes.locale").alias("locale"),
        iso_utc("e.attributes.createdAt").alias("created_at"),
        iso_utc("e.attributes.updatedAt").alias("updated_at"),
        F.col("e.attributes.version").alias("version"))


def dim_group(groups: DataFrame, profile: str = "lean") -> DataFrame:
    g = "e.attributes"
    cols = [
        F.col("e.id").alias("group_id"),
        F.col("e.type").alias("type"),
        scrub_unicode(f"{g}.name").alias("name"),
        F.col(f"{g}.website").alias("website"),
        F.col(f"{g}.ircServer").alias("irc_server"),
        F.col(f"{g}.ircChannel").alias("irc_channel"),
        F.col(f"{g}.discord").alias("discord"),
        F.col(f"{g}.contactEmail").alias("contact_email"),
        scrub_unicode(f"{g}.description").alias("description"),
        F.col(f"{g}.twitter").alias("twitter"),
        F.col(f"{g}.mangaUpdates").alias("manga_updates"),
        F.col(f"{g}.locked").alias("locked"),
        F.col(f"{g}.official").alias("official"),
        F.col(f"{g}.verified").alias("verified"),
        F.col(f"{g}.inactive").alias("inactive"),
        F.col(f"{g}.publishDelay").alias("publish_delay"),
        iso_utc(f"{g}.createdAt").alias("created_at"),
        iso_utc(f"{g}.updatedAt").alias("updated_at"),
        F.col(f"{g}.version").alias("version"),
    ]
    if profile == "lean":
        cols.pop(1)
    return valid_entities(groups).select(*cols)


def bridge_group_altname(groups: DataFrame) -> DataFrame:
    """One row per alternate name; blank names are kept."""
    return (valid_entities(groups)
            .select(F.col("e.id").alias("group_id"), F.explode("e.attributes.altNames").alias("m"))
            .select("group_id", F.explode("m").alias("lang_code", "alt_name"))
            .withColumn("alt_name", scrub_unicode("alt_name")))


def bridge_group_language(groups: DataFrame) -> DataFrame:
    return (valid_entities(groups)
            .select(F.col("e.id").alias("group_id"),
                    F.explode("e.attributes.focusedLanguages").alias("lang_code")))


# --------------------------------------------------------------------------- relationships

def bridge_manga_related(related: DataFrame) -> DataFrame:
    """Every stored relationship of the related collection, authors and covers included."""
    return (related
            .select(F.col("_id").alias("related_group_id"),
                    iso_utc("fetched_at").alias("fetched_at"),
                    F.explode("relationships").alias("r"))
            .select("related_group_id", "fetched_at",
                    F.col("r.id").alias("entity_id"),
                    F.col("r.type").alias("entity_type"),
                    F.col("r.related").alias("relation_type")))


def _owner_edges(df: DataFrame, kind: str, owner: Column, rels: Column) -> DataFrame:
    return (df.select(F.lit(kind).alias("owner_kind"), owner.alias("owner_id"),
                      F.explode(rels).alias("r"))
            .select("owner_kind", "owner_id",
                    F.col("r.id").alias("related_id"),
                    F.col("r.type").alias("related_type")))


def entity_relationships(docs: DataFrame, kind: str) -> DataFrame:
    """Owner-to-related edges of creator, cover or group documents."""
    return _owner_edges(valid_entities(docs), kind, F.col("e.id"), F.col("e.relationships"))


def chapter_relationships(chapters: DataFrame) -> DataFrame:
    kept = valid_chapters(chapters)
    return _owner_edges(kept, "chapter", chapter_id_col(), F.col("relationships"))


def bridge_entity_relationship(creators: DataFrame, covers: DataFrame,
                               chapters: DataFrame, groups: DataFrame) -> DataFrame:
    return (entity_relationships(creators, "creator")
            .unionByName(entity_relationships(covers, "cover"))
            .unionByName(chapter_relationships(chapters))
            .unionByName(entity_relationships(groups, "group")))


# --------------------------------------------------------------------------- tags

def dim_tag(tags: DataFrame) -> DataFrame:
    return tags.select(F.col("_id").alias("tag_id"),
                       F.col("attributes.group").alias("group"),
                       F.col("attributes.version").alias("version"),
                       map_get("attributes.name", "en").alias("name_en"))


def bridge_tag_text(tags: DataFrame, fields: tuple[str, ...] = ("name", "description")) -> DataFrame:
    out = None
    for field in fields:
        part = (tags.select(F.col("_id").alias("tag_id"), F.lit(field).alias("field"),
                            F.explode(f"attributes.{field}").alias("lang_code", "text"))
                .withColumn("text", scrub_unicode("text")))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- statistics

def valid_snapshots(stats: DataFrame) -> DataFrame:
    return stats.filter(not_blank("_id") & not_blank("mangaId") & F.col("statistics").isNotNull())


def fact_statistics(stats: DataFrame, profile: str = "lean") -> DataFrame:
    s = "statistics"
    cols = [
        F.col("_id").alias("stat_id"),
        F.col("mangaId").alias("manga_id"),
        epoch_seconds("snapshotTime").alias("snapshot_time"),
        iso_utc("fetched_at").alias("fetched_at"),
        F.col("source"),
        F.col(f"{s}.follows").alias("follows"),
        F.col(f"{s}.rating.average").alias("rating_avg"),
        F.col(f"{s}.rating.bayesian").alias("rating_bayesian"),
        F.col(f"{s}.unavailableChaptersCount").alias("unavailable_chapters_count"),
    ]
    if profile == "lean":
        cols += [F.col(f"{s}.comments.threadId").alias("comments_thread_id"),
                 F.col(f"{s}.comments.repliesCount").alias("comments_replies_count")]
    return valid_snapshots(stats).select(*cols)


def fact_statistics_comments(stats: DataFrame) -> DataFrame:
    return (valid_snapshots(stats)
            .filter(F.col("statistics.comments").isNotNull())
            .select(F.col("_id").alias("stat_id"),
                    F.col("statistics.comments.threadId").alias("thread_id"),
                    F.col("statistics.comments.repliesCount").alias("replies_count")))


def fact_manga_trends(stats: DataFrame) -> DataFrame:
    """Snapshots that carry a real snapshot time; a projection, no deltas."""
    return (fact_statistics(stats)
            .filter(F.col("snapshot_time").isNotNull()
                    & (F.col("snapshot_time") != F.timestamp_seconds(F.lit(0))))
            .select("manga_id", "snapshot_time", "fetched_at", "follows",
                    "rating_avg", "rating_bayesian"))


# --------------------------------------------------------------------------- chapters

def chapter_id_col() -> Column:
    """The chapter id: ``id`` when not NULL or empty, else the store ``_id``."""
    return F.coalesce(F.nullif(F.col("id"), F.lit("")), F.col("_id"))


def valid_chapters(chapters: DataFrame) -> DataFrame:
    return chapters.filter(chapter_id_col().isNotNull() & not_blank("mangaId"))


def fact_chapters(chapters: DataFrame, profile: str = "lean") -> DataFrame:
    cols = [
        chapter_id_col().alias("chapter_id"),
        F.col("mangaId").alias("manga_id"),
        _a("volume").alias("volume"),
        _a("chapter").alias("chapter"),
        scrub_unicode(_a("title")).alias("title"),
        _a("translatedLanguage").alias("translated_language"),
        _a("externalUrl").alias("external_url"),
        _a("isUnavailable").alias("is_unavailable"),
        iso_utc(_a("publishAt")).alias("publish_at"),
        iso_utc(_a("readableAt")).alias("readable_at"),
        iso_utc(_a("createdAt")).alias("created_at"),
        iso_utc(_a("updatedAt")).alias("updated_at"),
        _a("pages").alias("pages"),
        _a("version").alias("version"),
        iso_utc("fetched_at").alias("fetched_at"),
    ]
    if profile == "wide":
        cols.append(F.col("type"))
    return valid_chapters(chapters).select(*cols)


def bridge_chapter_group(chapters: DataFrame) -> DataFrame:
    return (valid_chapters(chapters)
            .select(chapter_id_col().alias("chapter_id"), F.explode("relationships").alias("r"))
            .filter((F.col("r.type") == "scanlation_group")
                    & F.col("r.id").isNotNull() & (F.col("r.id") != ""))
            .select("chapter_id",
                    F.col("r.id").alias("group_id"),
                    iso_utc("r.attributes.createdAt").alias("created_at"),
                    iso_utc("r.attributes.updatedAt").alias("updated_at")))


# --------------------------------------------------------------------------- profiles

LEAN_TABLES = (
    "dim_manga", "bridge_manga_creator", "bridge_manga_cover", "bridge_manga_tag",
    "dim_creator", "bridge_creator_biography", "fact_statistics", "fact_manga_trends",
    "fact_chapters", "bridge_chapter_group", "dim_tag", "bridge_tag_name",
    "dim_group", "bridge_group_altname", "bridge_group_language", "bridge_manga_related",
)

WIDE_TABLES = (
    "dim_manga", "bridge_manga_alttitle", "bridge_manga_description", "bridge_manga_links",
    "bridge_manga_tag", "bridge_manga_relationship", "dim_creator", "bridge_creator_biography",
    "bridge_creator_relationship", "dim_cover_art", "bridge_cover_relationship",
    "bridge_related", "dim_tag", "bridge_tag_name", "bridge_tag_description",
    "fact_statistics", "fact_statistics_comments", "dim_chapter", "bridge_chapter_relationship",
    "dim_group", "bridge_group_altname", "bridge_group_language", "bridge_group_relationship",
)


def _tag_text(tags: DataFrame, field: str, value_name: str) -> DataFrame:
    return (bridge_tag_text(tags, (field,))
            .select("tag_id", "lang_code", F.col("text").alias(value_name)))


def star_tables(docs: dict[str, DataFrame], profile: str = "lean") -> dict[str, DataFrame]:
    """All star tables of a profile, built lazily from the eight collections."""
    m, cr, co = docs["manga_docs"], docs["creator_docs"], docs["cover_docs"]
    rel, tg, st = docs["related_docs"], docs["tag_docs"], docs["stat_snapshots"]
    ch, gr = docs["chapter_docs"], docs["group_docs"]
    if profile == "lean":
        return {
            "dim_manga": dim_manga(m),
            "bridge_manga_creator": bridge_manga_creator(m),
            "bridge_manga_cover": bridge_manga_cover(m),
            "bridge_manga_tag": bridge_manga_tag(m),
            "dim_creator": dim_creator(cr),
            "bridge_creator_biography": bridge_creator_biography(cr),
            "fact_statistics": fact_statistics(st),
            "fact_manga_trends": fact_manga_trends(st),
            "fact_chapters": fact_chapters(ch),
            "bridge_chapter_group": bridge_chapter_group(ch),
            "dim_tag": dim_tag(tg),
            "bridge_tag_name": _tag_text(tg, "name", "tag_name"),
            "dim_group": dim_group(gr),
            "bridge_group_altname": bridge_group_altname(gr),
            "bridge_group_language": bridge_group_language(gr),
            "bridge_manga_related": bridge_manga_related(rel),
        }
    return {
        "dim_manga": dim_manga(m, "wide"),
        "bridge_manga_alttitle": bridge_manga_alttitle(m),
        "bridge_manga_description": bridge_manga_description(m),
        "bridge_manga_links": bridge_manga_links(m),
        "bridge_manga_tag": bridge_manga_tag(m),
        "bridge_manga_relationship": bridge_manga_relationship(m),
        "dim_creator": dim_creator(cr, "wide"),
        "bridge_creator_biography": bridge_creator_biography(cr),
        "bridge_creator_relationship": entity_relationships(cr, "creator").drop("owner_kind"),
        "dim_cover_art": dim_cover_art(co),
        "bridge_cover_relationship": entity_relationships(co, "cover").drop("owner_kind"),
        "bridge_related": bridge_manga_related(rel),
        "dim_tag": dim_tag(tg),
        "bridge_tag_name": _tag_text(tg, "name", "tag_name"),
        "bridge_tag_description": _tag_text(tg, "description", "description"),
        "fact_statistics": fact_statistics(st, "wide"),
        "fact_statistics_comments": fact_statistics_comments(st),
        "dim_chapter": fact_chapters(ch, "wide"),
        "bridge_chapter_relationship": chapter_relationships(ch).drop("owner_kind"),
        "dim_group": dim_group(gr, "wide"),
        "bridge_group_altname": bridge_group_altname(gr),
        "bridge_group_language": bridge_group_language(gr),
        "bridge_group_relationship": entity_relationships(gr, "group").drop("owner_kind"),
    }
