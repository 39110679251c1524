"""Declared schemas of the landed collections.

Documents are schemaless at the source, so every reader states the shape it
expects.  Unstable fields (years, epoch texts, times) are strings and are typed
later by the readers in ``tankobon.functions``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TEXT = "map<string,string>"
AUDIT = "createdAt string, updatedAt string, version bigint"
RELS = ("array<struct<id:string,type:string,related:string,"
        "attributes:struct<createdAt:string,updatedAt:string,version:bigint,"
        "volume:string,name:string,fileName:string>>>")

TAG_DOCS = f"""
_id string, type string,
attributes struct<name:{TEXT}, description:{TEXT}, group:string, version:bigint>
"""

MANGA_DOCS = f"""
_id string, id string, type string, links {TEXT}, relationships {RELS},
attributes struct<
  title:{TEXT}, altTitles:array<{TEXT}>, description:{TEXT}, links:{TEXT},
  tags:array<struct<id:string,type:string,attributes:struct<name:{TEXT},group:string,version:bigint>>>,
  availableTranslatedLanguages:array<string>, originalLanguage:string,
  publicationDemographic:string, status:string, contentRating:string, year:string,
  state:string, lastChapter:string, lastVolume:string, latestUploadedChapter:string,
  isLocked:boolean, chapterNumbersResetOnNewVolume:boolean,
  createdAt:string, updatedAt:string, version:bigint>
"""

RELATED_DOCS = f"_id string, fetched_at string, error string, relationships {RELS}"

_CREATOR_ATTRS = (
    f"struct<name:string, imageUrl:string, biography:{TEXT}, twitter:string, pixiv:string,"
    " melonBook:string, fanBox:string, booth:string, namicomi:string, nicoVideo:string,"
    " skeb:string, fantia:string, tumblr:string, youtube:string, weibo:string, naver:string,"
    f" website:string, social:{TEXT}, createdAt:string, updatedAt:string, version:bigint>"
)
_GROUP_ATTRS = (
    f"struct<name:string, altNames:array<{TEXT}>, focusedLanguages:array<string>,"
    " locked:boolean, official:boolean, verified:boolean, inactive:boolean, website:string,"
    " ircServer:string, ircChannel:string, discord:string, contactEmail:string,"
    " description:string, twitter:string, mangaUpdates:string, publishDelay:string,"
    " createdAt:string, updatedAt:string, version:bigint>"
)
_COVER_ATTRS = ("struct<description:string, volume:string, fileName:string, locale:string,"
                " createdAt:string, updatedAt:string, version:bigint>")


def _entity(attrs: str) -> str:
    """Entity documents: wrapped under ``data`` or, from an older fetcher, unwrapped."""
    return (f"_id string, fetched_at string, id string, type string, relationships {RELS},"
            f" attributes {attrs},"
            f" data struct<id:string, type:string, relationships:{RELS}, attributes:{attrs}>")


CREATOR_DOCS = _entity(_CREATOR_ATTRS)
GROUP_DOCS = _entity(_GROUP_ATTRS)
COVER_DOCS = _entity(_COVER_ATTRS)

STAT_SNAPSHOTS = """
_id string, mangaId string, source string, fetched_at string, snapshotTime string,
statistics struct<follows:bigint, unavailableChaptersCount:bigint,
  rating:struct<average:double, bayesian:double>,
  comments:struct<threadId:bigint, repliesCount:bigint>>
"""

CHAPTER_DOCS = f"""
_id string, id string, type string, mangaId string, fetched_at string, relationships {RELS},
attributes struct<volume:string, chapter:string, title:string, translatedLanguage:string,
  externalUrl:string, isUnavailable:boolean, publishAt:string, readableAt:string,
  pages:bigint, createdAt:string, updatedAt:string, version:bigint>
"""

LANDED_PAGES = """
source string, source_id string, page_type string, page_no int, url string,
http_code int, body string, fetched_at timestamp
"""

REVIEW = ("struct<reviewId:string, text:string, author:string, score:string, postTime:string,"
          " episodesSeen:string, recommendationStatus:string, profileUrl:string,"
          " profileImage:string, nice:bigint, loveIt:bigint, funny:bigint, confusing:bigint,"
          " informative:bigint, wellWritten:bigint, creative:bigint>")
RECOMMENDATION = "struct<id:string, slug:string, title:string, url:string, reason:string>"

SOURCE_ENVELOPES = f"""
_id string, source string, source_id string, source_url string, fetched_at string,
status string, http struct<code:int, error:string>, manga_info {TEXT},
main struct<title:string, synopsis:string, rating:string, image:string,
  authors:array<string>, genres:array<string>>,
reviews array<{REVIEW}>, recommendations array<{RECOMMENDATION}>
"""

ENDPOINT_DOCS = f"""
_id string, manga_id bigint, source string, source_url string, fetched_at string,
metadata string, recommendations array<string>, reviews array<string>,
http struct<metadata:int, recommendations:int, reviews:int>, errors {TEXT}
"""

VIDEO_DOCS = """
video_id string, video_url string, title string, channel_title string, channel_id string,
channel_url string, view_count bigint, raw_view_text string, language string,
source string, first_seen_at timestamp, last_seen_at timestamp,
manga_ids array<string>, queries array<string>
"""

VIDEO_TEXTS = """
video_id string, fetched_at string,
comments array<struct<authorDisplayName:string, text:string, likeCount:bigint, publishedAt:string>>,
segments array<struct<text:string, start:double, duration:double>>
"""

COLLECTIONS: dict[str, str] = {
    "tag_docs": TAG_DOCS,
    "manga_docs": MANGA_DOCS,
    "related_docs": RELATED_DOCS,
    "creator_docs": CREATOR_DOCS,
    "group_docs": GROUP_DOCS,
    "cover_docs": COVER_DOCS,
    "stat_snapshots": STAT_SNAPSHOTS,
    "chapter_docs": CHAPTER_DOCS,
    "landed_pages": LANDED_PAGES,
    "source_envelopes": SOURCE_ENVELOPES,
    "endpoint_docs": ENDPOINT_DOCS,
    "video_docs": VIDEO_DOCS,
    "source_pages": LANDED_PAGES,
    "video_texts": VIDEO_TEXTS,
}

# The eight catalog collections that the star-schema exports read.
CATALOG_COLLECTIONS = ("manga_docs", "creator_docs", "cover_docs", "related_docs",
                       "tag_docs", "stat_snapshots", "chapter_docs", "group_docs")


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a collection."""
    return StructType.fromDDL(" ".join(COLLECTIONS[name].split()))
