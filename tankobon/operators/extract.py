"""Extraction from landed pages as Spark jobs.

Pages are filtered and projected natively first, so only the needed pages and
columns reach Python.  There ``mapInArrow`` tasks list each page's elements and
texts, one row per page with its identity and a hash of its body, by which
copies of a page landed twice are dropped.  Every rule after that is an
expression: ``page_rules`` names the elements that count, and this module ranks
and limits them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tankobon.functions import pages as scripts
from tankobon.functions.elements import ELEMENT, TEXT, page_elements
from tankobon.functions.numbers import guarded_double
from tankobon.functions.views import view_count
from tankobon.operators import page_rules
from tankobon.operators.ordering import last_by
from tankobon.session import ship_package

VIDEO_BASE = "https://video.example.test"
#: Characters of pages that a task parses before it hands on their rows.
HELD_CHARS = 1 << 18


PAGE_ID = ["source", "source_id", "page_type", "page_no", "url", "http_code", "fetched_at",
           "body_sha"]


def site_pages(pages: DataFrame, source: str | list[str], page_types: list[str],
               ok_only: bool = True, with_body: bool = True, carry: list[str] = ()) -> DataFrame:
    """Landed pages of a site and page types, optionally only 200s with a body.

    Pages are not de-duplicated here: shuffling raw HTML to drop re-landed
    copies would move every body across the network.  Each page instead gets
    ``body_sha`` (SHA-256 of the body), and extractors drop duplicate
    *output* rows by page identity (``PAGE_ID``), which is the same as
    parsing each distinct page once.
    """
    sources = [source] if isinstance(source, str) else source
    cond = F.col("source").isin(*sources) & F.col("page_type").isin(*page_types)
    if ok_only:
        cond = cond & (F.col("http_code") == 200)
    if with_body:
        cond = cond & F.col("body").isNotNull() & (F.length("body") > 0)
    return (pages.filter(cond)
            .select("source", "source_id", "page_type", "page_no", "url", "http_code", "body",
                    "fetched_at", *carry)
            .withColumn("body_sha", F.sha2("body", 256)))


def distinct_pages_output(rows: DataFrame, position: list[str]) -> DataFrame:
    """Output rows of distinct pages: identical re-landed pages count once."""
    return rows.dropDuplicates(PAGE_ID + position)


def _arrow_type(dt) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def map_pages(df: DataFrame, parse: Callable[[dict], list[dict]], schema: str,
              carry: list[str] = ()) -> DataFrame:
    """Run a per-page parser over ``df`` with ``mapInArrow``; ``parse`` returns output rows.

    ``carry`` names input columns copied into every output row (the page
    identity), and must be part of ``schema``; the body itself never leaves
    the task.  Rows are handed on after every ``HELD_CHARS`` of page text, since
    parsed pages take many times the memory of their text.
    """
    spark_schema = StructType.fromDDL(schema)
    fields = [(f.name, _arrow_type(f.dataType)) for f in spark_schema.fields]
    arrow_schema = pa.schema(fields)
    names = [n for n, _ in fields]
    carried = list(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = {n: [] for n in names}, 0
            for i in range(batch.num_rows):
                row = {k: column[i].as_py() for k, column in zip(batch.schema.names, batch.columns)}
                held += sum(len(v) for v in row.values() if isinstance(v, str))
                for rec in parse(row):
                    for c in carried:
                        rec[c] = row[c]
                    for n in names:
                        out[n].append(rec.get(n))
                if held >= HELD_CHARS or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                    out, held = {n: [] for n in names}, 0

    ship_package(df.sparkSession)
    return df.mapInArrow(run, spark_schema)


PAGE_ID_SCHEMA = ("source string, source_id string, page_type string, page_no int, url string,"
                  " http_code int, fetched_at timestamp, body_sha string")


def map_site_pages(src: DataFrame, parse: Callable[[dict], list[dict]], schema: str,
                   carry: list[str] = ()) -> DataFrame:
    """``map_pages`` over ``site_pages`` output, with the page identity and the flags in ``carry``."""
    flags = "".join(f", {c} boolean" for c in carry)
    return map_pages(src, parse, f"{schema}, {PAGE_ID_SCHEMA}{flags}", carry=[*PAGE_ID, *carry])


# ----------------------------------------------------------------------------- nodes of pages

LISTED = (f"elements array<struct<{ELEMENT.replace(' ', ':').replace(',:', ',')}>>, texts array<struct<{TEXT.replace(' ', ':').replace(',:', ',')}>>,"
          " reviews array<struct<author:string,text:string,date:string,score:string>>, problem string")
SITE_PAGES = (("mal", "info"), ("mal", "reviews"), ("mal", "recommendations"),
              ("animeplanet", "overview"), ("animeplanet", "recommendations"),
              ("animeplanet", "reviews"), ("mangaupdates", "series"))


def _listed(row: dict) -> list[dict]:
    """The elements of one page, or what keeps it from being read; one bad page must not fail a job."""
    if row["http_code"] != 200 or not row["body"]:
        return [{}]
    try:
        found = page_elements(row["body"])
    except Exception as problem:
        return [{"problem": repr(problem)[:500]}]
    data = next((dict(e["attributes"]).get("#text") for e in found["elements"]
                 if e["tag"] == "script" and ("type", "application/ld+json") in e["attributes"]), None)
    return [found | {"reviews": list(scripts.linked_reviews(data))}]


def _listed_pages(pages: DataFrame, kinds: tuple[tuple[str, str], ...], failed: bool = False, carry: list[str] = ()) -> DataFrame:
    """Landed pages of the given kinds with their elements, copies included."""
    wanted = F.lit(False)
    for source, page_type in kinds:
        wanted = wanted | ((F.col("source") == source) & (F.col("page_type") == page_type))
    src = site_pages(pages, [s for s, _ in kinds], [t for _, t in kinds], ok_only=not failed, with_body=not failed, carry=carry)
    return map_site_pages(src.filter(wanted), _listed, LISTED, carry)


def page_nodes(pages: DataFrame, *kinds: tuple[str, str], failed: bool = False,
               carry: list[str] = ()) -> DataFrame:
    """One row per distinct page of the given (source, page type) pairs, with its nodes.

    ``problem`` tells why a page could not be read.  ``failed`` also returns
    pages without content, which have no nodes.  ``carry`` names boolean
    columns of the pages to keep.
    """
    return (_listed_pages(pages, kinds, failed, carry)
            .select(*PAGE_ID, *carry, "problem", page_rules.page_nodes(kinds).alias("nodes")).dropDuplicates(PAGE_ID))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Site pages that could not be parsed, with the reason."""
    return (_listed_pages(pages, (*SITE_PAGES, ("mal", "ranking"))).filter(F.col("problem").isNotNull())
            .select(*PAGE_ID, "problem").dropDuplicates(PAGE_ID)
            .select("source", "source_id", "page_type", "page_no", "fetched_at", "url", "problem"))


def _nodes(kind: str) -> Column:
    return F.filter("nodes", lambda n: n["kind"] == kind)


def _first(kind: str) -> Column:
    return F.get(_nodes(kind), F.lit(0))


def _ranked(rows: DataFrame, items: Column, name: str, *columns: Column | str) -> DataFrame:
    """One row per item of a page's list, numbered from 1."""
    listed = rows.select("*", F.posexplode(items).alias("__at", "item"))
    return listed.select("source", "source_id", "page_type", "page_no", "fetched_at",
                         (F.col("__at") + 1).cast("int").alias(name), *columns)


def _first_per(items: Column, key: str) -> Column:
    """The items without those whose key an earlier one has."""
    return F.transform(F.array_distinct(F.transform(items, lambda i: i[key])),
                       lambda k: F.get(F.filter(items, lambda i: i[key] == k), F.lit(0)))


def _limited(items: Column, limit: int | None) -> Column:
    return items if limit is None else F.slice(items, 1, limit)


# ----------------------------------------------------------------------------- ranking ids

def extract_ranking_ids(pages: DataFrame) -> DataFrame:
    """Distinct numeric title ids of ranking pages with the first page they appear on."""
    linked = page_nodes(pages, ("mal", "ranking")).select(
        "page_no", F.filter("nodes", lambda n: n["link"] != "").alias("links"))
    best = linked.withColumn("best", F.array_min(F.transform("links", lambda n: n["kind"])))
    link = best.select("page_no", "best", F.explode("links").alias("n")).filter("n.kind = best")
    parts = link.select("page_no", F.split("n.link", "/").alias("parts"))
    after = F.get("parts", F.array_position("parts", "manga").cast("int"))
    return (parts.filter(F.array_contains("parts", "manga") & after.rlike("^[0-9]+$"))
            .select(after.try_cast("bigint").alias("mal_id"), "page_no").filter("mal_id is not null")
            .groupBy("mal_id").agg(F.min("page_no").alias("first_page")))


# ----------------------------------------------------------------------------- info and overview

def _one_per_fetch(rows: DataFrame) -> DataFrame:
    """One parsed page per (source_id, fetched_at): a re-landed copy is the same fetch."""
    return last_by(rows, ["source_id", "fetched_at"], [F.col("page_no"), F.col("body_sha")])


INFO_COLUMNS = ["source_id", "fetched_at", *page_rules.INFO_FIELDS]


def labeled_info(nodes: DataFrame) -> DataFrame:
    fields = _first("info")["more"]
    return nodes.select(*PAGE_ID, *[fields[f].alias(f) for f in page_rules.INFO_FIELDS])


def extract_labeled_info(pages: DataFrame) -> DataFrame:
    return _one_per_fetch(labeled_info(page_nodes(pages, ("mal", "info")))).select(*INFO_COLUMNS)


OVERVIEW_COLUMNS = ["source_id", "fetched_at", "title", "synopsis", "rating", "image", "authors",
                    "genres"]


def title_overview(nodes: DataFrame) -> DataFrame:
    """Overview fields: the element on the page if there is one, else the matching meta tag."""
    def either(element: str, meta: str, value: Column) -> Column:
        return F.when(_first(element).isNotNull(), value).otherwise(_first(meta)["more"]["content"])

    def texts(kind: str) -> Column:
        return F.array_distinct(F.filter(F.transform(_nodes(kind), lambda n: n["text"]), lambda t: t != ""))

    image = F.when(_first("image_meta").isNotNull(), _first("image_meta")["more"]["content"])
    return nodes.select(
        *PAGE_ID, either("heading", "heading_meta", _first("heading")["text"]).alias("title"),
        F.coalesce(either("synopsis", "synopsis_meta", _first("synopsis")["text"]), F.lit("")).alias("synopsis"),
        either("rating", "rating_meta", _first("rating")["text"]).alias("rating"),
        image.otherwise(_first("image")["more"]["src"]).alias("image"),
        texts("author").alias("authors"), texts("genre").alias("genres"))


def extract_title_overview(pages: DataFrame) -> DataFrame:
    return _one_per_fetch(title_overview(page_nodes(pages, ("animeplanet", "overview")))).select(*OVERVIEW_COLUMNS)


# ----------------------------------------------------------------------------- reviews

REACTIONS = ("nice", "love_it", "funny", "confusing", "informative", "well_written", "creative")
REVIEW_COLUMNS = ["source_id", "page_no", "fetched_at", "position", "review_id", "text",
                  "author", "score", "post_time", "episodes_seen", "verdict", "profile_url"]


def scored_reviews(nodes: DataFrame, longest: int | None = 3000) -> DataFrame:
    """Reviews with an id and a text of 5 or more characters, in page order, with their raw reactions."""
    def review(n: Column) -> Column:
        more = n["more"]
        link = F.coalesce(more["open_link"], more["review_link"], F.lit(""))
        text = F.trim(F.regexp_replace(F.coalesce(more["text"], more["body"], F.lit("")), r"(?U)\s+", " "))
        parts = [F.coalesce(more[c], F.lit("")).alias(c)
                 for c in ("author", "score", "post_time", "episodes_seen", "verdict")]
        return F.struct(F.substring_index(link, "/", -1).alias("review_id"), text.alias("text"), *parts,
                        F.trim(F.coalesce(more["profile_link"], F.lit(""))).alias("profile_url"),
                        more["reactions"].alias("reactions"))

    kept = F.filter(F.transform(_nodes("review"), review), lambda r: (r["review_id"] != "") & (F.length(r["text"]) >= 5))
    rows = _ranked(nodes, kept, "position", "item.*")
    return rows if longest is None else rows.withColumn("text", F.substring("text", 1, longest))


def scored_review_rows(pages: DataFrame) -> DataFrame:
    """Every kept review of distinct landed review pages, with its reactions as JSON text."""
    return scored_reviews(page_nodes(pages, ("mal", "reviews")))


def extract_scored_reviews(pages: DataFrame) -> DataFrame:
    return scored_review_rows(pages).select(*REVIEW_COLUMNS)


def expand_review_reactions(reviews: DataFrame) -> DataFrame:
    """Seven named reaction counts from each review's JSON.

    JSON without the key ``count`` gives 0 throughout, whatever its value is;
    missing trailing counts are 0; a count that is no bigint, and every count
    of unreadable JSON, is NULL.
    """
    # Anything after the first value shows once brackets are put around the text.
    whole = F.try_parse_json(F.concat(F.lit("["), "reactions", F.lit("]")))
    readable = F.try_parse_json("reactions").isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull() & whole.isNotNull()
    keys, counts = F.json_object_keys("reactions"), F.from_json("reactions", "count array<string>")["count"]

    def count(i: int) -> Column:
        return (F.when(~F.coalesce(readable, F.lit(False)), None).when(~F.coalesce(F.array_contains(keys, "count"), F.lit(False)), 0)
                .when(F.size(counts) <= i, 0).otherwise(F.get(counts, F.lit(i)).try_cast("bigint")))

    return reviews.select("source_id", "page_no", "fetched_at", "position",
                          *[count(i).cast("bigint").alias(name) for i, name in enumerate(REACTIONS)])


# ----------------------------------------------------------------------------- comments

COMMENT_PAGES = (("mangaupdates", "series"), ("animeplanet", "reviews"))


def _comment_texts() -> Column:
    def texts(kind: str) -> Column:
        return F.filter(F.transform(_nodes(kind), lambda n: n["text"]), lambda t: t != "")
    return F.when(F.size(texts("comment")) > 0, texts("comment")).otherwise(texts("other comment"))


def comments(nodes: DataFrame) -> DataFrame:
    return _ranked(nodes, _comment_texts(), "position", F.col("item").alias("text"))


def extract_comments(pages: DataFrame) -> DataFrame:
    return (comments(page_nodes(pages, *COMMENT_PAGES))
            .select("source", "source_id", "page_no", "fetched_at", "position", "text"))


def extract_jsonld_reviews(pages: DataFrame) -> DataFrame:
    """JSON-LD reviews of review pages that have no DOM reviews."""
    silent = page_nodes(pages, ("animeplanet", "reviews")).filter(F.size(_comment_texts()) == 0)
    more = F.col("item.more")
    return (_ranked(silent, _nodes("linked review"), "position", more["author"].alias("author"),
                    more["text"].alias("text"))
            .select("source_id", "fetched_at", "position", "author", "text"))


def extract_rated_reviews(pages: DataFrame) -> DataFrame:
    """JSON-LD reviews with score and date, of review pages that show no reviews themselves.

    Pages landed several times at one moment count once, by their greatest body.
    """
    shown = F.exists("nodes", lambda n: n["kind"].isin("comment", "other comment") & (n["text"] != ""))
    nodes = page_nodes(_one_body(pages, ["source_id", "fetched_at"]), ("animeplanet", "reviews")).filter(~shown)
    more = F.col("item.more")
    return (_ranked(nodes, _nodes("linked review"), "position", more["author"].alias("author"),
                    guarded_double(more["score"]).alias("score"), more["date"].alias("review_date"),
                    more["text"].alias("text"))
            .select("source_id", "fetched_at", "position", "author", "score", "review_date", "text"))


def _one_body(pages: DataFrame, fetch: list[str]) -> DataFrame:
    """One page with content per site, page type and fetch: the one with the greatest body."""
    ok = pages.filter((F.col("http_code") == 200) & (F.col("body") != ""))
    return last_by(ok, ["source", "page_type", *fetch], [F.col("body"), F.col("page_no"), F.col("url")])


def extract_attributed_comments(pages: DataFrame) -> DataFrame:
    """Comments of series comment pages with commenter and date, in page order; empty ones are left out."""
    found = page_nodes(_one_body(pages, ["source_id", "page_no", "fetched_at"]), ("mangaupdates", "comments"))
    more = F.col("item.more")
    kept = F.filter(_nodes("signed comment"), lambda n: n["more"]["content"] != "")
    return (_ranked(found, kept, "position", more["commenter"].alias("commenter"), more["date"].alias("comment_date"),
                    more["content"].alias("content"))
            .select("source_id", "page_no", "fetched_at", "position", "commenter", "comment_date", "content"))


def extract_anime_info(pages: DataFrame) -> DataFrame:
    """The information panel of animation pages as text fields, one row per fetch."""
    fields = _first("info")["more"]
    return (page_nodes(_one_body(pages, ["source_id", "fetched_at"]), ("mal", "anime"))
            .select("source_id", "fetched_at", *[fields[f].alias(f) for f in page_rules.ANIME_FIELDS]))


# ----------------------------------------------------------------------------- recommendations

def id_recommendations(nodes: DataFrame, limit: int | None = 20, longest_reason: int | None = 200) -> DataFrame:
    """Recommended titles by numeric id: the first link of each id, in order of preference."""
    beside = lambda n: F.coalesce(n["more"]["beside"], F.lit(""))

    def title(n: Column) -> Column:
        return F.struct(F.regexp_extract(n["link"], "/manga/([0-9]+)(?:/|$)", 1).alias("rec_id"),
                        F.substring_index(F.substring_index(n["link"], "/manga/", 2), "/manga/", -1).alias("path"),
                        n["text"].alias("title"), n["link"].alias("url"),
                        (beside(n) if longest_reason is None else F.substring(beside(n), 1, longest_reason)).alias("reason"))

    links = F.filter(F.transform(_nodes("recommended"), title),
                     lambda t: (F.length(t["title"]) >= 2) & t["path"].rlike("^[0-9]+(/|$)"))
    held = nodes.withColumn("links", links)
    return _ranked(held, _limited(_first_per(F.col("links"), "rec_id"), limit), "rank",
                   "item.rec_id", "item.title", "item.url", "item.reason")


def extract_id_recommendations(pages: DataFrame) -> DataFrame:
    return (id_recommendations(page_nodes(pages, ("mal", "recommendations")))
            .select("source_id", "fetched_at", "rank", "rec_id", "title", "url", "reason"))


def series_recommendations(nodes: DataFrame) -> DataFrame:
    """Series links of series pages, in page order with repeats; the id is what follows the last '/series/'."""
    key = F.regexp_extract(F.substring_index("item.link", "/series/", -1), "^[^/?#]*", 0)
    return _ranked(nodes, _nodes("series"), "rank", key.alias("rec_id"), F.col("item.text").alias("title"),
                   F.col("item.link").alias("url"))


def extract_series_recommendations(pages: DataFrame) -> DataFrame:
    return (series_recommendations(page_nodes(pages, ("mangaupdates", "series")))
            .select("source_id", "page_no", "fetched_at", "rank", "rec_id", "title", "url"))


SLUG_SITE_BASE = "https://ap.example.test"
RECOMMENDING = "recommend|you might like|similar"


def slug_recommendations(nodes: DataFrame, limit: int | None = 50, base: str = SLUG_SITE_BASE) -> DataFrame:
    """Recommended titles by slug.

    The first block that opens with a word of recommendation and holds title
    links gives all of them; without such a block, the page's title links do,
    the first of each slug.
    """
    def title(n: Column) -> Column:
        link = F.trim(n["link"])
        slug = F.substring_index(F.substring_index(F.substring_index(link, "/manga/", -1), "?", 1), "#", 1)
        return F.struct(n["more"]["number"].cast("int").alias("number"), F.trim(slug, F.lit("/")).alias("slug"),
                        F.when(link.startswith("/"), F.concat(F.lit(base), link)).otherwise(link).alias("url"))

    titles = nodes.withColumn("titles", F.filter(F.transform(_nodes("title"), title), lambda t: t["slug"] != ""))

    def inside(block: Column) -> Column:
        first, last = block["more"]["first"].cast("int"), block["more"]["last"].cast("int")
        return F.filter("titles", lambda t: t["number"].between(first, last))

    opening = F.filter(_nodes("block"), lambda b: F.lower(b["more"]["opening"]).rlike(RECOMMENDING))
    own = F.get(F.filter(F.transform(opening, inside), lambda links: F.size(links) > 0), F.lit(0))
    chosen = titles.withColumn("own", own)
    return _ranked(chosen, F.coalesce("own", _limited(_first_per(F.col("titles"), "slug"), limit)), "rank",
                   "item.slug", "item.url")


def extract_slug_recommendations(pages: DataFrame) -> DataFrame:
    return (slug_recommendations(page_nodes(pages, ("animeplanet", "overview"), ("animeplanet", "recommendations")))
            .select("source_id", "page_type", "fetched_at", "rank", "slug", "url"))


# ----------------------------------------------------------------------------- videos

def extract_embedded_json(pages: DataFrame) -> DataFrame:
    """The embedded initial-data object of video search pages (NULL when absent or invalid)."""
    src = site_pages(pages, "video", ["search"], ok_only=False, with_body=False)
    rows = map_site_pages(src, lambda r: [{"data": scripts.embedded_json(r["body"] or "")}],
                          "data string")
    return distinct_pages_output(rows, []).select("source_id", "fetched_at", "data")


RUNS = "struct<runs:array<struct<text:string>>,simpleText:string>"
CHANNEL = "struct<text:string,navigationEndpoint:struct<browseEndpoint:struct<browseId:string>>>"
VIDEO = (f"videoId string, title {RUNS}, ownerText struct<runs:array<{CHANNEL}>>, viewCountText {RUNS}, "
         f"shortViewCountText {RUNS}, defaultAudioLanguage string, defaultLanguage string, descriptionSnippet {RUNS}, "
         f"detailedMetadataSnippets array<struct<snippetText:{RUNS}>>")
VIDEO_ROW_COLUMNS = ["source_id", "fetched_at", "position", "video_id", "title", "channel_title",
                     "channel_id", "view_text", "audio_language", "default_language",
                     "description"]


def _runs(text: Column) -> Column:
    """The joined text of the runs; NULL without any."""
    return F.nullif(F.array_join(F.transform(text["runs"], lambda r: r["text"]), ""), F.lit(""))


def video_rows(pages: DataFrame) -> DataFrame:
    """Every video object in the embedded data of search pages, in page order."""
    src = site_pages(pages, "video", ["search"], ok_only=False, with_body=False)

    def objects(r: dict) -> list[dict]:
        data = scripts.embedded_json(r["body"] or "")
        return [{"videos": scripts.video_objects(data)}] if data else []

    found = distinct_pages_output(map_site_pages(src, objects, "videos array<string>"), [])
    listed = F.filter(F.transform("videos", lambda v: F.from_json(v, VIDEO)), lambda v: v["videoId"] != "")
    v = F.col("item")
    channel = F.get(v["ownerText"]["runs"], F.lit(0))
    views = F.coalesce(v["viewCountText"], v["shortViewCountText"])
    snippet = F.coalesce(v["descriptionSnippet"], F.get(v["detailedMetadataSnippets"], F.lit(0))["snippetText"])
    return _ranked(
        found, listed, "position", v["videoId"].alias("video_id"),
        F.coalesce(_runs(v["title"]), v["title"]["simpleText"], F.lit("")).alias("title"),
        channel["text"].alias("channel_title"),
        channel["navigationEndpoint"]["browseEndpoint"]["browseId"].alias("channel_id"),
        F.coalesce(F.nullif(views["simpleText"], F.lit("")), _runs(views)).alias("view_text"),
        v["defaultAudioLanguage"].alias("audio_language"), v["defaultLanguage"].alias("default_language"),
        _runs(snippet).alias("description")).select(*VIDEO_ROW_COLUMNS)


def extract_videos(pages: DataFrame, base: str = VIDEO_BASE) -> DataFrame:
    rows = video_rows(pages)
    return rows.select(
        "source_id", "fetched_at", "position", "video_id", "title", "channel_title",
        "channel_id", "view_text", view_count("view_text").alias("view_count"),
        F.concat(F.lit(f"{base}/watch?v="), "video_id").alias("video_url"),
        F.when(F.col("channel_id").isNotNull(),
               F.concat(F.lit(f"{base}/channel/"), "channel_id")).alias("channel_url"))


VIDEO_ID = '"videoId":"([A-Za-z0-9_-]{11})"'


def extract_video_ids(pages: DataFrame, cap: int = 50) -> DataFrame:
    """Archived path: video ids of search pages and the view count of watch pages, from their scripts."""
    src = site_pages(pages, "video", ["search", "watch"], ok_only=False, with_body=False)
    read = map_site_pages(src, _listed, LISTED)
    held = lambda part: F.filter(F.transform(F.filter("elements", lambda e: e["tag"] == "script"),
                                             lambda e: e["attributes"]["#text"]), lambda t: t.contains(part))
    ids = F.flatten(F.transform(held("ytInitialData"), lambda t: F.regexp_extract_all(t, F.lit(VIDEO_ID), F.lit(1))))
    views = F.nullif(F.regexp_extract(F.get(held("viewCount"), F.lit(0)), '"viewCount":"([0-9]+)"', 1), F.lit(""))
    found = distinct_pages_output(read.select(*PAGE_ID, ids.alias("ids"), views.alias("views")), [])
    search = _ranked(found.filter(F.col("page_type") == "search"), _limited(F.array_distinct("ids"), cap), "position",
                     F.lit("search").alias("kind"), F.col("item").alias("video_id"),
                     F.lit(None).cast("bigint").alias("view_count"))
    watch = (found.filter(F.col("page_type") == "watch")
             .select(F.lit("watch").alias("kind"), "source_id", "fetched_at", F.lit(1).alias("position"),
                     F.col("source_id").alias("video_id"), F.col("views").try_cast("bigint").alias("view_count")))
    columns = ["kind", "source_id", "fetched_at", "position", "video_id", "view_count"]
    return search.select(*columns).unionByName(watch.filter("view_count > 0"))
