"""Site crawl data: URL keys, blocked pages, manifests, API responses, envelopes and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.functions.times import epoch_seconds, utc_iso_text
from tankobon.operators.ordering import last_by, number_within

# Lower-cased body markers of challenge or block pages on the title sites.
SITE_BLOCK_MARKERS = ("verifying you are human", "just a moment", "cdn-cgi/challenge-platform",
                      "__cf_chl_tk", "turnstile", "cf_chl_", "ray id:", "challenge-platform")
# Case-sensitive body markers of the video site's block page.
VIDEO_BLOCK_MARKERS = ("Our systems have detected unusual traffic", "verify you are human")


def blocked(source: Column, code: Column, body: Column) -> Column:
    """True when a landed page is a block or challenge rather than content."""
    b = F.coalesce(body, F.lit(""))
    low = F.lower(b)
    site = (code == 403)
    for m in SITE_BLOCK_MARKERS:
        site = site | low.contains(m)
    video = (code == 429)
    for m in VIDEO_BLOCK_MARKERS:
        video = video | b.contains(m)
    return F.when(source == "video", video).otherwise(site)


def flag_blocked_pages(pages: DataFrame) -> DataFrame:
    return pages.select("source", "source_id", "page_type", "page_no", "fetched_at",
                        blocked(F.col("source"), F.col("http_code"), F.col("body")).alias("blocked"))


def site_key(source: Column, url: Column) -> Column:
    """The title key a site puts in its URLs: numeric id, slug or series id."""
    mal = F.nullif(F.regexp_extract(url, r"^.*?/manga/(\d*)", 1), F.lit(""))
    after_last = F.regexp_extract(url, r"^.*/manga/(.*)$", 1)
    slug = F.regexp_extract(after_last, r"^/*([^/?#]*)", 1)
    ap = F.when(url.contains("/manga/") & (slug != ""), slug)
    mu = F.when(url.contains("/series/"), F.regexp_extract(url, r"/series/([^/?#]*)", 1))
    return (F.when(source == "mal", mal).when(source == "animeplanet", ap)
            .when(source == "mangaupdates", mu))


SITE_BASES = {"mal": "https://mal.example.test", "animeplanet": "https://ap.example.test",
              "mangaupdates": "https://mu.example.test"}


def absolute_url(source: Column, url: Column) -> Column:
    out = url
    for s, base in SITE_BASES.items():
        out = F.when((source == s) & url.startswith("/"), F.concat(F.lit(base), url)).otherwise(out)
    return out


def extract_url_keys(pages: DataFrame) -> DataFrame:
    """One row per distinct site URL with its source (smallest if several) and title key."""
    urls = (pages.filter(F.col("source").isin(*SITE_BASES))
            .select("source", absolute_url(F.col("source"), F.col("url")).alias("url"))
            .groupBy("url").agg(F.min("source").alias("source")))
    return urls.select("url", "source", site_key(F.col("source"), F.col("url")).alias("site_key"))


# ----------------------------------------------------------------------------- manifests

MANIFEST_SCHEMA = "baseUrl string, chapter struct<hash:string, data:array<string>>"


def manifests(pages: DataFrame) -> DataFrame:
    """``chapter_id``, ``fetched_at`` and ``body`` of readable page manifests."""
    j = F.from_json("body", MANIFEST_SCHEMA)
    return (pages.filter((F.col("source") == "catalog_api") & (F.col("page_type") == "manifest")
                         & (F.col("http_code") == 200) & F.col("body").isNotNull())
            .filter(j["baseUrl"].isNotNull() & j["chapter"]["hash"].isNotNull() & j["chapter"]["data"].isNotNull())
            .select(F.col("source_id").alias("chapter_id"), "fetched_at", "body"))


def manifest_pages(landed: DataFrame) -> DataFrame:
    """One row per page image of each chapter's latest manifest."""
    latest = (last_by(landed, ["chapter_id"], [F.col("fetched_at"), F.col("body")])
              .select("chapter_id", F.from_json("body", MANIFEST_SCHEMA).alias("j")))
    return (latest.select("chapter_id", "j.baseUrl", "j.chapter.hash",
                          F.size("j.chapter.data").alias("total_pages"),
                          F.posexplode("j.chapter.data").alias("pos", "file"))
            .select("chapter_id", (F.col("pos") + 1).cast("int").alias("page_number"),
                    F.concat_ws("/", "baseUrl", F.lit("data"), "hash", "file").alias("url"),
                    F.col("total_pages").cast("int").alias("total_pages")))


def chapter_pages(pages: DataFrame) -> DataFrame:
    """One row per page image of a chapter from its latest landed manifest."""
    return manifest_pages(manifests(pages))


# ----------------------------------------------------------------------------- GraphQL media

GRAPHQL_SCHEMA = (
    "data struct<Page:struct<media:array<struct<id:bigint,"
    " recommendations:struct<edges:array<struct<node:struct<mediaRecommendation:"
    "struct<id:bigint, title:struct<romaji:string>>>>>>,"
    " reviews:struct<nodes:array<struct<summary:string, body:string>>>>>>>"
)


def flatten_graphql_media(pages: DataFrame) -> DataFrame:
    """Recommendation and review rows of landed GraphQL media responses."""
    bodies = (pages.filter((F.col("source") == "anilist") & (F.col("http_code") == 200)
                           & F.col("body").isNotNull())
              .select("body").distinct()
              .select(F.from_json("body", GRAPHQL_SCHEMA).alias("j"))
              .filter(F.col("j").isNotNull()))
    media = bodies.select(F.explode("j.data.Page.media").alias("m"))
    recs = (media.select(F.col("m.id").alias("media_id"),
                         F.filter(F.transform("m.recommendations.edges",
                                              lambda e: e["node"]["mediaRecommendation"]),
                                  lambda r: r["title"]["romaji"] != "").alias("rs"))
            .select("media_id", F.posexplode("rs").alias("pos", "r"))
            .select("media_id", F.lit("recommendation").alias("kind"),
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("r.id").alias("target_id"), F.col("r.title.romaji").alias("text")))

    def pick(n: Column) -> Column:
        return F.when(n["summary"].isNotNull() & (n["summary"] != ""), n["summary"]).otherwise(n["body"])

    revs = (media.select(F.col("m.id").alias("media_id"),
                         F.filter(F.transform("m.reviews.nodes", pick),
                                  lambda t: t.isNotNull() & (t != "")).alias("ts"))
            .select("media_id", F.posexplode("ts").alias("pos", "text"))
            .select("media_id", F.lit("review").alias("kind"),
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.lit(None).cast("bigint").alias("target_id"), "text"))
    return recs.unionByName(revs)


# ----------------------------------------------------------------------------- crawl documents

def resolve_recommendation_ids(docs: DataFrame) -> DataFrame:
    """The recommended title's id in each loosely shaped recommendation record."""
    recs = docs.select("manga_id", F.posexplode("recommendations").alias("pos", "raw"))
    v = F.try_parse_json("raw")

    def digits(c: Column) -> Column:
        return F.nullif(F.regexp_extract(c, r"/manga/(\d+)", 1), F.lit(""))

    def string_at(path: str) -> Column:
        val = F.try_variant_get(v, path, "string")
        return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING", val)

    e0 = F.variant_get(v, "$.entry[0]", "variant")
    e0_obj = F.schema_of_variant(e0).startswith("OBJECT")
    entry_mal = F.when(e0_obj, F.try_variant_get(v, "$.entry[0].mal_id", "string"))
    entry_url = F.when(e0_obj & F.try_variant_get(v, "$.entry[0].url", "string").isNotNull(),
                       digits(F.try_variant_get(v, "$.entry[0].url", "string")))
    rec = F.coalesce(entry_mal, entry_url,
                     digits(string_at("$.url")), digits(string_at("$.recommendation_url")),
                     digits(string_at("$.href")),
                     digits(F.col("raw")))
    return recs.select("manga_id", (F.col("pos") + 1).cast("int").alias("position"),
                       rec.alias("rec_manga_id"))


def reverse_recommendations(resolved: DataFrame, target: Column | None = None) -> DataFrame:
    """Titles that recommend ``target`` (default: the most recommended id), with counts."""
    hits = resolved.filter(F.col("rec_manga_id").isNotNull())
    if target is None:
        per_target = (hits.groupBy("rec_manga_id")
                      .agg(F.countDistinct("manga_id").alias("n")))
        target = per_target.agg(F.min_by("rec_manga_id", F.struct(
            -F.col("n"), F.col("rec_manga_id").try_cast("decimal(38,0)"),
            F.col("rec_manga_id")))).scalar()
    return (hits.filter(F.col("rec_manga_id") == target)
            .groupBy("manga_id").agg(F.count(F.lit(1)).cast("int").alias("times")))


def top_reviewed_titles(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` crawled titles with the most reviews; ties go to the smaller id."""
    counted = docs.select("manga_id",
                          F.coalesce(F.size("reviews"), F.lit(0)).cast("int").alias("review_count"))
    top = counted.orderBy(F.col("review_count").desc(), F.col("manga_id").asc()).limit(k)
    w = Window.orderBy(F.col("review_count").desc(), F.col("manga_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "manga_id", "review_count")


def page_of(df: DataFrame, order: list[Column], skip: int, limit: int,
            predicate: Column | None = None) -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of a filtered list in ``order``, with their 1-based position.

    Planned as a distributed top-k (each task keeps its best ``skip+limit``
    rows, one merge orders them), so the list is never sorted in one task.
    """
    rows = df.filter(predicate) if predicate is not None else df
    page = rows.orderBy(*order).offset(skip).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("int"))


def page_documents(docs: DataFrame, skip: int = 10, limit: int = 20) -> DataFrame:
    """One page of crawled titles that have reviews, in id order."""
    counted = docs.select("manga_id", F.size("reviews").cast("int").alias("review_count"))
    page = page_of(counted, [F.col("manga_id").asc()], skip, limit,
                   F.coalesce(F.col("review_count"), F.lit(0)) > 0)
    return page.select("position", "manga_id", "review_count")


# ----------------------------------------------------------------------------- envelopes

def _sizes(env: DataFrame) -> DataFrame:
    return env.select(
        "source", "status",
        F.greatest(F.coalesce(F.size("reviews"), F.lit(0)), F.lit(0)).alias("reviews"),
        F.greatest(F.coalesce(F.size("recommendations"), F.lit(0)), F.lit(0)).alias("recs"),
        F.col("main.title").alias("title"), F.col("main.synopsis").alias("synopsis"))


def source_run_summary(env: DataFrame) -> DataFrame:
    """Per source and overall (source NULL): rows, list sizes, successes and success rate."""
    s = _sizes(env)
    success = F.col("status").isin("ok", "no_reviews") | (F.col("reviews") > 0) | (F.col("recs") > 0)
    return (s.rollup("source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("reviews").cast("bigint").alias("reviews"),
                 F.sum("recs").cast("bigint").alias("recommendations"),
                 F.count_if(success).alias("successes"))
            .select("source", "rows", "reviews", "recommendations", "successes",
                    (F.lit(100.0) * F.col("successes") / F.col("rows")).alias("success_rate")))


def source_working_rate(env: DataFrame) -> DataFrame:
    """Per source, the share of envelopes carrying any review, recommendation, title or synopsis."""
    s = _sizes(env)
    works = ((F.col("reviews") > 0) | (F.col("recs") > 0)
             | (F.coalesce(F.col("title"), F.lit("")) != "")
             | (F.coalesce(F.col("synopsis"), F.lit("")) != ""))
    return (s.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(works).alias("working"))
            .select("source", "rows", "working",
                    (F.lit(100.0) * F.col("working") / F.col("rows")).alias("working_rate")))


# ----------------------------------------------------------------------------- paged results

def assemble_paged_results(page_counts: DataFrame, page_size: int = 20,
                           max_pages: int = 3) -> DataFrame:
    """Concatenate pages per title up to the first missing, failed, empty or short page.

    ``page_counts`` has ``source_id, page_no, http_code, reviews`` (one row per
    page, the latest fetch).  A page is taken when every page before it was
    taken and full; the stop page is found with a windowed minimum, so no
    title's pages are walked in a loop.
    """
    pc = page_counts.filter(F.col("page_no").between(1, max_pages))
    usable = (F.col("http_code") == 200) & (F.col("reviews") > 0)
    # the first page number that is not usable (missing pages are found by a gap)
    w = Window.partitionBy("source_id").orderBy("page_no")
    p = (pc.withColumn("usable", usable)
         .withColumn("expected", F.row_number().over(w))
         .withColumn("gap", F.col("page_no") != F.col("expected")))
    stop_before = (F.when(~F.col("usable") | F.col("gap"), F.col("page_no")))
    stop_after = F.when(F.col("usable") & (F.col("reviews") < page_size), F.col("page_no"))
    agg = (p.groupBy("source_id")
           .agg(F.min(stop_before).alias("sb"), F.min(stop_after).alias("sa")))
    limit = F.least(F.coalesce(F.col("sb") - 1, F.lit(max_pages)),
                    F.coalesce(F.col("sa"), F.lit(max_pages)), F.lit(max_pages))
    taken = (p.join(agg.select("source_id", limit.alias("last")), "source_id")
             .filter(F.col("page_no") <= F.col("last")))
    totals = taken.groupBy("source_id").agg(F.count(F.lit(1)).cast("int").alias("pages_used"),
                                            F.sum("reviews").cast("bigint").alias("reviews"),
                                            F.max("page_no").cast("int").alias("last_page"))
    ids = page_counts.select("source_id").distinct()
    return (ids.join(totals, "source_id", "left")
            .select("source_id", F.coalesce("pages_used", F.lit(0)).alias("pages_used"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    "last_page"))


# ----------------------------------------------------------------------------- comment and rec merges

def merge_comments(stored: DataFrame | None, comments: DataFrame) -> DataFrame:
    """Append, page by page, the comments whose text is not stored yet.

    A comment is kept when its page is the first page (in fetch order) where
    its text appears for that title and the text was not stored before;
    repeats within that page all survive.  Positions continue after the stored
    ones.  Per-title work is done with aggregates and per-page windows, so a
    title with a huge comment history is not sorted in one task.
    """
    c = comments.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    first_page = (c.groupBy("source_id", "text")
                  .agg(F.min(F.struct("fetched_at", "page_no")).alias("fp")))
    kept = (c.join(first_page, ["source_id", "text"])
            .filter(F.struct("fetched_at", "page_no") == F.col("fp")).drop("fp"))
    if stored is not None:
        kept = kept.join(stored.select("source_id", "text").distinct(), ["source_id", "text"],
                         "left_anti")
        base = stored.groupBy("source_id").agg(F.max("position").alias("__base"))
    numbered = number_within(kept, ["source_id"], ["fetched_at", "page_no"], ["position"],
                             "__pos").select("source_id", "__pos", "text")
    if stored is None:
        return numbered.select("source_id", F.col("__pos").alias("position"), "text")
    numbered = (numbered.join(base, "source_id", "left")
                .select("source_id",
                        (F.coalesce("__base", F.lit(0)) + F.col("__pos")).cast("int").alias("position"),
                        "text"))
    return stored.select("source_id", "position", "text").unionByName(numbered)


def merge_recommendations(slug_recs: DataFrame) -> DataFrame:
    """Overview recommendations in rank order, then dedicated-page ones with an unseen slug."""
    latest_time = (slug_recs.groupBy("source_id", "page_type")
                   .agg(F.max("fetched_at").alias("fetched_at")))
    latest = slug_recs.join(latest_time, ["source_id", "page_type", "fetched_at"])
    over = latest.filter(F.col("page_type") == "overview")
    dedicated = latest.filter(F.col("page_type") == "recommendations")
    fresh = dedicated.join(over.select("source_id", "slug"), ["source_id", "slug"], "left_anti")
    n_over = over.groupBy("source_id").agg(F.max("rank").alias("__n"))
    w = Window.partitionBy("source_id").orderBy("rank")
    tail = (fresh.join(n_over, "source_id", "left")
            .select("source_id",
                    (F.coalesce("__n", F.lit(0)) + F.row_number().over(w)).cast("int").alias("rank"),
                    "slug", "url", F.lit("recommendations").alias("origin")))
    head = over.select("source_id", F.col("rank").cast("int"), "slug", "url",
                       F.lit("overview").alias("origin"))
    return head.unionByName(tail)


# ----------------------------------------------------------------------------- envelopes from pages

ENVELOPE_PREFIX = {"mal": "mal_", "anilist": "anilist_", "animeplanet": "ap_", "mangaupdates": "mu_"}


def envelope_status(has_data: Column) -> Column:
    """Envelope status from the title page and the parts found.

    ``forbidden`` when the title page was a block or challenge, ``error`` when
    it failed otherwise, ``ok`` with data, ``forbidden_reviews`` without data
    because a review page was blocked, else ``no_reviews``.
    """
    blocked = F.coalesce(F.col("blocked"), F.lit(False))
    reviews_blocked = F.coalesce(F.col("reviews_blocked"), F.lit(0)) == 1
    return (F.when(blocked, "forbidden")
            .when(F.col("http_code") != 200, "error")
            .when(has_data, "ok")
            .when(reviews_blocked, "forbidden_reviews")
            .otherwise("no_reviews"))


def assemble_source_documents(info: DataFrame, reviews: DataFrame, recs: DataFrame) -> DataFrame:
    """One envelope per site and title from extracted parts.

    ``info``: ``source, source_id, fetched_at, source_url, http_code, blocked,
    reviews_blocked, title, synopsis`` (one row per site page fetch, the
    latest kept); ``reviews`` and ``recs``: ``source, source_id, position``
    plus fields.  The status follows ``envelope_status``; only the MAL title
    info counts as data.
    """
    latest = last_by(info, ["source", "source_id"], [F.col("fetched_at")])
    rv = (reviews.groupBy("source", "source_id")
          .agg(F.sort_array(F.collect_list(F.struct("position", "review"))).alias("rv")))
    rc = (recs.groupBy("source", "source_id")
          .agg(F.sort_array(F.collect_list(F.struct("position", "rec"))).alias("rc")))
    j = (latest.join(rv, ["source", "source_id"], "left").join(rc, ["source", "source_id"], "left"))
    prefix = F.lit(None).cast("string")
    for s, p in ENVELOPE_PREFIX.items():
        prefix = F.when(F.col("source") == s, F.lit(p)).otherwise(prefix)
    review_list = F.coalesce(F.transform("rv", lambda x: x["review"]), F.array())
    rec_list = F.coalesce(F.transform("rc", lambda x: x["rec"]), F.array())
    has_info = (F.col("source") == "mal") & ((F.coalesce("title", F.lit("")) != "")
                                             | (F.coalesce("synopsis", F.lit("")) != ""))
    has_data = (F.size(review_list) > 0) | (F.size(rec_list) > 0) | has_info
    status = envelope_status(has_data)
    return j.select(
        F.concat(prefix, F.col("source_id")).alias("_id"), "source", "source_id", "source_url",
        utc_iso_text("fetched_at").alias("fetched_at"),
        status.alias("status"),
        F.struct(F.col("http_code").cast("int").alias("code"),
                 F.when(F.col("http_code") != 200,
                        F.concat(F.lit("HTTP "), F.col("http_code"))).alias("error")).alias("http"),
        F.struct(F.col("title"), F.col("synopsis")).alias("main"),
        review_list.alias("reviews"), rec_list.alias("recommendations"))


# ----------------------------------------------------------------------------- API responses

STATISTICS_STRUCT = ("struct<follows:bigint, unavailableChaptersCount:bigint,"
                     " rating:struct<average:double, bayesian:double>,"
                     " comments:struct<threadId:bigint, repliesCount:bigint>>")


def unpack_statistics_responses(responses: DataFrame, body: str = "body",
                                requested_at: str = "requested_at") -> DataFrame:
    """Statistics responses (``{"statistics": {title id: statistics}}``) as snapshot rows.

    Each map entry becomes one snapshot whose id is ``{title id}_{epoch
    seconds}`` of the request time, the time kept as epoch-seconds text.
    Unparsable bodies give no rows.
    """
    parsed = responses.select(
        F.col(requested_at).alias("requested_at"),
        F.from_json(body, f"struct<result:string, statistics:map<string,{STATISTICS_STRUCT}>>")
        .alias("j"))
    epoch = F.unix_seconds("requested_at").cast("string")
    return (parsed.select("requested_at", F.explode("j.statistics").alias("mangaId", "statistics"))
            .select(F.concat_ws("_", "mangaId", epoch).alias("_id"), "mangaId",
                    utc_iso_text("requested_at").alias("fetched_at"),
                    epoch.alias("snapshotTime"), "statistics"))


def unpack_data_pages(responses: DataFrame, parent: str, body: str = "body") -> DataFrame:
    """Paged responses (``{"data": [...]}``) as one JSON document per element, tagged with the parent."""
    parsed = responses.select(F.col(parent).alias("parent_id"),
                              F.from_json(body, "struct<data:array<string>>").alias("j"))
    return (parsed.select("parent_id", F.posexplode("j.data").alias("pos", "document"))
            .select("parent_id", (F.col("pos") + 1).cast("int").alias("position"), "document",
                    F.get_json_object("document", "$.id").alias("id"),
                    F.get_json_object("document", "$.type").alias("type")))


def unpack_api_responses(pages: DataFrame) -> DataFrame:
    """Landed API responses as entity documents and statistics snapshots.

    An element of a paged list gives its JSON ``document`` with the title
    (``parent_id``) whose list it is from, and its ``position`` in the page.  An
    entry of a statistics map gives ``statistics``, with the title as parent.
    Failed and unreadable responses give nothing.
    """
    ok = pages.filter((F.col("source") == "catalog_api") & (F.col("http_code") == 200))
    lists = (unpack_data_pages(ok.filter(F.col("page_type") == "chapters")
                               .select(F.struct("source_id", "page_no", "fetched_at").alias("page"), "body").distinct(), "page")
             .select("type", "id", F.col("parent_id.source_id").alias("parent_id"), F.col("parent_id.page_no").alias("page_no"),
                     "position", F.col("parent_id.fetched_at").alias("fetched_at"), "document"))
    snapshots = (unpack_statistics_responses(ok.filter(F.col("page_type") == "statistics"), requested_at="fetched_at")
                 .select(F.lit("statistics").alias("type"), F.col("_id").alias("id"), F.col("mangaId").alias("parent_id"),
                         epoch_seconds("snapshotTime").alias("fetched_at"), "statistics").distinct())
    return lists.unionByName(snapshots, allowMissingColumns=True)


def assemble_envelope_facts(info: DataFrame, reviews: DataFrame, recs: DataFrame) -> DataFrame:
    """The store columns of the envelopes ``assemble_source_documents`` would build.

    Only list sizes are needed by the store, so reviews and recommendations
    are counted per title (a partial aggregate) instead of being collected
    into lists: a title with millions of reviews costs one counter.
    """
    latest = last_by(info, ["source", "source_id"], [F.col("fetched_at")])
    rv = reviews.groupBy("source", "source_id").agg(F.count(F.lit(1)).cast("int").alias("rv"))
    rc = recs.groupBy("source", "source_id").agg(F.count(F.lit(1)).cast("int").alias("rc"))
    j = latest.join(rv, ["source", "source_id"], "left").join(rc, ["source", "source_id"], "left")
    prefix = F.lit(None).cast("string")
    for s, p in ENVELOPE_PREFIX.items():
        prefix = F.when(F.col("source") == s, F.lit(p)).otherwise(prefix)
    n_rv = F.coalesce("rv", F.lit(0))
    n_rc = F.coalesce("rc", F.lit(0))
    has_info = (F.col("source") == "mal") & ((F.coalesce("title", F.lit("")) != "")
                                             | (F.coalesce("synopsis", F.lit("")) != ""))
    status = envelope_status((n_rv > 0) | (n_rc > 0) | has_info)
    return j.select(F.concat(prefix, F.col("source_id")).alias("_id"), "source", "source_id",
                    F.date_trunc("second", "fetched_at").alias("fetched_at"), status.alias("status"),
                    n_rv.cast("int").alias("review_count"), n_rc.cast("int").alias("recommendation_count"))
