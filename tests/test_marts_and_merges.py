"""Worked examples of the marts, the merge laws and the order-sensitive rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docs import docs
from tankobon.operators import incremental, marts, search, sites, star
from tankobon.operators.catalog import merge_creator_roles
from tankobon.operators.ordering import global_row_number


def test_chapter_patterns_example(spark):
    chapters = docs(spark, "chapter_docs", [
        {"_id": f"c{i}", "id": f"c{i}", "mangaId": "m1",
         "attributes": {"publishAt": f"2024-01-{d:02d}T10:00:00Z"}} for i, d in enumerate([1, 11, 31])])
    row = marts.chapter_patterns(chapters).collect()[0]
    assert row.num_chapters == 3 and row.avg_days_between_chapters == 10.0


def test_mart_title_without_children(spark):
    manga = docs(spark, "manga_docs", [{"_id": "s1", "id": "m1", "attributes": {
        "title": {"en": "T"}, "year": "2010.0", "status": "ongoing", "version": 1}}])
    empty = {n: docs(spark, n, []) for n in ("stat_snapshots", "chapter_docs", "tag_docs",
                                              "related_docs")}
    row = marts.fact_manga_popularity(manga, empty["stat_snapshots"], empty["chapter_docs"],
                                      empty["tag_docs"], empty["related_docs"]).collect()[0]
    assert row.year == 2010
    assert (row.avg_rating, row.total_follows, row.num_chapters, row.num_related_manga,
            row.avg_days_between_chapters) == (0.0, 0, 0, 0, 0.0)
    assert row.first_chapter_publish_date is None and row.tags_list is None
    assert row.related_types is None


def test_mart_build_keeps_rejects_and_violations(spark, tmp_path):
    """Two titles with known measures, one bad status, one rating out of range, one rejected document."""
    from tankobon.plans.mart_jobs import build_popularity_mart
    from tankobon.sources.schemas import CATALOG_COLLECTIONS
    given = {n: [] for n in CATALOG_COLLECTIONS} | {
        "manga_docs": [{"_id": "1", "id": "a", "attributes": {"title": {"en": "A"}, "status": "ongoing", "version": 1,
                                                              "tags": [{"id": "t1"}, {"id": "t2"}]}},
                       {"_id": "2", "id": "b", "attributes": {"title": {"en": "B"}, "status": "paused", "version": 1}},
                       {"_id": "3", "id": None, "attributes": {"version": 1}}],
        "tag_docs": [{"_id": "t1", "attributes": {"name": {"en": "Drama"}}}, {"_id": "t2", "attributes": {"name": {"en": "Action"}}}],
        "stat_snapshots": [{"_id": f"s{k}", "mangaId": m, "statistics": {"follows": f, "rating": {"average": r}}}
                           for k, (m, f, r) in enumerate([("a", 10, 8.0), ("a", 20, 6.0), ("b", 5, 11.0)])],
        "related_docs": [{"_id": "a", "relationships": [{"id": "b", "type": "manga", "related": "sequel"},
                                                        {"id": "x", "type": "author", "related": "sequel"}]}]}
    out = build_popularity_mart(spark, {n: docs(spark, n, rows) for n, rows in given.items()}, str(tmp_path))
    mart = {r.manga_id: r for r in spark.read.parquet(out["fact_manga_popularity"]).collect()}
    assert set(mart) == {"a", "b"}
    a = mart["a"]
    assert (a.total_follows, a.avg_rating, a.tags_list, a.num_related_manga, a.related_types) == (
        30, 7.0, "Action, Drama", 2, "sequel, sequel")
    report = {r.test_name: r.violations for r in spark.read.parquet(f"{out['tests']}/report").collect()}
    assert report == {"not_null": 0, "unique": 0, "accepted_range": 1, "accepted_values": 1}
    kept = {t: [r.manga_id for r in spark.read.parquet(f"{out['tests']}/{t}").collect()] for t in report}
    assert kept == {"not_null": [], "unique": [], "accepted_range": ["b"], "accepted_values": ["b"]}
    assert sum(r.rejected for r in spark.read.parquet(out["rejects"]).collect()) == 1


def test_related_series_counts_people_and_covers(spark):
    related = docs(spark, "related_docs", [{"_id": "m1", "relationships": [
        {"id": "r1", "type": "manga", "related": "sequel"},
        {"id": "a1", "type": "author"}, {"id": "c1", "type": "cover_art"}]}])
    row = marts.related_series(related).collect()[0]
    assert row.num_related_manga == 3 and row.related_types == "sequel"


def test_preferred_translation_example(spark):
    chapters = docs(spark, "chapter_docs", [
        {"_id": "1", "id": "e1", "mangaId": "m", "attributes": {"chapter": "1", "translatedLanguage": "en"}},
        {"_id": "2", "id": "v1", "mangaId": "m", "attributes": {"chapter": "1", "translatedLanguage": "vi"}},
        {"_id": "3", "id": "f2", "mangaId": "m", "attributes": {"chapter": "2", "translatedLanguage": "fr"}}])
    got = search.preferred_translation(star.fact_chapters(chapters)).collect()
    assert [(r.chapter, r.chapter_id, r.translated_language) for r in got] == [("1", "v1", "vi")]


def test_creator_roles_author_first(spark):
    manga = docs(spark, "manga_docs", [{"_id": "s", "id": "m", "relationships": [
        {"id": "p", "type": "artist"}, {"id": "p", "type": "author"}, {"id": "p", "type": "author"}]}])
    assert [r.role for r in merge_creator_roles(manga).collect()] == ["author,artist"]


def test_endpoint_metadata_404_is_partial_error(spark):
    d = docs(spark, "endpoint_docs", [{"_id": "mal_1", "manga_id": 1, "source": "x",
                                       "errors": {"metadata": "HTTP 404"},
                                       "http": {"metadata": 404}}])
    row = incremental.classify_endpoint_results(d).collect()[0]
    assert (row.status, row.has_data, row.failed_endpoints, row.metadata_code) == \
        ("partial_error", False, ["metadata"], 404)


def _comments(spark, rows):
    return spark.createDataFrame(rows, "source_id string, fetched_at timestamp, page_no int,"
                                       " position int, text string")


def test_merge_comments_keeps_repeats_within_a_page(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    c = _comments(spark, [("s", t0, 1, 1, "a"), ("s", t1, 1, 1, "a"), ("s", t1, 1, 2, "b"),
                          ("s", t1, 1, 3, "b")])
    got = sorted((r.position, r.text) for r in sites.merge_comments(None, c).collect())
    assert got == [(1, "a"), (2, "b"), (3, "b")]


def test_merge_comments_in_two_batches_equals_one(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    first = _comments(spark, [("s", t0, 1, 1, "a"), ("s", t0, 1, 2, "c")])
    second = _comments(spark, [("s", t1, 1, 1, "a"), ("s", t1, 1, 2, "b"), ("s", t1, 1, 3, "b")])
    both = sites.merge_comments(None, first.unionByName(second))
    stepwise = sites.merge_comments(sites.merge_comments(None, first), second)
    assert sorted(both.collect()) == sorted(stepwise.collect())


def _envelopes(spark):
    return docs(spark, "source_envelopes", [
        {"_id": "mal_1", "source": "mal", "source_id": "1", "status": "ok",
         "fetched_at": "2025-08-02T00:00:00Z", "reviews": [{"text": "x"}]},
        {"_id": "mal_1", "source": "mal", "source_id": "1", "status": "ok",
         "fetched_at": "2025-08-01T00:00:00Z"},
        {"_id": "mal_1", "source": "mal", "source_id": "1", "status": "error",
         "fetched_at": "2025-07-01T00:00:00Z"},
        {"_id": "mal_2", "source": "mal", "source_id": "2", "status": "no_reviews",
         "fetched_at": "2025-08-03T00:00:00Z"},
        {"_id": "mal_2", "source": "mal", "source_id": "2", "status": "ok",
         "fetched_at": "2025-08-03T00:00:00Z", "reviews": [{"text": "y"}]},
    ])


def test_first_admitted_wins_and_replay_changes_nothing(spark):
    env = _envelopes(spark)
    store = incremental.envelope_store_first_wins(None, env)
    got = {r._id: (r.fetched_at, r.status, r.review_count) for r in store.collect()}
    assert got == {"mal_1": (dt.datetime(2025, 8, 1), "ok", 0),
                   "mal_2": (dt.datetime(2025, 8, 3), "ok", 1)}
    replay = incremental.envelope_store_first_wins(store, env)
    assert sorted(replay.collect()) == sorted(store.collect())


def test_first_admitted_by_time_not_arrival(spark):
    env = _envelopes(spark)
    late = env.filter(F.col("fetched_at") >= "2025-08-02")
    early = env.filter(F.col("fetched_at") < "2025-08-02")
    facts = incremental.envelope_facts
    step1 = incremental.merge_first_admitted(None, facts(late).drop("http_code"))
    step2 = incremental.merge_first_admitted(step1, facts(early).drop("http_code"))
    whole = incremental.envelope_store_first_wins(None, env)
    assert sorted(step2.collect()) == sorted(whole.collect())


def test_latest_document_replaces_even_with_error(spark):
    env = docs(spark, "source_envelopes", [
        {"_id": "a", "source": "mal", "source_id": "1", "status": "ok", "fetched_at": "2025-08-01T00:00:00Z"},
        {"_id": "a", "source": "mal", "source_id": "1", "status": "error", "fetched_at": "2025-08-05T00:00:00Z",
         "http": {"code": 500}}])
    row = incremental.envelope_store_latest(env).collect()[0]
    assert (row.status, row.http_code) == ("error", 500)


def test_upsert_fields_overwrites_with_null_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "x", "y"), (2, "p", "q")], "k int, a string, b string")
    batch = spark.createDataFrame([(1, None), (3, "n")], "k int, a string")
    got = sorted(incremental.merge_upsert_fields(target, batch, "k", ["a"]).collect())
    assert [tuple(r) for r in got] == [(1, None, "y"), (2, "p", "q"), (3, "n", None)]


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(5)
    got = [(r.k, r.n) for r in global_row_number(df, ["k"], "n", 4).orderBy("k").collect()]
    assert [n for _, n in got] == list(range(1, len(got) + 1))


def test_incremental_cursor_keeps_ties_after_the_mark(spark):
    t = dt.datetime(2025, 8, 1)
    rows = spark.createDataFrame([("a", t), ("b", t), ("c", t), ("d", dt.datetime(2025, 7, 1))],
                                 "chapter_id string, created_at timestamp")
    stored = rows.filter(F.col("chapter_id") == "b")
    got = sorted(r.chapter_id for r in incremental.incremental_cursor(
        rows, stored, "created_at", "chapter_id").collect())
    assert got == ["c"]


def test_paged_results_stop_rules(spark):
    pc = spark.createDataFrame(
        [("a", 1, 200, 20), ("a", 2, 200, 5), ("a", 3, 200, 20),
         ("b", 1, 200, 20), ("b", 2, 403, 0), ("c", 2, 200, 20), ("d", 1, 200, 20),
         ("d", 2, 200, 20), ("d", 3, 200, 20)],
        "source_id string, page_no int, http_code int, reviews int")
    got = {r.source_id: (r.pages_used, r.reviews, r.last_page)
           for r in sites.assemble_paged_results(pc, 20, 3).collect()}
    assert got == {"a": (2, 25, 2), "b": (1, 20, 1), "c": (0, 0, None), "d": (3, 60, 3)}


def test_search_filters(spark):
    manga = docs(spark, "manga_docs", [
        {"_id": "1", "id": "a", "relationships": [{"id": "p1", "type": "author"}, {"id": "r", "type": "manga"}],
         "attributes": {"title": {"en": "Kaze"}, "year": "2010.0", "status": "ongoing",
                        "availableTranslatedLanguages": ["en"], "updatedAt": "2024-01-02T00:00:00Z",
                        "version": 1}},
        {"_id": "2", "id": "b", "relationships": [{"id": "p2", "type": "artist"}],
         "attributes": {"title": {"en": "Kaminari"}, "year": "2011", "status": "ongoing",
                        "availableTranslatedLanguages": ["vi"], "updatedAt": "2024-01-03T00:00:00Z",
                        "version": 1}},
        {"_id": "3", "id": "b", "attributes": {"title": {"en": "old"}, "version": 0}}])
    ids = lambda df: [r.manga_id for r in df.collect()]
    assert ids(search.search_titles(manga, "ka")) == ["b", "a"]
    assert ids(search.search_titles(manga, "ka", year=2010)) == ["a"]
    assert ids(search.search_titles(manga, creators=["p2"])) == ["b"]
    assert ids(search.search_titles(manga, translated_languages=["en"])) == ["a"]
    assert ids(search.search_titles(manga, updated_since="2024-01-03T00:00:00Z")) == ["b"]
    rel = search.search_titles(manga, ids=["a"], with_related=True).collect()[0]
    assert rel.related_ids == ["p1", "r"]
    assert search.search_titles(manga, limit=1000).count() == 2

    chapters = docs(spark, "chapter_docs", [
        {"_id": "c1", "id": "c1", "mangaId": "a", "relationships": [{"id": "g1", "type": "scanlation_group"}],
         "attributes": {"translatedLanguage": "en", "publishAt": "2024-05-01T00:00:00Z", "pages": 3}},
        {"_id": "c2", "id": "c2", "mangaId": "a", "relationships": [{"id": "g2", "type": "scanlation_group"}],
         "attributes": {"translatedLanguage": "en", "publishAt": "2024-06-01T00:00:00Z", "pages": 0}}])
    facts = star.fact_chapters(chapters)
    links = star.bridge_chapter_group(chapters)
    base = dict(languages=["en"], since="2024-01-01T00:00:00Z", clock="2025-01-01T00:00:00Z")
    got = [r.chapter_id for r in search.search_chapters(facts, F.lit("a"), **base).collect()]
    assert got == ["c1"]
    got = [r.chapter_id for r in search.search_chapters(
        facts, F.lit("a"), **base, include_empty=True, group_links=links, groups=["g2"]).collect()]
    assert got == ["c2"]

    covers = docs(spark, "cover_docs", [
        {"_id": "x", "fetched_at": "2025-01-01T00:00:00Z",
         "data": {"id": "cv", "relationships": [{"id": "a", "type": "manga"}, {"id": "u", "type": "user"}],
                  "attributes": {"fileName": "f.jpg", "locale": "ja"}}}])
    assert [r.label for r in search.search_covers(covers, titles=["a"]).collect()] == ["f.jpg"]
    assert search.search_covers(covers, uploaders=["nobody"]).count() == 0


def test_unpack_paged_and_map_responses(spark):
    # made-up API responses
    pages = spark.createDataFrame(
        [("m1", '{"data": [{"id": "c1", "type": "cover_art"}, {"id": "c2", "type": "cover_art"}]}'),
         ("m2", '{"data": []}'), ("m3", "not json")], "parent string, body string")
    got = sorted((r.parent_id, r.position, r.id, r.type)
                 for r in sites.unpack_data_pages(pages, "parent").collect())
    assert got == [("m1", 1, "c1", "cover_art"), ("m1", 2, "c2", "cover_art")]
    stats = spark.createDataFrame(
        [(dt.datetime(2025, 1, 14, 23, 0), '{"result": "ok", "statistics": {"t1": {"follows": 5}}}')],
        "requested_at timestamp, body string")
    row = sites.unpack_statistics_responses(stats).collect()[0]
    assert (row._id, row.mangaId, row.snapshotTime, row.statistics.follows) == \
        ("t1_1736895600", "t1", "1736895600", 5)


def test_search_titles_by_chapter_language_and_group(spark):
    manga = docs(spark, "manga_docs", [
        {"_id": "1", "id": "a", "attributes": {"title": {"en": "A"}, "version": 1}},
        {"_id": "2", "id": "b", "attributes": {"title": {"en": "B"}, "version": 1}}])
    chapters = docs(spark, "chapter_docs", [
        {"_id": "c1", "id": "c1", "mangaId": "a", "attributes": {"translatedLanguage": "vi"},
         "relationships": [{"id": "g1", "type": "scanlation_group"}]},
        {"_id": "c2", "id": "c2", "mangaId": "b", "attributes": {"translatedLanguage": "en"},
         "relationships": [{"id": "g2", "type": "scanlation_group"}]}])
    ids = lambda df: sorted(r.manga_id for r in df.collect())
    assert ids(search.search_titles(manga, chapters=chapters, chapter_languages=["vi"])) == ["a"]
    assert ids(search.search_titles(manga, chapters=chapters, groups=["g2"])) == ["b"]
    assert ids(search.search_titles(manga, chapters=chapters, chapter_languages=["vi"],
                                    groups=["g2"])) == []
