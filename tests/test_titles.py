"""Title history, site scorecards and chapter feeds on small documents with known results."""

from __future__ import annotations

import datetime as dt
import json

from tankobon.operators import extract, titles

from docs import docs as table

T = "2025-08-01T12:00:00Z"


def test_history_opens_a_state_for_each_change(spark):
    def doc(_id, version, status, year, updated):
        return {"_id": _id, "id": "t", "attributes": {"title": {"en": "A"}, "status": status, "year": year,
                                                      "version": version, "updatedAt": updated}}
    docs = table(spark, "manga_docs", [
        doc("d", 3, "ongoing", "2010", "2025-01-04T00:00:00Z"), doc("a", None, "ongoing", "2010", "2025-01-01"),
        doc("b", 1, "ongoing", "2010", "2025-01-02T00:00:00"), doc("c", 2, None, "2010", "soon"),
        {"_id": "x", "id": " ", "attributes": {"version": 1}}])
    rows = titles.title_change_history(docs).orderBy("state_no").collect()
    day = lambda d: dt.datetime(2025, 1, d)
    assert [(r.state_no, r.status, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (1, "ongoing", day(1), None, False), (2, None, None, day(4), False), (3, "ongoing", day(4), None, True)]


def test_scorecard_takes_the_first_admitted_envelope(spark):
    manga = table(spark, "manga_docs", [{"_id": "1", "id": "t", "links": {"mal": "7"},
                                         "attributes": {"version": 1, "links": {"mal": "8", "ap": "slug", "al": " "}}}])
    envelopes = table(spark, "source_envelopes", [
        {"_id": "e0", "source": "mal", "source_id": "7", "status": "error", "fetched_at": "2025-01-01"},
        {"_id": "e1", "source": "mal", "source_id": "7", "status": "ok", "fetched_at": "2025-01-03", "reviews": []},
        {"_id": "e2", "source": "mal", "source_id": "7", "status": "ok", "fetched_at": "2025-01-02",
         "reviews": [{"score": "8"}, {"score": "n/a"}, {"score": "5"}], "recommendations": [{"id": "1"}]}])
    rows = {r.source: tuple(r)[2:] for r in titles.title_site_scorecard(manga, envelopes).collect()}
    assert rows == {"mal": ("7", "ok", 3, 1, 6.5), "animeplanet": ("slug", None, 0, 0, None)}


def test_chapter_feed_ends_where_its_list_breaks_off(spark):
    """Chapter lists made up for the test: a repeat over two pages, a gap, a failed page, a cut-off body."""
    def page(title, number, ids, code=200, body=None):
        data = [{"id": i, "attributes": {"chapter": str(i), "version": 1}} for i in ids]
        return {"source": "catalog_api", "source_id": title, "page_type": "chapters", "page_no": number, "url": "u",
                "http_code": code, "body": body if body is not None else json.dumps({"data": data}), "fetched_at": T}
    pages = table(spark, "source_pages", [
        page("a", 1, ["c1", "c2"]), page("a", 2, ["c2", "", "c3"]), page("a", 3, []), page("a", 4, ["c9"]),
        page("b", 1, ["d1"]), page("b", 2, [], 500, ""), page("b", 3, ["d3"]),
        page("c", 1, [], body='{"data": [{"id'), page("known", 1, ["k1"])])
    stored = table(spark, "chapter_docs", [{"_id": "1", "mangaId": "known"}])
    chapters, broken = titles.chapter_feed(pages, stored)
    assert sorted((r.manga_id, r.position, r.chapter_id) for r in chapters.collect()) == [
        ("a", 1, "c1"), ("a", 2, "c2"), ("a", 3, "c3"), ("b", 1, "d1")]
    assert sorted((r.manga_id, r.page_no) for r in broken.collect()) == [("b", 2), ("c", 1)]


def test_rated_reviews_read_scores_of_any_kind(spark):
    data = json.dumps({"review": [{"author": "A", "reviewRating": {"ratingValue": 4}, "datePublished": "2025-01-01"},
                                  {"reviewRating": {"ratingValue": "4.5"}, "reviewBody": "x"}, 3]})
    page = {"source": "animeplanet", "source_id": "s", "page_type": "reviews", "page_no": 1, "url": "u", "http_code": 200,
            "fetched_at": T, "body": f'<script type="application/ld+json">{data}</script>'}
    shown = page | {"source_id": "shown", "body": page["body"] + '<li class="review">text</li>'}
    rows = extract.extract_rated_reviews(table(spark, "source_pages", [page, page | {"body": "<p>"}, shown])).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(1, "A", 4.0, "2025-01-01", None), (2, None, 4.5, None, "x"),
                                                  (3, None, None, None, None)]


def test_ranks_within_a_demographic(spark):
    """Follows are summed over snapshots; ties go to the smaller id, and titles without a demographic form a group."""
    manga = table(spark, "manga_docs", [{"_id": i, "id": i, "attributes": {"publicationDemographic": d, "version": 1}}
                                        for i, d in [("b", "shounen"), ("a", "shounen"), ("c", None), ("d", None)]])
    stats = table(spark, "stat_snapshots", [{"_id": str(k), "mangaId": m, "statistics": {"follows": f}}
                                            for k, (m, f) in enumerate([("a", 5), ("a", 5), ("b", 10), ("d", 3), ("z", 99)])])
    rows = titles.title_popularity_rank(manga, stats).collect()
    assert {(r.manga_id, r.demographic, r.total_follows, r["rank"]) for r in rows} == {
        ("a", "shounen", 10, 1), ("b", "shounen", 10, 2), ("d", None, 3, 1), ("c", None, 0, 2)}


def test_weekly_gains_compare_with_the_last_week_seen(spark):
    monday, day = 1704067200, 86400  # 2024-01-01
    seen = [("a", 0, 10), ("a", 6.999, 15), ("a", 7, 30), ("a", 21, 20), ("b", 1, 5), ("b", 13, 20), ("c", 8, 50)]
    stats = table(spark, "stat_snapshots", [
        {"_id": str(k), "mangaId": m, "snapshotTime": str(monday + d * day), "statistics": {"follows": f}}
        for k, (m, d, f) in enumerate(seen)] + [{"_id": "x", "mangaId": "c", "snapshotTime": "0", "statistics": {"follows": 1}}])
    rows = titles.trending_titles_weekly(stats).collect()
    assert {(r.week_start, r.manga_id, r.follows, r.gain, r["rank"]) for r in rows} == {
        (dt.date(2024, 1, 8), "a", 30, 15, 1), (dt.date(2024, 1, 8), "b", 20, 15, 2), (dt.date(2024, 1, 22), "a", 20, -10, 1)}


def test_series_reach_over_several_links(spark):
    links = [("b", "a", "manga", "prequel"), ("b", "c", "manga", "sequel"), ("d", "c", "manga", "prequel"), ("x", "y", "manga", "sequel"),
             ("x", "a", "manga", "spin_off"), ("y", "a", "author", "sequel"), ("y", " ", "manga", "sequel")]
    related = table(spark, "related_docs", [{"_id": a, "relationships": [{"id": b, "type": t, "related": r}]} for a, b, t, r in links])
    rows = titles.sequel_series_groups(related).collect()
    assert {(r.manga_id, r.series_id, r.series_size) for r in rows} == {
        *[(m, "a", 4) for m in "abcd"], ("x", "x", 2), ("y", "x", 2)}
    assert len(rows) == 6
