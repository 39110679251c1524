"""Unified reviews, catalog subtotals and broken links on small documents with known results."""

from __future__ import annotations

from tankobon.operators import marts, quality, reviews

from docs import docs as table


def test_each_review_once_in_its_latest_version(spark):
    # Reviews made up for the test.
    def envelope(_id, at, *given, source="anilist", source_id="5"):
        return {"_id": _id, "source": source, "source_id": source_id, "status": "ok", "fetched_at": at, "reviews": list(given)}
    envelopes = table(spark, "source_envelopes", [
        envelope("a", "soon", {"reviewId": "1", "text": "undated", "score": "9"}),
        envelope("b", "2025-01-02", {"reviewId": "1", "text": "old", "score": "8"}, {"author": "Ann", "text": "same"},
                 {"reviewId": "2", "text": " "}),
        envelope("c", "2025-01-03", {"reviewId": "1", "text": "new", "score": "1e999"}, {"author": "Ann", "text": "same", "score": "7"},
                 {"reviewId": " ", "author": "Ann", "text": "other"}),
        envelope("d", "2025-01-01", {"reviewId": "11", "author": "Bo", "text": "older copy"}, source="mal", source_id="7")])
    crawled = table(spark, "endpoint_docs", [{"_id": "7", "manga_id": 7, "source": "mal", "fetched_at": "2025-01-02", "reviews": [
        '{"mal_id": 11, "score": 6.5, "review": "whole", "user": {"username": "Bo"}}', "not json", "[1]", "3",
        '{"mal_id": 12, "review": null}', '{"mal_id": 13, "score": "n/a", "review": "no user"}']}])
    manga = table(spark, "manga_docs", [
        {"_id": t, "id": t, "attributes": {"version": 1, "links": {"mal": "7"}}} for t in ("t2", "t1")])
    found = reviews.unified_site_reviews(envelopes, crawled, manga)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("anilist", "5", "1", None, None, "new", None),
        ("anilist", "5", None, "Ann", 7.0, "same", None),
        ("anilist", "5", None, "Ann", None, "other", None),
        ("mal", "7", "11", "Bo", 6.5, "whole", "t1"),
        ("mal", "7", "13", None, None, "no user", "t1")], key=repr)


def test_subtotals_tell_missing_values_from_sums(spark):
    def title(_id, status, *people):
        return {"_id": _id, "id": _id, "attributes": {"version": 1, "status": status, "contentRating": "safe"},
                "relationships": [{"id": p, "type": kind} for p, kind in people]}
    manga = table(spark, "manga_docs", [
        title("a", "ongoing", ("p", "author"), ("p", "artist")), title("b", None, ("p", "author"), ("q", "artist"), (" ", "author")),
        title("c", None, ("x", "manga"))])
    stats = table(spark, "stat_snapshots", [
        {"_id": "1", "mangaId": "a", "statistics": {"follows": 5, "rating": {"average": 8.0}}},
        {"_id": "2", "mangaId": "b", "statistics": {"follows": 2, "rating": {"average": 0.0}}}])
    rows = {(r.level, r.status): tuple(r)[5:] for r in marts.popularity_cube(manga, stats).collect()}
    assert rows["", None] == (3, 7, 8.0, 2)
    assert rows["status", None] == (2, 2, None, 2)
    assert rows["status", "ongoing"] == (1, 5, 8.0, 1)
    assert len({level for level, _ in rows}) == 16
    assert marts.popularity_cube(manga.limit(0), stats).count() == 0


def test_links_without_a_target_are_counted_per_kind(spark):
    empty = {name: table(spark, name, []) for name in ("stat_snapshots", "video_docs", "tag_docs", "group_docs", "cover_docs")}
    docs = empty | {
        "manga_docs": table(spark, "manga_docs", [{"_id": "x", "id": "t"}, {"_id": "y", "id": "t", "attributes": {"tags": [{"id": "g"}]}}]),
        "chapter_docs": table(spark, "chapter_docs", [{"_id": str(i), "mangaId": m} for i, m in
                                                      enumerate(["t", "t", "T", "T", "u", " ", None])]),
        "related_docs": table(spark, "related_docs", [{"_id": "t", "relationships": [
            {"id": "p", "type": "author"}, {"id": "q", "type": "artist"}, {"id": "t", "type": "manga"}, {"id": "z", "type": "user"}]}]),
        "creator_docs": table(spark, "creator_docs", [{"_id": "1", "id": "outer", "data": {"id": "p"}}, {"_id": "2", "id": "q"}])}
    found = {r.link: tuple(r)[1:] for r in quality.relationship_violations(docs).collect()}
    assert found == {"chapter_title": (5, 3, 2), "statistics_title": (0, 0, 0), "video_title": (0, 0, 0),
                     "related_title": (1, 0, 0), "creator": (2, 0, 0), "cover": (0, 0, 0), "group": (0, 0, 0), "tag": (1, 1, 1)}
