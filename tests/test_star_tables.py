"""Star tables of a small made-up catalog, against rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from docs import docs
from tankobon.operators import cleaning, star
from tankobon.operators.catalog import link_known_tags
from tankobon.sources.schemas import CATALOG_COLLECTIONS

JAN = dt.datetime(2024, 1, 1)
FEB = dt.datetime(2024, 2, 1, 12, 30)

# Made up for the tests: odd rows (no id, blank id, unwrapped entities, controls in texts) are deliberate.
CATALOG = {
    "manga_docs": [
        {"_id": "s1", "id": "m1", "type": "manga", "links": {"al": "9"},
         "attributes": {"title": {"en": "Moon\r\nRiver", "ja": "月の川"}, "altTitles": [{"en": "MR"}, {"en": "M. River", "fr": "Lune"}],
                        "description": {"en": "A\u0001B"}, "links": {"mal": "7"}, "year": "2010.7", "status": "ongoing",
                        "tags": [{"id": "t1", "attributes": {"name": {"en": "Drama"}, "group": "genre"}}, {"id": ""}, {"id": "t9"}],
                        "createdAt": "2024-01-01", "updatedAt": "soon", "version": 3},
         "relationships": [
             {"id": "p1", "type": "author", "attributes": {"createdAt": "2024-02-01T12:30:00+00:00"}},
             {"id": "p1", "type": "artist"}, {"id": "c1", "type": "cover_art"},
             {"id": "m2", "type": "manga", "related": "sequel"}]},
        {"_id": "s2", "id": " ", "attributes": {"title": {"en": "Nameless"}, "tags": [{"id": "t1"}]}},
        {"_id": "s3", "id": None, "attributes": {"title": {"en": "Lost"}}}],
    "creator_docs": [
        {"_id": "x1", "data": {"id": "p1", "type": "author", "relationships": [{"id": "m1", "type": "manga"}],
                               "attributes": {"name": "Ann", "melonBook": "u", "biography": {"en": "Bio\r", "fr": None}, "version": 2}}},
        {"_id": "x2", "id": "p2", "type": "author", "attributes": {"name": "Bo"}},
        {"_id": "x3", "data": {"id": "", "attributes": {"name": "Nobody"}}}],
    "cover_docs": [{"_id": "y1", "data": {"id": "c1", "type": "cover_art",
                                          "attributes": {"volume": "1", "fileName": "a.jpg", "locale": "ja", "createdAt": "2024-01-01Z"}}}],
    "related_docs": [{"_id": "m1", "fetched_at": "2024-01-01T00:00:00Z",
                      "relationships": [{"id": "m2", "type": "manga", "related": "sequel"}, {"id": "p1", "type": "author"}]},
                     {"_id": "m5", "error": "HTTP 404"}],
    "tag_docs": [{"_id": "t1", "attributes": {"name": {"en": "Drama", "de": "Drama"}, "description": {"en": "Sad"},
                                              "group": "genre", "version": 1}},
                 {"_id": "t2", "attributes": {"name": {"ja": "行動"}}}],
    "stat_snapshots": [
        {"_id": "q1", "mangaId": "m1", "snapshotTime": "1706790600.9999999",
         "statistics": {"follows": 5, "rating": {"average": 8.5}, "comments": {"threadId": 4, "repliesCount": 2}}},
        {"_id": "q2", "mangaId": "m1", "snapshotTime": "0", "statistics": {"follows": 6}},
        {"_id": "q3", "mangaId": "m1", "snapshotTime": "1706790600"},
        {"_id": "", "mangaId": "m1", "statistics": {"follows": 9}}],
    "chapter_docs": [
        {"_id": "z1", "id": "k1", "mangaId": "m1", "attributes": {"chapter": "1", "publishAt": "2024-02-01T12:30:00Z"},
         "relationships": [{"id": "g1", "type": "scanlation_group"}, {"id": "", "type": "scanlation_group"}, {"id": "u1", "type": "user"}]},
        {"_id": "z2", "id": "", "mangaId": "m1", "attributes": {"title": "Tab\tkept\u0000"}},
        {"_id": "z3", "id": "k3", "mangaId": " "}],
    "group_docs": [{"_id": "w1", "data": {"id": "g1", "type": "scanlation_group",
                                          "attributes": {"name": "Group", "altNames": [{"en": "G"}, {"en": ""}],
                                                         "focusedLanguages": ["en", "vi"], "official": False}}}],
}

# Table, the columns compared, and all of its rows.
LEAN = {
    "dim_manga": ("manga_id title_en title_ja year status created_at updated_at version",
                  [("m1", "Moon\nRiver", "月の川", 2010, "ongoing", JAN, None, 3)]),
    "bridge_manga_creator": ("manga_id creator_id role created_at",
                             [("m1", "p1", "artist", None), ("m1", "p1", "author", FEB)]),
    "bridge_manga_cover": ("manga_id cover_id", [("m1", "c1")]),
    "bridge_manga_tag": ("manga_id tag_id tag_name_en tag_group", [("m1", "t1", "Drama", "genre"), ("m1", "t9", None, None)]),
    "dim_creator": ("creator_id name melon_book version", [("p1", "Ann", "u", 2), ("p2", "Bo", None, None)]),
    "bridge_creator_biography": ("creator_id lang_code biography", [("p1", "en", "Bio\n"), ("p1", "fr", None)]),
    "fact_statistics": ("stat_id manga_id snapshot_time follows rating_avg comments_replies_count",
                        [("q1", "m1", FEB.replace(microsecond=999999), 5, 8.5, 2), ("q2", "m1", dt.datetime(1970, 1, 1), 6, None, None)]),
    "fact_manga_trends": ("manga_id follows", [("m1", 5)]),
    "fact_chapters": ("chapter_id manga_id chapter title publish_at",
                      [("k1", "m1", "1", None, FEB), ("z2", "m1", None, "Tab\tkept ", None)]),
    "bridge_chapter_group": ("chapter_id group_id", [("k1", "g1")]),
    "dim_tag": ("tag_id group version name_en", [("t1", "genre", 1, "Drama"), ("t2", None, None, None)]),
    "bridge_tag_name": ("tag_id lang_code tag_name", [("t1", "de", "Drama"), ("t1", "en", "Drama"), ("t2", "ja", "行動")]),
    "dim_group": ("group_id name official", [("g1", "Group", False)]),
    "bridge_group_altname": ("group_id lang_code alt_name", [("g1", "en", ""), ("g1", "en", "G")]),
    "bridge_group_language": ("group_id lang_code", [("g1", "en"), ("g1", "vi")]),
    "bridge_manga_related": ("related_group_id fetched_at entity_id entity_type relation_type",
                             [("m1", JAN, "m2", "manga", "sequel"), ("m1", JAN, "p1", "author", None)]),
}
WIDE = {
    "bridge_manga_alttitle": ("manga_id lang_code alt_title", [("m1", "en", "M. River"), ("m1", "en", "MR"), ("m1", "fr", "Lune")]),
    "bridge_manga_description": ("manga_id lang_code description", [("m1", "en", "A B")]),
    "bridge_manga_links": ("manga_id link_type url", [("m1", "mal", "7")]),
    "bridge_manga_relationship": ("manga_id related_id related_type relation",
                                  [("m1", "c1", "cover_art", None), ("m1", "m2", "manga", "sequel"),
                                   ("m1", "p1", "artist", None), ("m1", "p1", "author", None)]),
    "bridge_creator_relationship": ("owner_id related_id related_type", [("p1", "m1", "manga")]),
    "dim_cover_art": ("cover_id volume file_name locale created_at", [("c1", "1", "a.jpg", "ja", JAN)]),
    "bridge_tag_description": ("tag_id lang_code description", [("t1", "en", "Sad")]),
    "fact_statistics_comments": ("stat_id thread_id replies_count", [("q1", 4, 2)]),
    "bridge_chapter_relationship": ("owner_id related_id related_type",
                                    [("k1", "", "scanlation_group"), ("k1", "g1", "scanlation_group"), ("k1", "u1", "user")]),
}


@pytest.fixture(scope="module")
def catalog(spark):
    return {name: docs(spark, name, CATALOG[name]) for name in CATALOG_COLLECTIONS}


@pytest.mark.parametrize("profile,table", [("lean", t) for t in LEAN] + [("wide", t) for t in WIDE])
def test_star_table(catalog, profile, table):
    columns, want = (LEAN if profile == "lean" else WIDE)[table]
    got = star.star_tables(catalog, profile)[table].select(*columns.split()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_every_lean_table_has_expected_rows(catalog):
    assert set(star.star_tables(catalog, "lean")) == set(LEAN) == set(star.LEAN_TABLES)


def test_known_and_unknown_tag_links(catalog):
    """A link counts as known if its tag is stored; titles without an id have no links."""
    known, unknown = link_known_tags(catalog["manga_docs"], catalog["tag_docs"])
    assert [tuple(r) for r in known.collect()] == [("m1", "t1")]
    assert [tuple(r) for r in unknown.collect()] == [("m1", "t9")]


@pytest.mark.parametrize("collection,kept,rejected", [
    ("manga_docs", ["s1"], {"s2": "missing_id", "s3": "missing_id"}),
    ("creator_docs", ["x1", "x2"], {"x3": "missing_id"}),
    ("stat_snapshots", ["q1", "q2"], {"q3": "missing_body", "": "missing_id"}),
    ("chapter_docs", ["z1", "z2"], {"z3": "missing_id"})])
def test_rejected_documents_keep_their_reason(catalog, collection, kept, rejected):
    good, bad = cleaning.validate_documents(catalog[collection], collection)
    assert sorted(r["_id"] for r in good.collect()) == kept
    assert {r["_id"]: r["reason"] for r in bad.collect()} == rejected


def test_counts_of_rejected_documents(catalog):
    got = {(r.collection, r.reason): r.rejected for r in cleaning.reject_counts(catalog).collect()}
    assert got == {("manga_docs", "missing_id"): 2, ("creator_docs", "missing_id"): 1, ("stat_snapshots", "missing_body"): 1,
                   ("stat_snapshots", "missing_id"): 1, ("chapter_docs", "missing_id"): 1}
