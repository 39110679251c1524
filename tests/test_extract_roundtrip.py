"""Pages written from known rows (made up for the tests) are extracted back into those rows."""

from __future__ import annotations

import datetime as dt
import json

from tankobon.operators import extract, sites

PAGES = ("source string, source_id string, page_type string, page_no int, url string,"
         " http_code int, body string, fetched_at timestamp")
T0 = dt.datetime(2025, 8, 1, 12, 0, 0)


def _review_html(rid: str, author: str, score: str, text: str, reactions: list[int]) -> str:
    counts = json.dumps({"count": [str(c) for c in reactions]})
    return (f"<div class='review-element js-review-element' data-reactions='{counts}'>"
            f"<div class='thumb'><a href='https://u.test/{author}'><img src='x'></a></div>"
            f"<div class='username'><a href='https://u.test/{author}'>{author}</a></div>"
            f"<div class='update_at'>2025-01-0{score}</div>"
            f"<div class='rating'><span class='num'>{score}</span></div>"
            f"<div class='tag recommended'>Recommended</div>"
            f"<div class='text'>\n  {text}  \n</div>"
            f"<div class='open'><a href='/reviews/{rid}'>more</a></div></div>")


def test_scored_reviews_round_trip(spark):
    reviews = [("1", 1, "r1", "alice", "7", "a long enough review", [1, 2, 3, 4, 5, 6, 7]),
               ("1", 1, "r2", "bob", "5", "another    spaced   review", [0, 0, 0, 0, 0, 0, 0]),
               ("1", 2, "r3", "carol", "9", "second page review", [9, 9, 9, 9, 9, 9, 9]),
               ("2", 1, "r4", "dan", "3", "tiny", [1, 1, 1, 1, 1, 1, 1]),
               ("2", 1, "", "eve", "4", "no id here at all", [1, 1, 1, 1, 1, 1, 1])]
    bodies: dict[tuple, str] = {}
    for sid, page, rid, author, score, text, reac in reviews:
        bodies[(sid, page)] = bodies.get((sid, page), "<html><body>") + _review_html(
            rid, author, score, text, reac)
    rows = [("mal", sid, "reviews", page, f"https://mal.test/manga/{sid}/x/reviews?p={page}", 200,
             body + "</body></html>", T0) for (sid, page), body in bodies.items()]
    rows.append(rows[0])  # the same page landed twice counts once
    rows.append(("mal", "3", "reviews", 1, "u", 403, "<html>Just a moment...</html>", T0))
    pages = spark.createDataFrame(rows, PAGES)
    got = sorted((r.source_id, r.page_no, r.position, r.review_id, r.author, r.score, r.text)
                 for r in extract.extract_scored_reviews(pages).collect())
    assert got == [("1", 1, 1, "r1", "alice", "7", "a long enough review"),
                   ("1", 1, 2, "r2", "bob", "5", "another spaced review"),
                   ("1", 2, 1, "r3", "carol", "9", "second page review")]
    reac = {(r.source_id, r.position, r.page_no): (r.nice, r.creative)
            for r in extract.expand_review_reactions(extract.scored_review_rows(pages)).collect()}
    assert reac == {("1", 1, 1): (1, 7), ("1", 2, 1): (0, 0), ("1", 1, 2): (9, 9)}


def test_videos_round_trip(spark):
    videos = [("aaaaaaaaaa1", "Top manga review", "Chan A", "UCa", "12,345 views"),
              ("bbbbbbbbbb2", "Truyện hay nhất", "Kênh B", "UCb", "1,5 Tr lượt xem"),
              ("aaaaaaaaaa1", "Top manga review", "Chan A", "UCa", "12,345 views")]
    items = [{"videoRenderer": {"videoId": v, "title": {"runs": [{"text": t}]},
                                "ownerText": {"runs": [{"text": c, "navigationEndpoint": {
                                    "browseEndpoint": {"browseId": cid}}}]},
                                "viewCountText": {"simpleText": vt}}}
             for v, t, c, cid, vt in videos]
    data = {"contents": {"list": [{"itemSectionRenderer": {"contents": items}},
                                  {"adSlot": {"text": "}"}}]}}
    text = json.dumps(data, ensure_ascii=False).replace("=", "\\x3d").replace("&", "\\x26")
    body = f"<html><script>var ytInitialData = {text};</script></html>"
    pages = spark.createDataFrame([("video", "q manga", "search", 1, "u", 200, body, T0),
                                   ("video", "z manga", "search", 1, "u", 404, None, T0)], PAGES)
    got = [(r.position, r.video_id, r.title, r.channel_title, r.channel_id, r.view_count,
            r.channel_url)
           for r in extract.extract_videos(pages).orderBy("position").collect()]
    assert got == [(1, "aaaaaaaaaa1", "Top manga review", "Chan A", "UCa", 12345,
                    "https://video.example.test/channel/UCa"),
                   (2, "bbbbbbbbbb2", "Truyện hay nhất", "Kênh B", "UCb", 1500000,
                    "https://video.example.test/channel/UCb"),
                   (3, "aaaaaaaaaa1", "Top manga review", "Chan A", "UCa", 12345,
                    "https://video.example.test/channel/UCa")]
    embedded = {r.source_id: r.data for r in extract.extract_embedded_json(pages).collect()}
    assert embedded["z manga"] is None and json.loads(embedded["q manga"]) == data


def test_slug_and_id_recommendations_round_trip(spark):
    slugs = [f"title-{i}" for i in range(60)] + ["title-3"]
    links = "".join(f'<li><a href="/manga/{s}?ref=1#x">{s}</a></li>' for s in slugs)
    ap = f"<html><section><ul>{links}</ul></section></html>"
    recs = [(str(100 + i), f"Name {i}", f"reason {i}") for i in range(25)]
    rows = "".join(f'<tr><td><a href="https://mal.test/manga/{i}/x">{n}</a></td><td>{r}</td></tr>'
                   for i, n, r in recs)
    mal = f"<html><table>{rows}</table></html>"
    pages = spark.createDataFrame([("animeplanet", "s", "recommendations", 1, "u", 200, ap, T0),
                                   ("mal", "m", "recommendations", 1, "u", 200, mal, T0)], PAGES)
    got = [r.slug for r in extract.extract_slug_recommendations(pages).orderBy("rank").collect()]
    assert got == slugs[:50]
    got = [(r.rank, r.rec_id, r.title, r.reason)
           for r in extract.extract_id_recommendations(pages).orderBy("rank").collect()]
    assert got == [(i + 1, rid, n, r) for i, (rid, n, r) in enumerate(recs[:20])]
    merged = sites.merge_recommendations(extract.extract_slug_recommendations(pages))
    assert merged.count() == 50


def test_envelopes_from_pages(spark):
    from tankobon.plans import page_jobs
    info = ('<div><span>English:</span> Title One</div>'
            '<span itemprop="description">About it.</span>')
    review = _review_html("r9", "zed", "8", "a review long enough", [1, 1, 1, 1, 1, 1, 1])
    recs = '<table><tr><td><a href="https://mal.test/manga/55/x">Other</a></td><td>why</td></tr></table>'
    media = {"data": {"Page": {"media": [
        {"id": 7, "recommendations": {"edges": [{"node": {"mediaRecommendation": {
            "id": 8, "title": {"romaji": "Eight"}}}}]}, "reviews": {"nodes": []}},
        {"id": 9, "recommendations": {"edges": []}, "reviews": {"nodes": []}}]}}}
    rows = [("mal", "1", "info", 1, "https://mal.test/manga/1", 200, info, T0),
            ("mal", "1", "reviews", 1, "u", 200, f"<html>{review}</html>", T0),
            ("mal", "1", "recommendations", 1, "u", 200, recs, T0),
            ("mal", "2", "info", 1, "https://mal.test/manga/2", 200, "<div>Just a moment...</div>", T0),
            ("animeplanet", "s", "overview", 1, "https://ap.test/manga/s", 500, "", T0),
            ("anilist", "7", "graphql", 1, "https://gql.test/", 200, json.dumps(media), T0)]
    pages = spark.createDataFrame(rows, PAGES)
    from tankobon.operators import sites as site_ops
    env = {r._id: r for r in site_ops.assemble_source_documents(*page_jobs.site_parts(pages)).collect()}
    assert env["mal_1"].status == "ok" and env["mal_1"].main.title == "Title One"
    assert [r.reviewId for r in env["mal_1"].reviews] == ["r9"]
    assert [r.id for r in env["mal_1"].recommendations] == ["55"]
    assert env["mal_2"].status == "forbidden"
    assert env["ap_s"].status == "error" and env["ap_s"].http.error == "HTTP 500"
    assert env["anilist_7"].status == "ok" and env["anilist_9"].status == "no_reviews"
    assert env["mal_1"].fetched_at == "2025-08-01T12:00:00Z"
    facts = {r._id: (r.status, r.review_count, r.recommendation_count)
             for r in site_ops.assemble_envelope_facts(*page_jobs.site_parts(pages)).collect()}
    assert facts["mal_1"] == ("ok", 1, 1) and facts["anilist_7"] == ("ok", 0, 1)


def test_titles_without_an_info_page_get_envelopes(spark):
    """Reviews, comments or recommendations alone make an envelope, and a page fetched anew counts once."""
    from tankobon.plans import page_jobs
    later = T0 + dt.timedelta(days=1)
    review = f"<html>{_review_html('r1', 'zed', '8', 'x' * 5000, [1] * 7)}</html>"
    series = '<div class="commentText">good</div><a href="https://mu.test/series/k2/other">Other</a>'
    rows = [("mal", "5", "reviews", 1, "u", 200, review, T0), ("mal", "5", "reviews", 1, "u", 200, review + " ", later),
            ("mangaupdates", "k1", "series", 2, "u", 200, series, T0),
            ("animeplanet", "s", "reviews", 1, "u", 403, "", T0)]
    parts = page_jobs.site_parts(spark.createDataFrame(rows, PAGES))
    found = {r._id: r for r in sites.assemble_source_documents(*parts).collect()}
    assert set(found) == {"mal_5", "mu_k1", "ap_s"}
    assert [len(r.text) for r in found["mal_5"].reviews] == [5000] and found["mal_5"].status == "ok"
    assert [(r.id, r.title) for r in found["mu_k1"].recommendations] == [("k2", "Other")]
    assert found["ap_s"].status == "forbidden_reviews"
