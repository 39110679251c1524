"""Page parsers on small pages written here (made-up markup, not real site pages)."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from tankobon.functions.elements import page_elements
from tankobon.operators import extract


def test_elements_survive_unclosed_markup():
    found = page_elements("<div class='a  b'>x<p>one<p>two</i> more</div><img src=i><span>y</span><b>unclosed<script>s<d</script>")
    elements, texts = found["elements"], [t["text"] for t in found["texts"]]
    held = {(e["tag"], *texts[e["begin"]:e["end"]]) for e in elements}
    assert held == {("div", "x", "one", "two more"), ("p", "one"), ("p", "two more"), ("img",), ("span", "y"), ("b", "unclosed"),
                    ("script",)}
    assert elements[0]["classes"] == " a b " and elements[0]["last"] == 2 and elements[1]["parent"] == elements[2]["parent"] == 0
    assert dict(elements[-1]["attributes"]) == {"#text": "s<d"}


def test_comments_with_commenter_and_date(spark):
    """A comment list with one empty entry, and a page without a list (made up for the test)."""
    listed = ('<li class="comment">outside<p>no</p></li><ul id="comments"><li class="comment first"><a href="/members/7"> Ann </a>'
              '<span class="date">May 1 </span><p>One <b>two</b></p><div class="postbody">three<p>four</p></div>tail</li>'
              '<li class="post"><span class="username">Bo</span><p> </p></li>'
              '<li class="post"><abbr class="published" title="2025-01-01">x</abbr><p>last</p></li></ul>')
    plain = '<div class="postbody"><p>alone</p></div><li class="post"><p>not this</p></li>'
    rows = extract.extract_attributed_comments(_landed(spark, ("mangaupdates", "comments", listed), ("mangaupdates", "comments", plain)))
    assert [(r.source_id, r.position, r.commenter, r.comment_date, r.content) for r in rows.orderBy("source_id", "position").collect()] == [
        ("0", 1, "Ann", "May 1 ", "One two three four"), ("0", 2, None, None, "four"),
        ("0", 3, None, "2025-01-01", "last"), ("1", 1, None, None, "alone")]


def test_anime_info(spark):
    body = ('<div><span>Type:</span> <a>TV</a></div><div><span>Genres:</span> none</div><div><span>Genre:</span><a>Action</a><a>x</a></div>'
            '<div><span>Themes:</span><a>School</a>, <a>Music</a></div><div><span>Source:</span> Manga </div>'
            '<span class="score-label">8.1</span><span itemprop="ratingCount">12</span>')
    row = extract.extract_anime_info(_landed(spark, ("mal", "anime", body))).first()
    assert (row.type, row.genres, row.themes, row.adapted_from, row.score, row.scored_by) == (
        "TV", "Action", "School, Music", "Manga", "8.1", "12")
    assert row.episodes == row.cover_image == ""


def _landed(spark, *bodies: tuple[str, str, str]):
    """Pages of (source, page type, body), fetched a minute apart."""
    rows = [(source, str(k), kind, 1, "u", 200, body, dt.datetime(2025, 8, 1, 12, k)) for k, (source, kind, body) in
            enumerate(bodies)]
    return spark.createDataFrame(rows, "source string, source_id string, page_type string, page_no int, url string,"
                                       " http_code int, body string, fetched_at timestamp")


def test_ranking_ids_first_selector_wins(spark):
    body = ('<a class="hoverinfo_trigger" href="https://s.test/manga/12/A">x</a>'
            '<a class="hoverinfo_trigger" href="https://s.test/manga/x12/B">y</a>'
            '<td class="title"><a href="https://s.test/manga/99/C">z</a></td>')
    other = '<a class="hoverinfo_trigger">no link</a><td class="title"><a href="/manga/99">z</a></td>'
    found = extract.extract_ranking_ids(_landed(spark, ("mal", "ranking", body), ("mal", "ranking", other))).collect()
    assert sorted(r.mal_id for r in found) == [12, 99]


def test_labeled_info(spark):
    body = ('<div><span class="d">Japanese:</span> 日本 </div>'
            '<div><span>Volumes:</span> 31</div>'
            '<div><span>Genres:</span> <a href="/g/1">Action</a>, <a href="/g/2">Drama</a></div>'
            '<div><span>Type:</span> <a href="/t">Manga</a></div>'
            '<span class="score-label">7.5</span>'
            '<div class="leftside"><img class="lazyload" data-src="i.jpg"></div>'
            '<span itemprop="description"> Story. </span>')
    info = extract.extract_labeled_info(_landed(spark, ("mal", "info", body))).first()
    assert (info.jp_name, info.volumes, info.genres, info.type) == ("日本", "31", "Action, Drama", "Manga")
    assert (info.score, info.cover_image, info.synopsis) == ("7.5", "i.jpg", "Story.")
    assert info.chapters == "" and info.authors == ""


def test_overview_elements_and_their_meta_tags(spark):
    full = ('<h1> A <b>title</b></h1><div class="synopsis"><p>One <i>two</i></p></div><span class="score">4.1</span>'
            '<img class="seriesImage" src="i.png"><a href="/people/1">P</a><a href="/people/2">P</a><a href="/genres/x">G</a>')
    meta = ('<meta name="title" content="T"><meta name="description" content="D"><meta property="og:image" content="m.png">'
            '<meta itemprop="ratingValue" content="3">')
    rows = [tuple(r)[2:] for r in extract.extract_title_overview(
        _landed(spark, ("animeplanet", "overview", full), ("animeplanet", "overview", meta), ("animeplanet", "overview", "<p>")))
        .orderBy("source_id").collect()]
    assert rows == [("Atitle", "One two", "4.1", "i.png", ["P"], ["G"]), ("T", "D", "3", "m.png", [], []),
                    (None, "", None, None, [], [])]


def test_scored_reviews_and_reactions(spark):
    review = ("<div class='review-element' {reactions}>"
              '<div class="username"><a>{user}</a></div><div class="rating"><span class="num">8'
              '</span></div><div class="text">  {text}  </div>'
              '<div class="open"><a href="/reviews/{rid}">more</a></div></div>')
    raw = ['{"count": ["3", "1"]}', '{"other": 1}', "not json", None, '{"count": ["99999999999999999999", "2"]}', "[1]", "5",
           '{"a": 1} x', '{"a": 1}, 2']
    body = "".join(review.format(user="u", text="good   long text", rid=70 + k,
                                 reactions=f"data-reactions='{r}'" if r else "") for k, r in enumerate(raw))
    body += review.format(user="u2", text="bad", rid="98", reactions="")
    body += review.format(user="u3", text="another review", rid="", reactions="")
    rows = extract.scored_review_rows(_landed(spark, ("mal", "reviews", body)))
    assert [(r.position, r.review_id, r.text) for r in rows.orderBy("position").collect()] == [
        (k + 1, str(70 + k), "good long text") for k in range(len(raw))]
    counts = [tuple(r)[4:] for r in extract.expand_review_reactions(rows).orderBy("position").collect()]
    assert counts == [(3, 1, 0, 0, 0, 0, 0), (0,) * 7, (None,) * 7, (None,) * 7, (None, 2, 0, 0, 0, 0, 0),
                      (0,) * 7, (0,) * 7, (None,) * 7, (None,) * 7]


def test_comments_fallback_and_jsonld(spark):
    shown = '<li class="comment"> hi <b>there</b> </li><li class="comment"> </li>'
    ld = json.dumps({"review": [{"author": {"name": "A"}, "reviewBody": "x"}, 5, {"author": "B"}, {"author": ["C"]},
                                {"author": 7, "reviewBody": "half \ud83d pair"}]})
    pages_ = _landed(spark, ("animeplanet", "reviews", shown),
                     ("animeplanet", "reviews", f'<script type="application/ld+json">{ld}</script>'))
    assert [r.text for r in extract.extract_comments(pages_).collect()] == ["hi there"]
    assert [(r.position, r.author, r.text) for r in extract.extract_jsonld_reviews(pages_).orderBy("position").collect()] == [
        (1, "A", "x"), (2, None, None), (3, "B", None), (4, None, None), (5, None, "half ? pair")]


def test_id_recommendations_first_per_id_and_reason(spark):
    body = ('<table><tr><td><a href="https://s.test/manga/5/A">Alpha</a></td><td>why</td></tr></table>'
            '<div class="borderClass"><a href="https://s.test/manga/5/A">Alpha again</a></div>'
            '<a href="https://s.test/manga/6/B">B</a><a href="https://s.test/manga/7/C">Cc</a>')
    got = extract.extract_id_recommendations(_landed(spark, ("mal", "recommendations", body))).orderBy("rank").collect()
    assert [(r.rec_id, r.title) for r in got] == [("5", "Alpha again"), ("7", "Cc")]


def test_slug_recommendations(spark):
    plain = ('<div><a href="/manga/a-b?x=1">1</a><a href="https://ap.example.test/manga/a-b/">2</a>'
             '<a href=" /manga/c#top ">3</a><a href="/manga/">4</a></div>')
    block = (plain + "<div>If you like this, <b>You might like</b> these</div>"
             '<section><h3>Recommendations</h3><a href="/manga/d">d</a><p><a href="/manga/d">d</a></p></section>')
    pages_ = _landed(spark, ("animeplanet", "overview", plain), ("animeplanet", "recommendations", block))
    got = extract.extract_slug_recommendations(pages_).orderBy("source_id", "rank").collect()
    assert [(r.source_id, r.slug) for r in got] == [("0", "a-b"), ("0", "c"), ("1", "d"), ("1", "d")]
    assert got[0].url == "https://ap.example.test/manga/a-b?x=1"


def test_one_bad_page_leaves_the_others(spark):
    """Markup and data made up to be nested far too deeply."""
    deep = '<div class="review">' * 3000 + "deep" + "</div>" * 3000
    nested = "ytInitialData = {\"a\":" + "[" * 100_000 + "]" * 100_000 + "};"
    good = 'ytInitialData = {"videoRenderer":{"videoId":"ok"}};'
    pages_ = _landed(spark, ("animeplanet", "reviews", deep), ("animeplanet", "reviews", '<p class="review">fine</p>'),
                     ("video", "search", nested), ("video", "search", good))
    assert "fine" in {r.text for r in extract.extract_comments(pages_).collect()}
    assert [r.video_id for r in extract.video_rows(pages_).collect()] == ["ok"]


def test_unreadable_pages_are_reported(spark, monkeypatch):
    row = {"source": "mal", "page_type": "info", "http_code": 200, "body": "<p>"}
    monkeypatch.setattr(extract, "page_elements", lambda body: 1 / 0)
    assert "ZeroDivisionError" in extract._listed(row)[0]["problem"]


def test_archived_video_ids(spark):
    ids = "".join(f'"videoId":"{i:011d}",' for i in [1, 2, 1, 3])
    body = f"<script>var ytInitialData = {{{ids}}}</script><script>\"videoId\":\"99999999999\"</script>"
    watch = ['<script>{"viewCount":"0"}</script><script>{"viewCount":"42"}</script>',
             '<script>x</script><script>{"viewCount":"42"}</script>', '<script>"viewCount":"99999999999999999999"</script>']
    rows = extract.extract_video_ids(_landed(spark, ("video", "search", body), *[("video", "watch", w) for w in watch]))
    assert sorted((r.kind, r.position, r.video_id, r.view_count) for r in rows.collect()) == [
        ("search", 1, "00000000001", None), ("search", 2, "00000000002", None), ("search", 3, "00000000003", None),
        ("watch", 1, "2", 42)]


def test_series_recommendations_keep_repeats(spark):
    body = ('<a href="https://mu.test/series/ab1/x?y=1">One</a><a href="/series/cd2">Two</a>'
            '<a href="https://mu.test/series/ab1/x">One again</a><a href="/people/3">no</a>')
    rows = extract.extract_series_recommendations(_landed(spark, ("mangaupdates", "series", body)))
    got = [(r.rec_id, r.title) for r in rows.orderBy("rank").collect()]
    assert got == [("ab1", "One"), ("cd2", "Two"), ("ab1", "One again")]


def test_parsed_pages_are_handed_on_before_a_batch_ends(spark, monkeypatch):
    class Table:
        sparkSession = None

        def mapInArrow(self, run, schema):
            return run

    monkeypatch.setattr(extract, "ship_package", lambda spark: None)
    run = extract.map_pages(Table(), lambda row: [{"size": len(row["body"])}] * 2, "size int, url string", carry=["url"])
    pages = pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(9)], "body": ["x" * 200_000] * 8 + [""]})
    found = list(run(iter([pages, pages.slice(0, 0)])))
    assert max(len(b) for b in found) <= 4
    assert [r["url"] for b in found for r in b.to_pylist()] == [f"u{i // 2}" for i in range(18)]
