"""What counts on site pages, as expressions over the lists of their elements and texts.

``page_nodes`` names what a kind of page holds: one node per element that a job
may need, with its text and link.  Ranks, limits and first-per-key rules are
left to ``operators.extract``.  Elements and texts are slices of the page's
lists (see ``functions.elements``), so what is inside an element is found
without walking a tree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NODES = "array<struct<kind:string,text:string,link:string,more:map<string,string>>>"
Test = Callable[[Column], Column]

#: Words at the beginning of a block in which its heading is looked for.
OPENING_WORDS = 30

# Fields of the information panel by label, and where they stand: in the text after the label, or in the links beside it.
INFO_TEXTS = {"volumes": "Volumes:", "chapters": "Chapters:", "status": "Status:", "published": "Published:", "ranked": "Ranked:",
              "popularity": "Popularity:", "members": "Members:", "favorites": "Favorites:"}
INFO_NAMES = {"jp_name": "Japanese:", "eng_name": "English:", "synonyms": "Synonyms:"}
INFO_FIRST_LINK = {"type": "Type:", "demographic": "Demographic:"}
INFO_LINKS = {"genres": "Genres:", "themes": "Themes:", "serialization": "Serialization:", "authors": "Authors:"}
INFO_FIELDS = ("jp_name", "eng_name", "synonyms", "type", "volumes", "chapters", "status",
               "published", "genres", "themes", "demographic", "serialization", "authors",
               "score", "ranked", "popularity", "members", "favorites", "cover_image",
               "synopsis")


# ----------------------------------------------------------------------------- tests of an element

def tagged(tag: str, *classes: str) -> Test:
    """Elements of this tag ('' for any) that have all the classes."""
    return lambda e: reduce(Column.__and__, [e["classes"].contains(f" {c} ") for c in classes],
                            F.lit(True) if not tag else e["tag"] == tag)


def valued(tag: str, name: str, value: str) -> Test:
    return lambda e: (e["tag"] == tag) & (e["attributes"][name] == value)


def linked(*parts: str) -> Test:
    """Links whose address contains one of the parts."""
    return lambda e: (e["tag"] == "a") & reduce(Column.__or__, [e["attributes"]["href"].contains(p) for p in parts])


def either(*tests: Test) -> Test:
    return lambda e: reduce(Column.__or__, [F.coalesce(t(e), F.lit(False)) for t in tests])


# ----------------------------------------------------------------------------- parts of a page

def inner(e: Column) -> Column:
    """All elements inside one."""
    return F.slice("elements", e["place"] + 2, e["last"] - e["place"])


def find(test: Test, under: Test | None = None, scope: Column | str = "elements") -> Column:
    """Elements that pass, or those inside an element that passes ``under``; some may then come twice."""
    if under is None:
        return F.filter(scope, test)
    return F.flatten(F.transform(F.filter(scope, under), lambda o: F.filter(inner(o), test)))


def first(found: Column) -> Column:
    return F.get(found, F.lit(0))


def pieces(e: Column) -> Column:
    """All texts in an element."""
    return F.slice("texts", e["begin"] + 1, e["end"] - e["begin"])


def text(e: Column, joint: str = "") -> Column:
    """The element's texts without white space around them; null for no element."""
    bare = F.filter(F.transform(pieces(e), lambda t: t["bare"]), lambda t: t != "")
    return F.when(e.isNotNull(), F.array_join(bare, joint))


def own_texts(e: Column) -> Column:
    """The texts that stand directly in the element."""
    return F.filter(pieces(e), lambda t: t["owner"] == e["place"])


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return first(F.transform(F.array(value), use))


def node(kind: str, e: Column | None = None, joint: str = "", **more: Column) -> Column:
    known = F.create_map(*[x for name, value in more.items() for x in (F.lit(name), value.cast("string"))]) if more else \
        F.create_map().cast("map<string,string>")
    return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if e is None else text(e, joint)).alias("text"),
                    (F.lit(None).cast("string") if e is None else e["attributes"]["href"]).alias("link"),
                    F.map_filter(known, lambda _, v: v.isNotNull()).alias("more"))


def nodes(kind: str, found: Column, joint: str = "") -> Column:
    return F.transform(found, lambda e: node(kind, e, joint))


# ----------------------------------------------------------------------------- kinds of pages

def ranking() -> Column:
    """Title links of a ranking page, by the number of their preference."""
    return F.concat(nodes("1", find(tagged("a", "hoverinfo_trigger"))), nodes("2", find(tagged("a"), tagged("td", "title"))),
                    nodes("3", find(linked("/manga/"))))


def _labels(said: str) -> Column:
    """Spans with their own texts, of which each may be a label for what follows."""
    return F.transform(find(tagged("span")), lambda s: F.struct(
        s.alias("span"), F.transform(own_texts(s), lambda t: t[said]).alias("said")))


def _says(label: str) -> Test:
    return lambda s: F.array_contains(s["said"], label)


def _after(spans: Column, test: Test) -> Column:
    """The text that follows the first span that passes."""
    return F.get("texts", first(F.filter(spans, test))["span"]["end"])["bare"]


def _beside(spans: Column, label: str, said: str = "text") -> Column:
    """The texts of all links beside the spans with a label."""
    links = lambda s: F.filter("elements", lambda e: (e["tag"] == "a") & e["parent"].eqNullSafe(s["parent"]) & (e["place"] > s["last"]))
    return F.flatten(F.flatten(F.transform(F.filter(spans, _says(label)), lambda s:
                     F.transform(links(s["span"]), lambda a: F.transform(own_texts(a), lambda t: t[said])))))


def _cover() -> Column:
    image = first(find(tagged("img", "lazyload"), tagged("div", "leftside")))["attributes"]
    return F.coalesce(F.nullif(image["src"], F.lit("")), image["data-src"])


def info() -> Column:
    """The twenty fields of an information panel; anything missing is ''."""
    def fields(spans: Column) -> Column:
        score = first(find(tagged("span", "score-label")))
        head = F.get("texts", score["begin"])
        story = F.flatten(F.transform(find(valued("span", "itemprop", "description")), own_texts))
        found = {
            **{f: _after(spans, _begins(label)) for f, label in INFO_NAMES.items()},
            **{f: _after(spans, _says(label)) for f, label in INFO_TEXTS.items()},
            **{f: first(_beside(spans, label)) for f, label in INFO_FIRST_LINK.items()},
            **{f: F.array_join(_beside(spans, label), ", ") for f, label in INFO_LINKS.items()},
            "score": F.when((head["owner"] == score["place"]) & (head["after"] == score["place"]), head["text"]),
            "cover_image": _cover(), "synopsis": first(story)["bare"]}
        return F.array(node("info", **{f: F.coalesce(found[f], F.lit("")) for f in INFO_FIELDS}))

    return given(_labels("text"), fields)


def _begins(label: str) -> Test:
    return lambda s: first(s["said"]).contains(label)


ANIME_TEXTS = {"jp_name": "Japanese", "eng_name": "English", "synonyms": "Synonyms", "episodes": "Episodes", "status": "Status",
               "aired": "Aired", "broadcast": "Broadcast", "adapted_from": "Source", "duration": "Duration", "age_rating": "Rating",
               "ranked": "Ranked", "popularity": "Popularity", "members": "Members", "favorites": "Favorites"}
ANIME_FIRST_LINK = {"type": "Type", "premiered": "Premiered", "demographic": "Demographic"}
#: Lists of links by label, and a label whose first link stands in for them.
ANIME_LINKS = {"producers": ("Producers", None), "licensors": ("Licensors", None), "studios": ("Studios", None),
               "genres": ("Genres", "Genre"), "themes": ("Themes", "Theme")}
ANIME_FIELDS = ("jp_name", "eng_name", "synonyms", "type", "episodes", "status", "aired", "premiered", "producers", "broadcast",
                "licensors", "studios", "genres", "themes", "demographic", "adapted_from", "duration", "age_rating", "score",
                "scored_by", "ranked", "popularity", "members", "favorites", "cover_image")


def anime() -> Column:
    """The fields of an animation's information panel; anything missing is ''."""
    def fields(spans: Column) -> Column:
        def links(label: str, instead: str | None) -> Column:
            listed = F.array_join(_beside(spans, f"{label}:", "bare"), ", ")
            return F.coalesce(F.nullif(listed, F.lit("")), first(_beside(spans, f"{instead}:", "bare")) if instead else F.lit(""))

        found = {
            **{f: _after(spans, _says(f"{label}:")) for f, label in ANIME_TEXTS.items()},
            **{f: first(_beside(spans, f"{label}:", "bare")) for f, label in ANIME_FIRST_LINK.items()},
            **{f: links(*labels) for f, labels in ANIME_LINKS.items()},
            "score": text(first(find(tagged("span", "score-label")))),
            "scored_by": text(first(find(valued("span", "itemprop", "ratingCount")))), "cover_image": _cover()}
        return F.array(node("info", **{f: F.coalesce(found[f], F.lit("")) for f in ANIME_FIELDS}))

    return given(_labels("bare"), fields)


def signed_comments() -> Column:
    """Comments with their commenter and date, of the page's comment list or else of the whole page."""
    def classed(tag: str, *parts: str) -> Test:
        return lambda e: (e["tag"] == tag) & reduce(Column.__or__, [e["classes"].contains(c) for c in parts])

    def comment(e: Column) -> Column:
        held = find(either(tagged("p"), classed("div", "postbody")), scope=inner(e))
        said = F.filter(pieces(e), lambda t: (t["bare"] != "") & F.exists(held, lambda h: t["owner"].between(h["place"], h["last"])))
        name = find(either(linked("member.php", "members"), tagged("span", "username")), scope=inner(e))
        names = F.filter(F.flatten(F.transform(name, lambda n: F.transform(pieces(n), lambda t: t["bare"]))), lambda t: t != "")
        dates = F.transform(find(either(classed("span", "date"), tagged("abbr", "published")), scope=inner(e)), lambda d: F.when(
            d["tag"] == "abbr", d["attributes"]["title"]).otherwise(first(pieces(d))["text"]))
        return node("signed comment", content=F.array_join(F.transform(said, lambda t: t["bare"]), " "), commenter=first(names),
                    date=first(F.filter(dates, F.isnotnull)))

    listed = find(either(classed("li", "comment", "post"), classed("div", "postbody")), lambda e: e["attributes"]["id"] == "comments")
    anywhere = find(either(classed("li", "comment"), classed("div", "postbody")))
    return F.transform(F.when(F.size(listed) > 0, listed).otherwise(anywhere), comment)


def overview() -> Column:
    """Single values of an overview page, by the first element of each, and its author and genre links."""
    meta = lambda name, value: valued("meta", name, value)
    values = {"heading": find(tagged("h1")), "heading_meta": find(either(meta("property", "og:title"), meta("name", "title"))),
              "synopsis": find(tagged("p"), tagged("div", "synopsis")), "synopsis_meta": find(meta("name", "description")),
              "rating": find(either(tagged("div", "avgRating"), tagged("div", "rating"), tagged("span", "score"))),
              "rating_meta": find(meta("itemprop", "ratingValue")), "image_meta": find(meta("property", "og:image")),
              "image": find(either(tagged("img", "media-object"), tagged("img", "seriesImage")))}

    def one(kind: str, found: Column) -> Column:
        return F.transform(F.slice(found, 1, 1), lambda e: node(
            kind, e, " " if kind == "synopsis" else "", content=e["attributes"]["content"], src=e["attributes"]["src"]))

    return F.concat(*[one(kind, found) for kind, found in values.items()],
                    nodes("author", find(linked("/people/", "/manga/author"))),
                    nodes("genre", find(linked("/genres/", "/manga/genre"))))


def reviews() -> Column:
    def review(block: Column) -> Column:
        part = lambda test, under=None: first(find(test, under, inner(block)))
        link = lambda e: F.when(e.isNotNull(), F.coalesce(e["attributes"]["href"], F.lit("")))
        return node("review", reactions=block["attributes"]["data-reactions"],
                    text=text(part(tagged("div", "text")), " "), body=text(part(tagged("div", "review-body")), " "),
                    author=text(part(tagged("a"), tagged("div", "username"))),
                    score=text(part(tagged("span", "num"), tagged("div", "rating"))),
                    post_time=text(part(tagged("div", "update_at"))),
                    episodes_seen=text(part(tagged("span"), tagged("", "tag", "preliminary"))),
                    verdict=text(part(tagged("", "tag", "recommended"))),
                    open_link=link(part(tagged("a"), tagged("div", "open"))), review_link=link(part(linked("/reviews/"))),
                    profile_link=link(part(tagged("a"), tagged("div", "thumb"))))

    blocks, older = find(tagged("div", "review-element")), find(tagged("div", "borderDark"))
    return F.transform(F.when(F.size(blocks) > 0, blocks).otherwise(older), review)


def recommended() -> Column:
    """Links to recommended titles, in order of preference, with what stands beside their cell."""
    title = linked("/manga/")
    found = F.concat(find(title, tagged("div", "borderClass")), find(title, tagged("table", "anime_detail_related_anime")),
                     find(title, tagged("div", "spaceit_pad")), find(title, tagged("td")),
                     find(lambda e: title(e) & ~linked("/reviews", "/userrecs")(e)))

    def with_cell(e: Column) -> Column:
        around = F.reverse(F.filter(F.slice("elements", 1, e["place"]),
                                    lambda o: o["tag"].isin("td", "div") & (o["last"] >= e["place"])))
        best = F.coalesce(first(F.filter(around, lambda o: o["tag"] == "td")), first(around))
        return given(best, lambda cell: given(F.get("elements", cell["last"] + 1), lambda after: node(
            "recommended", e, beside=F.when(after["parent"].eqNullSafe(cell["parent"]) & cell.isNotNull(), text(after)))))

    return F.transform(found, with_cell)


def title_links() -> Column:
    """Title links by number, and each section or div around some, with its first words and their numbers."""
    def numbered(titles: Column) -> Column:
        links = F.transform(titles, lambda e, i: node("title", e, number=i))

        def block(b: Column) -> Column:
            inside = F.filter(F.transform(titles, lambda e, i: F.when((e["place"] > b["place"]) & (e["place"] <= b["last"]), i)),
                              F.isnotnull)
            words = F.flatten(F.transform(F.filter(pieces(b), lambda t: t["bare"] != ""), lambda t: F.split(t["bare"], r"(?U)\s+")))
            return node("block", opening=F.array_join(F.slice(words, 1, OPENING_WORDS), " "), first=first(inside),
                        last=F.get(inside, F.size(inside) - 1))

        holds = lambda b: F.exists(titles, lambda e: (e["place"] > b["place"]) & (e["place"] <= b["last"]))
        return F.concat(links, F.transform(find(lambda b: b["tag"].isin("section", "div") & holds(b)), block))

    return given(find(linked("/manga/")), numbered)


def comments(source: str) -> Column:
    if source == "mangaupdates":
        return nodes("comment", find(either(tagged("", "sMemberComment"), tagged("", "commentText"))), " ")
    return F.concat(
        nodes("comment", find(either(tagged("", "reviewText"), tagged("", "user-review"), tagged("", "review"))), " "),
        nodes("other comment", find(either(tagged("li", "review"), tagged("li", "comment"))), " "))


def linked_reviews() -> Column:
    """Reviews of the page's first JSON-LD block; an element that is no object gives an empty one."""
    return F.transform("reviews", lambda r: node("linked review", **{f: r[f] for f in ("author", "text", "date", "score")}))


PAGES: dict[tuple[str, str], Callable[[], Column]] = {
    ("mal", "ranking"): ranking, ("mal", "info"): info, ("mal", "reviews"): reviews, ("mal", "recommendations"): recommended,
    ("animeplanet", "overview"): lambda: F.concat(overview(), title_links()), ("animeplanet", "recommendations"): title_links,
    ("animeplanet", "reviews"): lambda: F.concat(comments("animeplanet"), linked_reviews()),
    ("mal", "anime"): anime, ("mangaupdates", "comments"): signed_comments,
    ("mangaupdates", "series"): lambda: F.concat(comments("mangaupdates"), nodes("series", find(linked("/series/"))))}


def page_nodes(kinds: tuple[tuple[str, str], ...]) -> Column:
    """The nodes of a page of one of these (source, page type) pairs."""
    found = none = F.array().cast(NODES)
    for source, page_type in kinds:
        found = F.when((F.col("source") == source) & (F.col("page_type") == page_type),
                       F.coalesce(PAGES[source, page_type](), none)).otherwise(found)
    return found
