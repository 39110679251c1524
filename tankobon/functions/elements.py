"""The elements and texts of an HTML page as flat lists.

Landed pages are real-world HTML with unclosed and stray tags, which Spark's XML
functions cannot read.  ``page_elements`` only lists what a page holds, in
document order; which elements count is decided by DataFrame expressions.

An element covers the elements up to ``last`` and the texts from ``begin`` to
before ``end``, so both what is inside it and its text are slices of the lists.
A text is given as it stands (``text``) and without white space around it (``bare``).
Scripts and styles keep their text to themselves, in the attribute ``#text``.
"""

from __future__ import annotations

from html.parser import HTMLParser

ELEMENT = ("place int, tag string, classes string, attributes map<string,string>, parent int, last int, `begin` int,"
           " `end` int")
TEXT = "owner int, after int, text string, bare string"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that cannot stand in a paragraph, so that an open one ends before them.
BLOCKS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p"
                   " pre section table ul".split())


class _Lister(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[dict] = []
        self.texts: list[dict] = []
        self.open: list[dict] = []
        self.joined = False  # whether more text belongs to the last one

    def end(self, depth: int) -> None:
        for element in self.open[depth:]:
            element["last"], element["end"] = len(self.elements) - 1, len(self.texts)
        del self.open[depth:]
        self.joined = False

    def handle_starttag(self, tag, attrs):
        tags = [e["tag"] for e in self.open]
        if tag in BLOCKS and "p" in tags:
            self.end(len(tags) - 1 - tags[::-1].index("p"))
        if self.open and (self.open[-1]["tag"] == tag == "li" or {tag, self.open[-1]["tag"]} <= {"td", "th"}):
            self.end(len(self.open) - 1)
        values = {name: value or "" for name, value in attrs}
        place = len(self.elements)
        self.elements.append({
            "place": place, "tag": tag, "classes": f" {' '.join(values.get('class', '').split())} ", "attributes": values,
            "parent": self.open[-1]["place"] if self.open else None, "last": place, "begin": len(self.texts),
            "end": len(self.texts)})
        self.joined = False
        if tag not in VOID:
            self.open.append(self.elements[-1])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.end(len(self.open) - 1)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth]["tag"] == tag:
                return self.end(depth)

    def handle_data(self, data):
        if self.open and self.open[-1]["tag"] in ("script", "style"):
            held = self.open[-1]["attributes"]
            held["#text"] = held.get("#text", "") + data
        elif self.joined:
            self.texts[-1]["text"] += data
        else:
            self.texts.append({"owner": self.open[-1]["place"] if self.open else None, "after": len(self.elements) - 1,
                               "text": data})
            self.joined = True


def page_elements(page: str) -> dict[str, list[dict]]:
    """``elements`` and ``texts`` of a page; malformed markup gives what its tags suggest."""
    lister = _Lister()
    lister.feed(page)
    lister.close()
    lister.end(0)
    for piece in lister.texts:
        piece["bare"] = piece["text"].strip()
    for element in lister.elements:
        element["attributes"] = list(element["attributes"].items())
    return {"elements": lister.elements, "texts": lister.texts}
