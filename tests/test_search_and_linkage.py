"""Ranked search and record linkage against plain-Python versions of their rules."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import regex

from docs import docs as table
from tankobon.operators import linkage, title_index
from tankobon.sources.tables import load


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _current(manga):
    newest = {}
    for d in manga:
        if d.id and d.id.strip():
            key = (d.attributes.version is not None, d.attributes.version or 0, d._id)
            if d.id not in newest or key > newest[d.id][0]:
                newest[d.id] = (key, d)
    return {k: d for k, (_, d) in newest.items()}


def _ranked(texts, asked):
    words = {k: Counter(w.lower() for t in ts for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t)) for k, ts in texts.items()}
    held = Counter(w for c in words.values() for w in c)
    meant = set()
    for w in {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", asked)}:
        meant |= {w} if w in held else {v for v in held if _edits(v, w) == 1}
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    score = defaultdict(float)
    for k, c in words.items():
        for w in meant & c.keys():
            n, f = held[w], c[w]
            score[k] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (
                f + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
    order = sorted(score, key=lambda k: (-round(score[k], 9), k))
    return [(i + 1, k, round(score[k], 6)) for i, k in enumerate(order)]


def test_ranked_search_equals_a_plain_scorer(spark, sf001, tmp_path):
    texts = {}
    for key, d in _current(load(spark, sf001, "manga_docs").collect()).items():
        a = d.attributes
        maps = [a.title, *(a.altTitles or []), a.description]
        texts[key] = [t for m in maps if m for t in m.values() if t]
    title_index.build_index(load(spark, sf001, "manga_docs"), f"{tmp_path}/index")
    for asked in ("dark magik school", "School DARK magik", "the of", "zzzzqqq", "", "!"):
        found = title_index.search(spark, f"{tmp_path}/index", asked)
        want = _ranked(texts, asked)
        assert sorted((r["rank"], r.manga_id, round(r.score, 6)) for r in found.collect()) == want
    words = title_index.meant_words(spark, f"{tmp_path}/index", "dark magik")
    plan = title_index.scores(spark, f"{tmp_path}/index", words)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket#" in plan and "PushedFilters: [In(word" in plan
    assert len(words) >= 2


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    random.seed(8)
    names = set()
    for _ in range(60):
        name = "".join(random.choices("abcあé1", k=random.choice([1, 3, 6, 7, 13, 20, 27, 40])))
        for _ in range(5):
            names.add(name)
            for _ in range(random.choice([1, 1, 2])):
                at = random.randrange(len(name) + 1)
                name = name[:at] + random.choice(["", "b", "ab"]) + name[at + random.choice([0, 1]):] or "a"
    names = sorted(names)
    left, right = names[::2], names[1::2] + names[:20]
    want = {(a, b) for a in left for b in right if 100 * _edits(a, b) <= 15 * max(len(a), len(b))}
    frames = [spark.createDataFrame([(n,) for n in [*side, ""]], "name string") for side in (left, right)]
    found = linkage.similar_names(*frames).collect()
    assert {(r.name, r.other) for r in found} == want and len(found) == len(want) > 80
    assert all(abs(r.similarity - (1 - _edits(r.name, r.other) / max(len(r.name), len(r.other)))) < 1e-12 for r in found)


def test_best_pairs_go_first(spark):
    random.seed(9)
    pairs = {(f"t{random.randrange(12)}", f"d{random.randrange(12)}"): random.choice([0.85, 0.9, 0.95, 1.0]) for _ in range(70)}
    rows = [("mal", t, d, s) for (t, d), s in pairs.items()]
    used, want = set(), set()
    for _, t, d, s in sorted(rows, key=lambda r: (-r[3], r[1], r[2])):
        if t not in used and d not in used:
            used |= {t, d}
            want.add((t, d, s))
    frame = spark.createDataFrame(rows, "source string, manga_id string, source_id string, similarity double")
    assert {(r.manga_id, r.source_id, r.similarity) for r in linkage.one_to_one(frame).collect()} == want
    assert linkage.one_to_one(frame.limit(0)).count() == 0


def test_only_free_sides_are_linked_and_hidden_links_are_found(spark, sf001):
    """Titles and documents made up for the test."""
    def title(k, name, links=None):
        return {"_id": k, "id": k, "attributes": {"version": 1, "title": {"en": name}, "links": links}}

    def document(k, name):
        return {"_id": f"mal_{k}", "source": "mal", "source_id": k, "status": "ok", "manga_info": {"engName": name}}
    manga = table(spark, "manga_docs", [title("a", "The Silver Harbour!"), title("b", "Silver Harbour, the", {"mal": "9"}),
                                        title("c", "the silver harbor"), title("d", "Other")])
    envelopes = table(spark, "source_envelopes", [document("1", "THE SILVER HARBOUR"), document("1", None),
                                                  document("9", "Other"), document("2", "The Silver Harbours")])
    found = linkage.match_unlinked_titles(linkage.site_ids(manga), envelopes).collect()
    assert sorted((r.source, r.manga_id, r.source_id) for r in found) == [("mal", "a", "1"), ("mal", "c", "2")]
    report = linkage.trial(linkage.site_ids(load(spark, sf001, "manga_docs")), load(spark, sf001, "source_envelopes")).collect()
    assert all(r.right <= r.proposed <= r.hidden for r in report)
