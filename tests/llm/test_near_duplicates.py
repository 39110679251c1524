"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tankobon.llm import near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def _groups(rows, width=5, percent=85):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k), find(k) == k) for k in keys}


def _made_up_copies(seed, n):
    """Texts made up for the test: families of one text with a few words changed in each member."""
    random.seed(seed)
    rows = []
    for _ in range(n):
        base = random.choices(WORDS, k=random.choice([1, 3, 30, 120, 300]))
        for _ in range(random.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = random.choice(WORDS)
            rows.append((" " if random.random() < 0.3 else "\n").join(copy).upper() if random.random() < 0.2
                        else " ".join(copy))
    random.shuffle(rows)
    return list(enumerate(rows)) + [(9001, None), (9002, ""), (9003, " \t "), (9004, None)]


def _found(spark, rows):
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, kept string")
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
            for r in near_duplicates.near_duplicates(docs).collect()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = _made_up_copies(1, 60)
    assert _found(spark, rows) == _groups(rows)


def test_long_lists_and_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rows = _made_up_copies(2, 25)
    assert _found(spark, rows) == _groups(rows)


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("coordinates", [16, 32, 64])
def test_required_matches_leave_few_similar_pairs_out(coordinates):
    need = near_duplicates.min_matches(coordinates, 85)
    random.seed(coordinates)
    missed = sum(sum(random.random() < 0.85 for _ in range(coordinates)) < need for _ in range(20000))
    assert 0 < need < coordinates and missed <= 5
