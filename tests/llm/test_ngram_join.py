"""Similar documents by partitioned n-grams, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tankobon.llm import ngram_join

WORDS = [f"w{i}" for i in range(300)]


def _expected(rows, width=4, percent=85):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in sets}


def _made_up_texts(seed, families):
    """Texts made up for the test: families of edited copies, passages in many texts, and odd rows."""
    random.seed(seed)
    passage = random.choices(WORDS, k=60)
    rows = []
    for _ in range(families):
        base = random.choices(WORDS, k=random.choice([1, 3, 4, 7, 12, 40, 150, 400]))
        if random.random() < 0.4:
            base = base[:len(base) // 2] + passage + base[len(base) // 2:]
        for _ in range(random.choice([1, 1, 2, 15])):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 1, 3, 6])):
                copy[random.randrange(len(copy))] = random.choice(WORDS)
            rows.append(random.choice([" ", "\n", " \t"]).join(copy))
    rows.append(rows[3].upper())
    random.shuffle(rows)
    return list(enumerate(rows)) + [(9001, None), (9002, ""), (9003, " \t "), (9004, None)]


@pytest.mark.parametrize("seed, fragment, block", [(1, 1 << 21, 2048), (2, 300, 2048), (3, 900, 3)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, seed, fragment, block):
    monkeypatch.setattr(ngram_join, "FRAGMENT", fragment)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = _made_up_texts(seed, 70)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert found == _expected(rows)


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(5, text, 1), (5, text, 1), (None, text, 2), (7, text, 3)],
                                 "doc_id long, text string, size int")
    found = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect())
    assert found == [(0, 17, None), (5, 17, 5), (5, 17, 5), (7, 17, 5)]
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_a_phrase_in_all_texts_does_not_join_their_groups_of_candidates(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT", 40)
    groups, find = [], ngram_join.candidate_groups
    monkeypatch.setattr(ngram_join, "candidate_groups", lambda *a: groups.append(find(*a)) or groups[0])
    rows = []  # made up for the test: pairs of near copies that all end in the same phrase
    for k in range(0, 60, 2):
        words = [f"t{k}w{i}" for i in range(60)] + WORDS[:5]
        rows += [(k, " ".join(words)), (k + 1, " ".join(["new", *words[1:]]))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in range(60)}
    assert [r["count"] for r in groups[0].groupBy("group").count().collect()] == [2] * 30


def test_rows_between_steps_do_not_multiply_by_sets_and_fragments(spark):
    rows = []  # made up for the test: pairs of near copies
    for k in range(0, 60, 2):
        words = [f"t{k}w{i}" for i in range(60)]
        rows += [(" ".join(words),), (" ".join(["new", *words[1:]]),)]
    parts = ngram_join.fragments(spark.createDataFrame(rows, "text string").repartition(2), 4, 85, {2: 25})
    told = ngram_join.shared_grams(parts)
    assert told.count() <= parts.count() <= 2 * 25
    rarest = ngram_join.rarest_grams(told, 85).collect()
    # 56 of the 57 n-grams are shared, and a similar set has at least 49 of them.
    assert [len(r["grams"]) for r in rarest] == [8] * 60
    assert len({r["set_id"] for r in rarest}) == 60
