"""Source mixing against a plain-Python water-filling, and its promises on odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tankobon.llm import mixing

SCHEMA = "doc_id long, text string, source string, Size string"


def _filled(sizes: dict, weights: dict, cap: int) -> dict:
    """Targets by repeated sharing: clamp what is above its cap and share the excess again."""
    total, full = float(sum(sizes.values())), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: cap * sizes[s] for s in shares if shares[s] > cap * sizes[s]}
        if not over:
            return full | shares
        full |= over


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA)


def test_targets_and_taken_words_follow_the_weights(spark):
    random.seed(4)
    rows = [(i, " ".join(["w"] * random.randint(1, 40)), random.choice(["a", "b", "b", "b", "b", "c", "é", None]))
            for i in range(1500)]
    rows += [(9000 + i, "x y", "tiny") for i in range(3)]
    docs = _docs(spark, rows).withColumn("size", mixing.word_count(F.col("text")))
    plan = {r["source"]: r for r in mixing.plan_mix(docs).collect()}
    order = sorted({s for *_, s in rows if s is not None}) + [None]
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in order}
    expected = _filled(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    assert {s: r["source_size"] for s, r in plan.items()} == sizes
    for s, r in plan.items():
        assert r["target"] == pytest.approx(expected[s])
    taken = {s: 0 for s in order}
    for r in mixing.apply_mix(docs, mixing.plan_mix(docs)).collect():
        assert 0 <= r["repeats"] <= 3
        taken[r["source"]] += r["repeats"] * len(r["text"].split())
    for s in order:
        assert abs(taken[s] - expected[s]) <= 40


def test_word_count_knows_all_white_space(spark):
    texts = ["", None, "  ", "a", " a\tb\n\n c\x0b\x0c\rd ", "a b é"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(mixing.word_count(rows["text"])).collect()] == [0, 0, 0, 1, 4, 2]


def test_long_and_short_plans_give_the_same_mix(spark, monkeypatch):
    docs = _docs(spark, [(i, "a b c", "s" if i % 3 else None) for i in range(90)] + [(None, "a", "s"), (7, "b", "t")])
    plan = mixing.plan_mix(docs.withColumn("size", mixing.word_count(F.col("text"))))
    short = mixing.apply_mix(docs, plan)
    monkeypatch.setattr(mixing, "_MOST_SOURCES", 0)
    long = mixing.apply_mix(docs, plan)
    assert sorted(map(repr, short.collect())) == sorted(map(repr, long.collect()))
    assert short.count() == 92


def test_mix_keeps_columns_and_is_repeatable(spark):
    docs = _docs(spark, [(i, "a b c", "s" if i % 3 else "t") for i in range(60)] + [(1, None, None), (None, "", "s")])
    first, again = mixing.mix_sources(docs), mixing.mix_sources(docs.repartition(5))
    assert first.columns == docs.columns
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
