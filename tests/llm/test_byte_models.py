"""Languages, quality and document scores on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tankobon.llm import language, long_contexts, perplexity, ppm, quality

#: Syllables of two invented languages.
SOUNDS = {"aa": ["ka", "to", "mi", "ne", "ru"], "bb": ["sch", "ung", "er", "ät", "ei"]}


def _text(lang, n):
    return " ".join("".join(random.choices(SOUNDS[lang], k=random.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    random.seed(5)
    rows = [(i, _text(lang, random.randint(2, 30)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")],
                                 "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language.identify(docs.withColumn("Score", docs["lang"]), model).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    nothing = language.identify(docs, language.train(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_small_languages_of_many_scripts(spark):
    """Two invented languages in each of twelve scripts, beside a large one in Latin letters."""
    random.seed(12)
    first_letters = [0x3B1, 0x430, 0x561, 0x5D0, 0x628, 0x915, 0x995, 0xE01, 0x10D0, 0x1200, 0x3042, 0xAC00]
    sounds = {f"{first:x}-{k}": ["".join(chr(first + random.randrange(20)) for _ in range(2)) for _ in range(8)]
              for first in first_letters for k in range(2)}
    say = lambda syllables, n: " ".join("".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(n))
    rows = [(say(syllables, 20), lang, i >= 10) for lang, syllables in sounds.items() for i in range(20)]
    rows += [(_text("aa", 200), "aa", False) for _ in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string, held boolean")
    found = language.identify(docs.where("held"), language.train(docs.where("not held"))).collect()
    assert len(found) == 240
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.95 * len(found)


@pytest.mark.parametrize("module,order", [(ppm, 2), (long_contexts, 4)])
def test_chances_of_all_bytes_add_up_to_one(module, order):
    random.seed(6)
    texts = [_text("aa", 12) for _ in range(40)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    codes, upto = ppm.grams(data, np.cumsum([0, *map(len, texts)]), order)
    assert upto[-1] == len(data) + len(texts)
    prices = module.compile_prices(*np.unique(codes, return_counts=True), order)
    contexts = np.append(np.unique(codes >> ppm.BITS), [0, 5, 200 << ppm.BITS])
    chances = np.exp(prices.of(((contexts[:, None] << ppm.BITS) | np.arange(ppm.SYMBOLS)).ravel()).astype(float))
    assert chances.reshape(-1, ppm.SYMBOLS).sum(axis=1) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("frequent", [perplexity.FREQUENT, 3])
def test_document_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    random.seed(7)
    rows = [(i, _text("aa" if i % 5 else "bb", 40), "x") for i in range(60)] + [(60, None, "x"), (61, " Ka\tKA ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in perplexity.score_documents(docs, docs.where("doc_id % 3 <> 0 or doc_id = 60")).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, ws in words.items() if i % 3 or i == 60 for w in ws)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base)
    score = lambda ids: np.mean([found[i]["score"] for i in ids])
    assert score([i for i in range(0, 60, 3) if i % 5]) > score(range(0, 60, 15))  # the common language is likelier


@pytest.mark.parametrize("held", [0, 300])
def test_scores_use_all_grams_though_tasks_hold_few(spark, held):
    random.seed(9)
    rows = [(i, _text("aa" if i % 5 else "bb", 40)) for i in range(40)] + [(90, "ka \u00e9 to" * 9), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 30")
    found = {r["doc_id"]: r["score"] for r in perplexity.score_documents(docs, training, held=held).collect()}
    texts = [t.encode() for _, t in rows]
    codes, upto = ppm.grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), 5)
    grams, n = np.unique(codes[:upto[30]], return_counts=True)
    assert len(grams) > 300
    logs = long_contexts.compile_prices(grams, n, 5).of(codes)
    for (i, _), log in zip(rows, np.add.reduceat(logs, upto[:-1])):
        assert found[i] == pytest.approx(log / math.log(10), rel=1e-5)


def test_quality_of_unseen_texts(spark):
    random.seed(8)
    rows = []
    for i in range(400):
        good = i % 4 != 1
        text = _text("aa", random.randint(5, 60))
        rows.append((i, text if good else text.upper().replace(" ", random.choice(["!! ", "$$$ ", " | "])), int(good)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1), (902, "ka", 7)],
                                 "doc_id long, text string, quality int")
    model = quality.fit(quality.describe(docs.where("doc_id % 5 <> 0")))
    found = {r["doc_id"]: r for r in quality.score(quality.describe(docs), model).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i]["predicted"] == q for i, _, q in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["doc_id"]: r["predicted"] for r in quality.rate(docs, model).collect()} == {
        i: r["predicted"] for i, r in found.items()}
    unlabelled = quality.fit(quality.describe(docs.limit(0)))
    assert {r["score"] for r in quality.rate(docs, unlabelled).collect()} == {0.5}
