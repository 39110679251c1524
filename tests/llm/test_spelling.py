"""Near words and their forms against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tankobon.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def _expected(texts, lead=5):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-counts[v], v) for v in counts if _one_edit(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= lead * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_forms_equal_those_of_all_pairs(spark):
    random.seed(5)
    words = []
    for k in range(40):
        word = "".join(random.choices("abcdeé÷", k=random.choice([5, 6, 7, 9, 14])))
        words += [word] * random.choice([1, 30, 400])
        for _ in range(6):
            at = random.randrange(len(word))
            word = word[:at] + random.choice(["", "x", word[at] + "a", "É"]) + word[at + random.choice([0, 1]):]
            words += [word.capitalize() if k % 3 else word] * random.choice([3, 5, 8, 50])
    words += ["bcdabcda"] * 900 + ["bcdabcdaa"] * 60 + ["bcdabcdaaa"] * 7
    random.shuffle(words)
    texts = [random.choice([" ", "-", "9", "\n"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "ÄÖ"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    assert found == _expected(texts)
    assert any(f and f != r for f, r, *_ in found.values())  # a chain of several forms
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
