"""Language identification by prediction by partial matching.

One context tree of bytes per language is trained on labelled texts and
frozen.  A text belongs to the language whose tree needs the fewest bits for
it, over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers, ppm

ORDER = 2
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree per language; languages in alphabetical order."""

    languages: tuple[str, ...]
    prices: tuple[ppm.Prices, ...]


def train(docs: DataFrame, label: str = "lang", order: int = ORDER) -> LanguageModel:
    """Context trees from all rows with a text and a label.

    The driver gets the summed counts: the distinct runs of ``order`` + 1 bytes of
    each language, which stay few however long the texts are.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    counts = ppm.count_grams(labelled, order, label).toArrow().to_pandas()
    languages = tuple(sorted(counts["label"].unique()))
    trees = []
    for language in languages:
        own = counts[counts["label"] == language]
        trees.append(ppm.compile_prices(own["gram"].to_numpy(), own["n"].to_numpy(), order))
    return LanguageModel(languages, tuple(trees))


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """The table with ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among all learned ones when
    each is as likely beforehand.  A null text, or one without any letter, is
    ``und`` with score 0, and so is every text under a model that has learned
    no language.  Columns of these names are replaced.
    """
    languages = np.array([UNDETERMINED, *model.languages], object)

    def compute(rows, data, offsets):
        lettered = rows.column("__lettered").to_numpy(zero_copy_only=False)
        if not model.languages:
            return [[UNDETERMINED] * len(rows), np.zeros(len(rows))]
        codes, upto = ppm.grams(data, offsets, model.prices[0].order)
        logs = np.stack([p.totals(codes, upto) for p in model.prices], axis=1)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [languages[np.where(lettered, best + 1, 0)], np.where(lettered, share, 0.0)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return buffers.with_text_columns(docs.withColumn("__lettered", lettered), "lang_pred string, score double",
                                     compute, keep_text).drop("__lettered")
