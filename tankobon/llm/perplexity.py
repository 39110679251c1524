"""Language-model scores of documents: a byte model and a word baseline.

The model is a context tree of bytes with escapes and symbol exclusion,
trained on the training documents and frozen (``long_contexts``).  The baseline gives
every word its smoothed share of the training words.

Word and gram counts grow with the corpus, so they stay distributed tables.
Only the ``FREQUENT`` most common words, most of all running words, and the
prices of frequent grams are sent to every task; the rest of a document's
words and grams are looked up by joins.  Words are carried as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers, long_contexts, ppm
from tankobon.session import land, ship_package

ORDER = 5
FREQUENT = 1 << 18
END = 0  # stands for the end of a text, which counts as a word


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, one END per text included."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in buffers.pieces(batches, "text", 8 * buffers.PIECE_BYTES):
            words, n = np.unique(buffers.word_hashes(data, offsets)[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END)), pa.array(np.append(n, len(rows)))],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(scan, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training: DataFrame, order: int = ORDER,
                    held: int = long_contexts.GRAMS) -> DataFrame:
    """Every row of ``docs``, without its text, with model and baseline scores.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the
    smoothed word shares) and ``score`` (log10 probability of the text, its
    end included, under the byte model; capitals count as small letters).  A
    null text counts as empty: one token, its end.  Without training texts
    all texts are scored under uniform shares.  Tasks hold the prices of at
    most ``held`` grams, which changes no score.
    """
    grams = long_contexts.count_grams(training, order)
    prices = long_contexts.GramPrices(grams, order)
    frequent = prices.of(long_contexts.frequent_grams(grams, held)).toArrow()
    known = long_contexts.KnownPrices(frequent["gram"].to_numpy(), frequent["log"].to_numpy())
    del frequent
    counts = land(word_counts(training), "word-counts")
    total, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                       F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas().sort_values("word")
    common, n = top["word"].to_numpy(), top["n"].to_numpy()
    gains = np.log10(n + 1.0)
    share = float(np.log10(total + distinct + 1))
    model = docs.sparkSession.sparkContext.broadcast((known, common, gains))

    def compute(rows, data, offsets):
        known, common, gains = model.value
        codes, upto = ppm.grams(data, offsets, order)
        logs, held = known.of(codes)
        others = np.concatenate([[0], np.cumsum(~held)])[upto]
        hashes, first = buffers.word_hashes(data, offsets)
        words = hashes.view(np.int64)
        place = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
        found = common[place] == words if len(common) else np.zeros(len(words), bool)
        gain = np.zeros(len(words) + 1)
        if len(common):
            np.cumsum(np.where(found, gains[place], 0.0), out=gain[1:])
        hits = np.concatenate([[0], np.cumsum(found)])
        rest = np.concatenate([[0], np.cumsum(~found)])[first]
        tokens = np.diff(first) + 1
        return [tokens, np.diff(hits[first]) + (ends > 0),
                np.diff(gain[first]) + np.log10(ends + 1.0) - tokens * share,
                np.add.reduceat(logs, upto[:-1], dtype=np.float64) / np.log(10),
                pa.ListArray.from_arrays(rest.astype(np.int32), words[~found]),
                pa.ListArray.from_arrays(others.astype(np.int32), codes[~held].astype(np.int64))]

    scored = land(buffers.with_text_columns(
        docs.withColumn("__row", F.monotonically_increasing_id()),
        "n_tokens long, n_known long, base_score double, score double, __rest array<long>, __grams array<long>", compute,
        keep_text=False), "scored")
    rare = (scored.select("__row", F.explode("__rest").alias("word")).join(counts, "word")
            .select("__row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("gain"), F.lit(0.0).alias("log")))
    others = scored.select("__row", F.explode("__grams").alias("gram"))
    priced = (others.join(prices.of(others.select("gram").distinct()), "gram")
              .select("__row", F.lit(0).alias("known"), F.lit(0.0).alias("gain"), (F.col("log") / np.log(10)).alias("log")))
    looked_up = (rare.union(priced).groupBy("__row")
                 .agg(F.sum("known").alias("__known"), F.sum("gain").alias("__gain"), F.sum("log").alias("__log")))
    return (scored.drop("__rest", "__grams").join(looked_up, "__row", "left")
            .withColumn("n_known", F.col("n_known") + F.coalesce("__known", F.lit(0)))
            .withColumn("train_tokens", F.lit(total).cast("long"))
            .withColumn("base_score", F.col("base_score") + F.coalesce("__gain", F.lit(0.0)))
            .withColumn("score", F.col("score") + F.coalesce("__log", F.lit(0.0)))
            .drop("__row", "__known", "__gain", "__log"))
