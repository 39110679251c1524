"""Quality scores by regularised quadratic discriminant analysis.

A document is described by a few transformed statistics of its text.  Good and
bad labelled documents each have a mean and a covariance of them; covariances
are shrunk towards the common one, so that statistics that hardly vary in one
class stay usable.  The score compares the two Gaussian densities at the
document, weighed by how common each class is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.session import ship_package

#: Byte classes whose shares of the text are statistics.
CLASSES = ("other", "small", "capital", "digit", "space", "line", "stop", "exclamation", "bar", "symbol", "beyond")
_CLASS = np.zeros(256, np.uint8)
for _name, _bytes in {
        "small": range(97, 123), "capital": range(65, 91), "digit": range(48, 58), "space": b" \t", "line": b"\n\r",
        "stop": b".,;:'\"()-?", "exclamation": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
        "beyond": range(128, 256)}.items():
    _CLASS[list(_bytes)] = CLASSES.index(_name)

STATISTICS = ("words", "word_length", "distinct_words", *CLASSES[2:])


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of STATISTICS per text: logarithms of sizes, square roots of shares."""
    starts, ends, first = buffers.word_spans(data, offsets)
    hashes, lengths = buffers.span_hashes(data, starts, ends), ends - starts
    kinds = _CLASS[data]
    rows = np.zeros((len(offsets) - 1, len(STATISTICS)))
    for k, (a, b, v, w) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                         first[:-1].tolist(), first[1:].tolist())):
        words = w - v
        if words:
            ordered = np.sort(hashes[v:w])
            distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1])
            shares = np.bincount(kinds[a:b], minlength=len(CLASSES))[2:] / (b - a)
            rows[k] = [np.log1p(words), np.log(lengths[v:w].mean()), np.sqrt(distinct / words), *np.sqrt(shares)]
    return rows


def describe(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """The table with ``stats``, the statistics of ``text``; all 0 for a null text or one without words."""
    return buffers.with_text_columns(docs, "stats array<double>",
                                     lambda rows, data, offsets: [list(text_statistics(data, offsets))], keep_text)


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): its share, mean, inverse Cholesky factor, and log determinant."""

    shares: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    volumes: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics is of the good class."""
        logs = []
        for share, mean, factor, volume in zip(self.shares, self.means, self.factors, self.volumes):
            distance = ((stats - mean) @ factor.T) ** 2
            logs.append(np.log(share) - volume / 2 - distance.sum(axis=1) / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(described: DataFrame, label: str = "quality", shrinkage: float = 0.1, ridge: float = 1e-4) -> QualityModel:
    """The model of all rows with ``stats`` and a label of 0 or 1; other labels are left out.

    Every task reduces its rows to sums, so the driver gets two small matrices
    per task.  A class without rows has the common mean and half a row's share.
    """
    ship_package(described.sparkSession)
    size = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(len(batch), size - 1)
            rows = np.hstack([np.ones((len(batch), 1)), stats])
            labels = batch.column("label").to_numpy()
            for k in (0, 1):
                sums[k] += rows[labels == k].T @ rows[labels == k]
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    labelled = described.select("stats", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sums = np.zeros((2, size, size))
    for row in labelled.mapInArrow(moments, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(sums.shape)

    def spread(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(total[0, 0], 1.0)
        mean = total[0, 1:] / n
        return mean, total[1:, 1:] / n - np.outer(mean, mean)

    common_mean, common = spread(sums.sum(axis=0))
    shares, means, factors, volumes = [], [], [], []
    for total in sums:
        mean, own = spread(total) if total[0, 0] else (common_mean, common)
        shrunk = (1 - shrinkage) * own + shrinkage * common + ridge * np.eye(size - 1)
        factor = np.linalg.cholesky(shrunk)
        shares.append(total[0, 0] + 0.5)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        volumes.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel(np.array(shares) / sum(shares), np.array(means), np.array(factors), np.array(volumes))


def score(described: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The table with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Both replace columns of these names; ``stats`` is left out.
    """
    @F.pandas_udf("double")
    def scored(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats.to_list())) if len(stats) else [], dtype=float)

    return (described.withColumn("score", scored("stats"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("stats"))


def rate(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The table with ``score`` and ``predicted``, computed from ``text`` in one pass."""
    def compute(rows, data, offsets):
        found = model.score(text_statistics(data, offsets))
        return [found, (found >= threshold).astype(np.int32)]

    return buffers.with_text_columns(docs, "score double, predicted int", compute)
