"""Whitening of embeddings by principal components, refined from single to double precision.

Spark adds up the covariance; only its size-by-size matrix reaches the driver.
There a single-precision solver gives approximate eigenvectors, and each
refinement step corrects all of them at once by matrix products in double
precision (Ogita and Aishima).  A step doubles the number of right digits, but
it cannot separate eigenvalues that lie closer together than the error.  The
vectors of such a cluster are turned among themselves by a small solver of
their own, and the refinement goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.session import ship_package

STEPS = 12


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sums per dimension, and their covariance with divisor ``count``."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """Mean and, by falling eigenvalue, unit eigenvectors (columns) of a set of vectors."""

    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float  # sum of all eigenvalues, the whole variance


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null or empty and holds finite numbers only."""
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)
                         & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _added(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of the ``v`` of equal ``place``, as a matrix; tasks hold at most one vector per place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, v in zip(batch.column("place").to_pylist(), batch.column("v")):
                sums[place] = sums.get(place, 0) + v.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                             ["place", "v"])

    found = rows.repartition("place").mapInArrow(add, "place long, v array<double>").collect()  # a row per dimension
    out = np.zeros((max((r["place"] for r in found), default=-1) + 1, size))
    for r in found:
        out[r["place"]] = r["v"]
    return out


def moments(vectors: DataFrame, column: str) -> Moments:
    """Sums and covariance over all usable vectors; they are centred before they are multiplied.

    Vectors of another length than the most frequent one (ties: the longer)
    take no part.  A task sends one row per dimension, so what is shuffled
    grows with the number of tasks, not of vectors.  Sums of whole numbers are
    exact up to 2 ** 53.
    """
    ship_package(vectors.sparkSession)
    v = usable(vectors, column).select(F.col(column).cast("array<double>").alias("v"))
    lengths = v.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size = lengths.agg(F.max_by("size", F.struct("n", "size"))).first()[0] or 0
    v = v.where(F.size("v") == size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for rows in _matrices(batches):
            total += np.append(rows.sum(axis=0), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.tolist()])], ["place", "v"])

    total = _added(v.mapInArrow(add_up, "place long, v array<double>"), size + 1)
    count = int(total[0, -1]) if len(total) else 0
    sums = total[0, :-1] if count else np.zeros(size)
    mean = sums / max(count, 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((size, size))
        for rows in _matrices(batches):
            centred = rows - mean
            out += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), pa.array(out.tolist(), pa.list_(pa.float64()))],
                                         ["place", "v"])

    covariance = _added(v.mapInArrow(products, "place long, v array<double>"), size) if size else np.zeros((0, 0))
    return Moments(count, sums, covariance / max(count, 1))


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of all eigenvectors; also their eigenvalues and the distance below which these are one."""
    products = vectors.T @ matrix @ vectors
    lack = np.eye(len(matrix)) - vectors.T @ vectors
    values = np.diag(products) / (1 - np.diag(lack))
    off = products - np.diag(values)
    close = 2 * (np.linalg.norm(off) + np.abs(values).max() * np.linalg.norm(lack))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (products + values * lack) / np.where(apart, gaps, 1), lack / 2)
    return vectors + vectors @ change, values, close


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in double precision.

    The entry of largest size in each eigenvector is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    before = np.inf
    for _ in range(STEPS):
        vectors, values, close = _refined(scaled, vectors)
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        for own in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > close) + 1):
            if len(own) > 1:  # a cluster: solved within the space that its vectors span
                basis = np.linalg.qr(vectors[:, own])[0]
                inner = basis.T @ scaled @ basis - np.eye(len(own)) * values[own].mean()
                vectors[:, own] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if close >= before / 2:
            break
        before = close
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), range(len(matrix))]
    return values[order] * scale, vectors * np.where(largest < 0, -1, 1)


def fit(found: Moments) -> Whitening:
    values, vectors = eigenvectors(found.covariance)
    return Whitening(found.mean, values, vectors, float(np.trace(found.covariance)))


def whiten(vectors: DataFrame, column: str, model: Whitening, components: int | None = None,
           name: str = "whitened") -> DataFrame:
    """The table with ``name``: the centred vector on each component, divided by its standard deviation.

    Gives the first ``components`` of those that have any variance beyond
    rounding, so the list may be shorter than asked for.  Null and empty
    vectors, those of another length than the model's, and those with null,
    NaN or infinite entries get null.  Other columns stay; one called ``name``
    is replaced.  An empty table stays empty.
    """
    ship_package(vectors.sparkSession)
    size = len(model.mean)
    varied = int((model.values > size * np.finfo(float).eps * model.values.max(initial=0)).sum())
    keep = min(varied, size if components is None else components)
    turn = model.vectors[:, :keep] / np.sqrt(model.values[:keep])

    @F.pandas_udf("array<double>")
    def project(column):
        import pandas as pd
        good = [v is not None and len(v) == size and bool(np.isfinite(v).all()) for v in column]
        found = iter((np.stack(column[good].to_list()) - model.mean) @ turn if any(good) else ())
        return pd.Series([next(found) if g else None for g in good], dtype=object)

    return vectors.withColumn(name, project(F.col(column).cast("array<double>")))


def squared_deviation(vector: str, count: int, sums: list[int]):
    """Sum over dimensions of (count * x - sum)^2 for integer vectors, exact; null beyond 64 bits."""
    total = F.array(*[F.lit(s).cast("long") for s in sums])
    apart = F.zip_with(vector, total, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(count).cast("long")), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda done, d: F.try_add(done, F.try_multiply(d, d)))
