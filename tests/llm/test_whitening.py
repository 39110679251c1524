"""Refined eigenvectors, and whitened vectors against numpy on the whole table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tankobon.llm import jobs, whitening


@pytest.mark.parametrize("values", [
    np.arange(1, 31) ** 2.0, [5.0] * 10 + [1.0] * 20, np.append([3, 3 + 1e-9, 3 - 1e-9, 3 + 1e-7], np.linspace(0, 1, 26)),
    [1.0] * 3 + [0.0] * 27, np.zeros(30)])
def test_refined_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((30, 30)))[0]
    matrix = 1e6 * (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(found, np.sort(np.asarray(values) * 1e6)[::-1], atol=1e-12 * scale, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale


def test_whitened_table(spark, tmp_path):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((400, 12)) @ random.standard_normal((12, 12)) * 0.3
    vectors[7] = vectors[8]
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] + [1.0] * 11, "x"), (903, [float("inf")] * 12, "x"),
           (904, [], "x"), (905, [1.0, 2.0], "x")]
    rows = [(i, v.tolist(), "y") for i, v in enumerate(vectors)] + odd + [(3, vectors[3].tolist(), "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(1024 * np.vstack([vectors, vectors[3]])) + 100000
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ turn[:, ::-1] / np.sqrt(values[::-1])
    deviation = [sum(int(d) ** 2 for d in len(x) * row - x.sum(axis=0)) for row in x]
    found = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 401 * 8 and {r["n"] for r in found} == {401} and {r["vec_id"] for r in found} == set(range(400))
    signs = {}
    for r in found:
        own = expected[r["vec_id"], r["component"] - 1]
        sign = signs.setdefault(r["component"], np.sign(own * r["whitened"]))
        assert abs(sign * own - r["whitened"]) < 1e-9
        assert r["deviation"] == deviation[r["vec_id"]]
        assert abs(r["explained"] / (values[-r["component"]] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9
    model = whitening.fit(whitening.moments(table, "embedding"))
    whole = whitening.whiten(table, "embedding", model)
    assert whole.columns == table.columns and whole.where("whitened is null").count() == len(odd)
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.whitened_vectors(spark, f"{tmp_path}/none").count() == 0


def test_too_large_deviations_are_null(spark):
    row = spark.range(1).select(F.array(F.lit(2**40)).alias("x"))
    assert row.select(whitening.squared_deviation("x", 3, [5])).first()[0] is None
    assert row.select(whitening.squared_deviation("x", 1, [2**40 - 7])).first()[0] == 49
