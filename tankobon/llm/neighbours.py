"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Every vector, filled up with zeros to at least ``CODE_BITS`` dimensions, is
turned by one random rotation and keeps a single bit per dimension, the sign,
with two scalars: its length and how well the signs align with the turned
vector.  From bits and scalars the inner product with a query
is estimated without bias, and the alignment bounds the error.  A vector is
computed exactly only if its upper bound reaches the ``k``-th best lower bound.

Queries and vectors meet in blocks of bounded size.  Each pair of blocks gives
its own best ``k`` per query, and a ranking per query joins them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.session import land, ship_package

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
CHUNK = 64
#: Longer codes estimate better; shorter vectors are filled up to this length.
CODE_BITS = 256
#: Standard errors of the estimate between the bounds and the estimate.
MARGIN = 1.0


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """The columns of a random orthogonal matrix that a vector of ``size`` meets, the same in every process."""
    bits = max(CODE_BITS, size)
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:, :size]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths, and the alignments of signs and vectors."""
    largest = np.abs(vectors).max(axis=1)  # taken out first, so squares stay finite
    lengths = np.linalg.norm(vectors / largest[:, None], axis=1) * largest
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _reached(lower: np.ndarray, k: int) -> np.ndarray:
    """A value that at least ``k`` entries of each row reach: the ``k``-th best of the bests of small groups."""
    groups = lower.shape[1] // 16
    if groups > k:
        lower = lower[:, :groups * 16].reshape(len(lower), 16, groups).max(axis=1)
    elif lower.shape[1] <= k:
        return np.full(len(lower), -np.inf)
    return np.partition(lower, -k, axis=1)[:, -k]


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors of a block for each query of a block."""
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    exact, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
    size, turn = exact.shape[1], rotation(exact.shape[1])
    bits = len(turn)
    codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    lengths, aligned = vectors["length"].to_numpy(), vectors["aligned"].to_numpy()
    lengths = lengths / lengths.max()  # the scale does not matter for the order
    scale = (lengths / (aligned * np.sqrt(bits))).astype(np.float32)
    error = (MARGIN * lengths * np.sqrt(np.maximum(1 - aligned**2, 0) / max(bits - 1, 1)) / aligned).astype(np.float32)
    turned = ((asked / queries["length"].to_numpy()[:, None]) @ turn.T).astype(np.float32)
    found = []
    for a in range(0, len(query_ids), CHUNK):
        estimate = (turned[a:a + CHUNK] @ signs.T) * scale
        own = query_ids[a:a + CHUNK, None] == ids
        estimate[own] = -np.inf
        reached = _reached(estimate - error, k)
        query, vector = np.divmod(np.flatnonzero((estimate + error >= reached[:, None]) & ~own), len(ids))
        # Summed in the same order for every pair, so equal vectors score equally.
        score = np.einsum("ij,ij->i", exact[vector], asked[a:a + CHUNK][query])
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        found.append((query_ids[a + query[best]], ids[vector[best]], score[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                      ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    Reads ``vec_id`` and ``embedding``.  ``is_query`` marks the rows to search
    for; all rows are searched but those with the query's own vec_id.
    ``score`` is the inner product in double precision; ties go to the smaller
    vec_id.  Vectors that are null, zero, or hold a null, NaN or infinite
    component take no part, nor do rows without a vec_id.  Vectors of another
    length than the query's are no candidates.  Rows that are repeated count
    once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                code, length, aligned = one_bit_codes(_matrix(rows.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length),
                     pa.array(aligned)], [*rows.schema.names, "code", "length", "aligned"])

    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.size(vector).alias("size"),
                            F.coalesce(is_query, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)).distinct()
    coded = land(usable.mapInArrow(codes, "vec_id long, vector array<double>, size int, asked boolean, "
                                          "code binary, length double, aligned double"), "vector-codes")
    rows, asked = coded.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    across, down = -(-rows // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def dealt(table: DataFrame, role: int, own: str, other: str, blocks: int, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("size", "across", "down", F.lit(role).alias("role"), "vec_id", "vector", "code", "length",
                        "aligned"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in buffers.sorted_groups(batches, ["size", "across", "down"]):
            queries = int((group["role"].to_numpy() == 0).sum())
            if 0 < queries < len(group):
                yield _search(group.slice(0, queries), group.slice(queries), k)

    blocks = (dealt(coded.where("asked"), 0, "down", "across", down, across)
              .union(dealt(coded, 1, "across", "down", across, down))
              .repartition("size", "across", "down").sortWithinPartitions("size", "across", "down", "role"))
    best = blocks.mapInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
