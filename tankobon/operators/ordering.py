"""Ordering helpers that stay distributed.

``global_row_number`` numbers a whole table in sort order without a window
over one partition: the table is range-partitioned and sorted within each
partition, every row takes its index inside its partition, and a table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.session import land

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order``; the order columns must form a unique key."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Stored once: a second run of the range partitioning may cut elsewhere.
    tagged = land(ranged
                  .withColumn("__mid", F.monotonically_increasing_id())
                  .withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS))
                  .withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid"), _LOCAL_BITS)), "ranged")
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__offset") + F.col("__local") + F.lit(1))
            .drop("__mid", "__pid", "__local", "__offset"))


def first_by(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple (partial aggregation)."""
    packed = df.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key)],
                       F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
                       F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("__ord"))
    return (packed.groupBy(*[f"__k{i}" for i in range(len(key))])
            .agg(F.min_by("__row", "__ord").alias("__row"))
            .select("__row.*"))


def last_by(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (partial aggregation)."""
    packed = df.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key)],
                       F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
                       F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("__ord"))
    return (packed.groupBy(*[f"__k{i}" for i in range(len(key))])
            .agg(F.max_by("__row", "__ord").alias("__row"))
            .select("__row.*"))


def number_within(df: DataFrame, group: list[str], segment: list[str], order: list[str],
                  name: str = "position") -> DataFrame:
    """1-based position of each row within ``group`` in (segment, order) order.

    A group may be huge (one title holding a third of all rows), so rows are
    not sorted in one window per group: each segment (a page, a fetch) is
    counted, a running sum over the segments of a group (few rows per group)
    gives segment offsets, and rows are numbered inside their segment.
    """
    seg_keys = group + segment
    counts = df.groupBy(*seg_keys).agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(*group).orderBy(*segment)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = counts.select(*seg_keys, (F.sum("__n").over(w) - F.col("__n")).alias("__off"))
    inner = Window.partitionBy(*seg_keys).orderBy(*order)
    return (df.withColumn("__i", F.row_number().over(inner))
            .join(offsets, seg_keys)
            .withColumn(name, (F.col("__off") + F.col("__i")).cast("int"))
            .drop("__i", "__off"))
