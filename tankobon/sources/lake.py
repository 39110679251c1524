"""The raw lake: documents landed as gzip JSON lines by source and UTC fetch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.functions.times import iso_utc, utc_date

PARTITIONS = ("source", "YYYY", "MM", "DD")


def with_lake_partitions(df: DataFrame, time_col: str = "fetched_at",
                         key_col: str = "_id") -> DataFrame:
    """Add the partition columns and the SHA-1 of the key.

    Rows whose time does not parse land in NULL partitions rather than being
    dropped, so the lake always holds every input row.
    """
    ts = iso_utc(time_col) if dict(df.dtypes)[time_col] == "string" else F.col(time_col)
    day = utc_date(ts)
    return (df.withColumn("key_sha1", F.sha1(F.col(key_col).cast("string")))
            .withColumn("__d", day)
            .withColumn("YYYY", F.lpad(F.year("__d").cast("string"), 4, "0"))
            .withColumn("MM", F.lpad(F.month("__d").cast("string"), 2, "0"))
            .withColumn("DD", F.lpad(F.dayofmonth("__d").cast("string"), 2, "0"))
            .drop("__d"))


MAX_RECORDS_PER_FILE = 1_000_000


def write_raw_lake(df: DataFrame, root: str, time_col: str = "fetched_at", key_col: str = "_id") -> None:
    """Append documents under ``root/source=/YYYY=/MM=/DD=`` as gzip JSON lines.

    Rows are dealt by partition folder before the write, so each task writes
    few folders (no small-file explosion); a folder with very many rows is
    split over several tasks by its size at run time.  Files are also cut at
    ``MAX_RECORDS_PER_FILE`` rows.
    """
    (with_lake_partitions(df, time_col, key_col).hint("rebalance", *PARTITIONS)
     .write.mode("append")
     .partitionBy(*PARTITIONS)
     .option("compression", "gzip")
     .option("ignoreNullFields", "false")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .json(root))


def read_raw_lake(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.json(root)


def lake_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and date as found in the landed lake."""
    landed = read_raw_lake(spark, root, "_id string").select(*PARTITIONS)
    return (landed.groupBy("source", "YYYY", "MM", "DD").agg(F.count(F.lit(1)).alias("rows"))
            .select("source",
                    F.col("YYYY").cast("int").alias("year"),
                    F.col("MM").cast("int").alias("month"),
                    F.col("DD").cast("int").alias("day"),
                    "rows"))
