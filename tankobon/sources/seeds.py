"""CSV seeds: star tables written with a header and read back with declared types.

The lean profile quotes every field, the wide profile quotes only where
needed.  Quotes are escaped once (doubled), newlines stay inside quoted
fields, and Unicode is written as UTF-8.  Times are written as ISO text with
microseconds and an explicit UTC offset so a read-back is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Spark trims edge white space on write by default; text must survive as is.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Quoted line breaks keep a file from being split, so files are kept small.
MAX_RECORDS_PER_FILE = 500_000


def write_seed_csv(df: DataFrame, path: str, profile: str = "lean") -> None:
    """Write one seed folder with a header line (also for an empty table)."""
    (df.write.mode("overwrite")
     .options(**_COMMON)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("quoteAll", "true" if profile == "lean" else "false")
     .csv(path))


def read_seed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a seed folder back with its declared types; quoted newlines are kept."""
    return (spark.read.options(**_COMMON)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))


def empty_as_null(df: DataFrame) -> DataFrame:
    """Treat empty strings as NULL, the one distinction a CSV round trip cannot keep."""
    cols = [F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame with ``same``: true when both tables hold the same rows as multisets."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))
