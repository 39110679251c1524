"""Readers for the landed collections.

A collection is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of part files).  Every read states its schema, so a document whose
fields drift cannot change the types a job sees, and Catalyst prunes nested
columns down to the fields a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tankobon.sources import schemas


def collection_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one collection with its declared schema."""
    return spark.read.schema(schemas.COLLECTIONS[name]).parquet(collection_path(root, name))


def load_optional(spark: SparkSession, root: str, name: str,
                  fields: list[str] | None = None) -> DataFrame | None:
    """Read a collection that may be absent; ``None`` when it is missing.

    A skipped or never-landed collection is not an error for the jobs that
    scan several collections at once.
    """
    ddl = schemas.COLLECTIONS.get(name)
    try:
        reader = spark.read
        if ddl is not None:
            reader = reader.schema(ddl)
        df = reader.parquet(collection_path(root, name))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if fields:
        df = df.select(*fields)
    return df


def read_json_collection(spark: SparkSession, path: str, name: str,
                         multiline: bool = False) -> DataFrame:
    """Read a collection exported as JSON lines, or as one JSON array when ``multiline``."""
    return (spark.read.schema(schemas.COLLECTIONS[name])
            .option("multiLine", multiline)
            .option("mode", "PERMISSIVE")
            .json(path))


MONGO_CONNECTOR_CLASS = "com.mongodb.spark.sql.connector.MongoTableProvider"


def has_mongo_connector(spark: SparkSession) -> bool:
    """Whether the MongoDB Spark connector is on the session's class path."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(MONGO_CONNECTOR_CLASS)
        return True
    except Exception:
        return False


def read_collection(spark: SparkSession, location: str, name: str,
                    fields: list[str] | None = None) -> DataFrame | None:
    """Scan a collection from where it was exported, with its declared schema.

    ``location`` is a folder of ``<name>.parquet`` tables, a JSON-lines or
    JSON-array export (``.json``/``.jsonl`` path), or a ``mongodb://``
    connection string (needs the MongoDB Spark connector on the class path).
    A missing collection gives ``None`` rather than an error.
    """
    if location.startswith(("mongodb://", "mongodb+srv://")):
        if not has_mongo_connector(spark):
            raise RuntimeError("reading from MongoDB needs the MongoDB Spark connector jar")
        df = (spark.read.format("mongodb").schema(schemas.COLLECTIONS[name])
              .option("connection.uri", location).option("collection", name).load())
    elif location.endswith((".json", ".jsonl")):
        try:
            df = read_json_collection(spark, location, name,
                                      multiline=_is_json_array(spark, location))
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
    else:
        return load_optional(spark, location, name, fields)
    return df.select(*fields) if fields else df


def _is_json_array(spark: SparkSession, path: str) -> bool:
    """A JSON export that starts with '[' is one array document, else JSON lines."""
    head = spark.read.text(path).select(F.substring(F.ltrim("value"), 1, 1)).first()
    return head is not None and head[0] == "["
