"""Declared data tests.  Each returns the violating rows; summaries count them.

Following the usual data-test semantics, only ``not_null`` flags a NULL: a
NULL is never a uniqueness, range or accepted-value violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.text import not_blank


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Values (as text) that occur in two or more rows, with their occurrences."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def unique_violating_rows(df: DataFrame, col: str) -> DataFrame:
    dup = unique_violations(df, col).select(F.col("value").alias("__v"))
    return df.join(dup, df[col].cast("string") == dup["__v"], "left_semi")


def range_violations(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def accepted_values_violations(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


#: Kinds of links between collections, and the kind of document that each points to.
LINK_TARGETS = {"chapter_title": "title", "statistics_title": "title", "video_title": "title", "related_title": "title",
                "creator": "creator", "cover": "cover", "group": "group", "tag": "tag"}


def relationship_violations(docs: dict[str, DataFrame]) -> DataFrame:
    """Per kind of link between collections: all links, those whose target is missing, and the missing ids.

    Links are counted per target id before they are joined with the targets,
    so an id that many documents name costs one row.  Links without an id are
    left to the null test.
    """
    def links(collection: str, kind: Column, target: Column) -> DataFrame:
        return docs[collection].select(kind.alias("link"), target.alias("id"))

    def edges(collection: str, array: str, kind: Column) -> DataFrame:
        return docs[collection].select(F.explode(array).alias("r")).select(kind.alias("link"), F.col("r.id").alias("id"))

    role = F.col("r.type")
    every = reduce(DataFrame.unionByName, [
        links("chapter_docs", F.lit("chapter_title"), F.col("mangaId")),
        links("stat_snapshots", F.lit("statistics_title"), F.col("mangaId")),
        links("video_docs", F.lit("video_title"), F.explode("manga_ids")),
        edges("related_docs", "relationships", F.when(role == "manga", "related_title")
              .when(role.isin("author", "artist"), "creator").when(role == "cover_art", "cover")),
        edges("chapter_docs", "relationships", F.when(role == "scanlation_group", "group")),
        edges("manga_docs", "attributes.tags", F.lit("tag"))])
    entity = F.coalesce("data.id", "id")
    targets = reduce(DataFrame.unionByName, [
        docs[name].select(F.lit(kind).alias("target"), key.alias("id")) for name, kind, key in (
            ("manga_docs", "title", F.col("id")), ("creator_docs", "creator", entity), ("cover_docs", "cover", entity),
            ("group_docs", "group", entity), ("tag_docs", "tag", F.col("_id")))]).distinct().withColumn("found", F.lit(True))
    kinds = docs["tag_docs"].sparkSession.createDataFrame(list(LINK_TARGETS.items()), "link string, target string")
    counted = (every.filter(F.col("link").isNotNull() & not_blank("id")).groupBy("link", "id").agg(F.count(F.lit(1)).alias("n"))
               .join(F.broadcast(kinds), "link").join(targets, ["target", "id"], "left"))
    missing = F.col("found").isNull()
    report = counted.groupBy("link").agg(F.sum("n").alias("links"), F.sum(F.when(missing, F.col("n"))).alias("dangling"),
                                         F.count_if(missing).alias("missing_ids"))
    return kinds.join(report, "link", "left").select(
        "link", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links", "dangling", "missing_ids")])


ACCEPTED_STATUSES = ["ongoing", "completed", "hiatus", "cancelled"]


def summary(name: str, column: str, violations: DataFrame) -> DataFrame:
    """One row ``(test_name, column_name, violations, passed)`` for a violation set."""
    return (violations.agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(name).alias("test_name"), F.lit(column).alias("column_name"),
                    "violations", (F.col("violations") == 0).alias("passed")))


def mart_tests(mart: DataFrame) -> dict[str, tuple[str, str, DataFrame]]:
    """The mart's declared tests: name -> (test, column, violating rows)."""
    return {
        "not_null": ("not_null", "manga_id", not_null_violations(mart, "manga_id")),
        "unique": ("unique", "manga_id", unique_violating_rows(mart, "manga_id")),
        "accepted_range": ("accepted_range", "avg_rating",
                           range_violations(mart, "avg_rating", 0, 10)),
        "accepted_values": ("accepted_values", "status",
                            accepted_values_violations(mart, "status", ACCEPTED_STATUSES)),
    }


def run_mart_tests(mart: DataFrame, folder: str) -> DataFrame:
    """Write each test's violating rows under ``folder`` and report how many were written."""
    report = []
    for test, column, rows in mart_tests(mart).values():
        rows.write.mode("overwrite").parquet(f"{folder}/{test}")
        report.append(summary(test, column, mart.sparkSession.read.schema(mart.schema).parquet(f"{folder}/{test}")))
    return reduce(DataFrame.unionByName, report)
