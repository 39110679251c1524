"""Export jobs: star tables as CSV seeds, the raw lake, collection scans and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.operators import cleaning, star
from tankobon.plans import duck
from tankobon.session import work_dir
from tankobon.sources import lake, seeds
from tankobon.sources.schemas import CATALOG_COLLECTIONS
from tankobon.sources.tables import load, load_optional


def _docs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: load(spark, root, n) for n in CATALOG_COLLECTIONS}


def export_star(spark: SparkSession, docs: dict[str, DataFrame], out: str,
                profile: str) -> DataFrame:
    """Validate the collections and write every star table of a profile as a CSV seed.

    Returns ``(kind, name, rows)``: one ``table`` row per written seed (counted
    from the seed as read back) and one ``rejected`` row per collection and
    reason.
    """
    report = None
    for name, df in star.star_tables(docs, profile).items():
        path = f"{out}/{name}"
        seeds.write_seed_csv(df, path, profile)
        n = (seeds.read_seed_csv(spark, path, df.schema)
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("table").alias("kind"), F.lit(name).alias("name"), "rows"))
        report = n if report is None else report.unionByName(n)
    rejects = (cleaning.reject_counts(docs)
               .select(F.lit("rejected").alias("kind"),
                       F.concat_ws(":", "collection", "reason").alias("name"),
                       F.col("rejected").alias("rows")))
    return report.unionByName(rejects)


def lean_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen lean star tables as fully quoted CSV seeds, with reject counts."""
    out = work_dir(spark, "lean-seeds")
    return export_star(spark, _docs(spark, root), out, "lean")


def wide_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-three wide star tables as minimally quoted CSV seeds, with a completeness report.

    Every row is written.  The report gives, per table, the rows written, how
    many have their first three columns filled, and the smallest number of
    filled columns among those.
    """
    docs = _docs(spark, root)
    out = work_dir(spark, "wide-seeds")
    report = None
    for name, df in star.star_tables(docs, "wide").items():
        completeness = cleaning.drop_incomplete_rows(df, "wide")[1]
        seeds.write_seed_csv(df, f"{out}/{name}", "wide")
        part = completeness.select(F.lit(name).alias("table_name"), "rows_in", "rows_kept",
                                   "min_filled")
        report = part if report is None else report.unionByName(part)
    return report


SEED_ROUNDTRIP_TABLES = ("dim_manga", "dim_tag", "bridge_tag_text", "fact_chapters")


def seed_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write star tables as CSV seeds, read them back typed, and compare as multisets."""
    tables = {
        "dim_manga": star.dim_manga(load(spark, root, "manga_docs")),
        "dim_tag": star.dim_tag(load(spark, root, "tag_docs")),
        "bridge_tag_text": star.bridge_tag_text(load(spark, root, "tag_docs")),
        "fact_chapters": star.fact_chapters(load(spark, root, "chapter_docs")),
    }
    out = work_dir(spark, "seed-roundtrip")
    report = None
    for name, df in tables.items():
        path = f"{out}/{name}"
        seeds.write_seed_csv(df, path, "lean")
        back = seeds.read_seed_csv(spark, path, df.schema)
        written = seeds.empty_as_null(df)
        read = seeds.empty_as_null(back)
        w = written.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("__j", F.lit(1))
        r = read.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("__j", F.lit(1))
        s = seeds.same_multiset(written, read).withColumn("__j", F.lit(1))
        part = (w.join(r, "__j").join(s, "__j")
                .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "same"))
        report = part if report is None else report.unionByName(part)
    return report


def raw_lake_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every envelope in the raw lake and report rows per source and UTC date."""
    out = work_dir(spark, "raw-lake")
    lake.write_raw_lake(load(spark, root, "source_envelopes"), out)
    return lake.lake_partition_counts(spark, out)


READ_COLLECTIONS = CATALOG_COLLECTIONS + ("missing_docs",)


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """Scan each collection with its declared schema projected to ``_id``; missing ones give 0."""
    report = None
    for name in READ_COLLECTIONS:
        df = load_optional(spark, root, name, ["_id"])
        if df is None:
            part = spark.range(1).select(F.lit(name).alias("collection"),
                                         F.lit(False).alias("present"),
                                         F.lit(0).cast("bigint").alias("rows"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("collection"), F.lit(True).alias("present"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


def materialize_table(df: DataFrame, target: str, drop: list[str] | None = None) -> DataFrame:
    """Full refresh: the target folder is replaced by ``df`` (minus ``drop`` columns)."""
    if drop:
        df = df.drop(*drop)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def materialize_tag_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy of the tag collection without its store id, refreshed in full (run twice here)."""
    target = work_dir(spark, "tag-copy")
    tags = load(spark, root, "tag_docs")
    materialize_table(tags, target, ["_id"])
    return materialize_table(tags, target, ["_id"])


COUNTED = ("tag_docs", "manga_docs", "related_docs", "creator_docs", "group_docs",
           "cover_docs", "stat_snapshots", "chapter_docs", "landed_pages",
           "source_envelopes", "endpoint_docs", "video_docs")


def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per collection, per envelope status, and rows with a non-empty review list."""
    report = None
    for name in COUNTED:
        df = load(spark, root, name)
        with_reviews = name in ("source_envelopes", "endpoint_docs")
        rv = (F.count_if(F.coalesce(F.size("reviews"), F.lit(0)) > 0) if with_reviews
              else F.lit(None).cast("bigint"))
        part = df.agg(F.count(F.lit(1)).alias("rows"), rv.alias("with_reviews")).select(
            F.lit(name).alias("collection"), F.lit(None).cast("string").alias("status"),
            "rows", "with_reviews")
        report = part if report is None else report.unionByName(part)
        if name == "source_envelopes":
            by_status = (df.filter(F.col("status").isNotNull()).groupBy("status")
                         .agg(F.count(F.lit(1)).alias("rows"), rv.alias("with_reviews"))
                         .select(F.lit(name).alias("collection"), "status", "rows",
                                 "with_reviews"))
            report = report.unionByName(by_status)
    return report


# ----------------------------------------------------------------------------- reference SQL

COLLECTION_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS collection, CAST(NULL AS VARCHAR) AS status, count(*) AS rows, "
     + ("count(*) FILTER (WHERE coalesce(len(reviews), 0) > 0)"
        if n in ("source_envelopes", "endpoint_docs") else "CAST(NULL AS BIGINT)")
     + f" AS with_reviews FROM {n}" for n in COUNTED]
    + ["SELECT 'source_envelopes', status, count(*), count(*) FILTER (WHERE coalesce(len(reviews), 0) > 0)"
       " FROM source_envelopes WHERE status IS NOT NULL GROUP BY status"])

READ_COLLECTION_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS collection, true AS present, count(*) AS rows FROM {n}"
     for n in CATALOG_COLLECTIONS]
    + ["SELECT 'missing_docs', false, CAST(0 AS BIGINT)"])

RAW_LAKE_LANDING_SQL = f"""
SELECT source, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, count(*) AS rows
FROM (SELECT source, CAST({duck.iso('fetched_at')} AS DATE) AS d FROM source_envelopes)
GROUP BY ALL
"""
