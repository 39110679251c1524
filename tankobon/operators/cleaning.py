"""Whole-table cleaning steps: scrubs, typed readers, projections, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.numbers import guarded_double, truncated_long
from tankobon.functions.text import is_blank, localized, map_get, scrub_ascii, scrub_unicode
from tankobon.functions.times import iso_utc
from tankobon.operators import star


def clean_text_unicode(df: DataFrame, cols: list[str], key: str = "_id") -> DataFrame:
    """Unicode scrub of the named (possibly nested) text columns."""
    return df.select(key, *[scrub_unicode(c).alias(c.split(".")[-1]) for c in cols])


def clean_text_ascii(df: DataFrame, cols: dict[str, Column], key: str = "_id") -> DataFrame:
    """ASCII scrub of the given text expressions, for targets that cannot take Unicode."""
    return df.select(key, *[scrub_ascii(c).alias(name) for name, c in cols.items()])


def normalize_timestamps(df: DataFrame, cols: dict[str, str], key: str = "_id") -> DataFrame:
    """Read ISO time texts as UTC timestamps; anything else is NULL."""
    return df.select(key, *[iso_utc(src).alias(name) for name, src in cols.items()])


def normalize_numbers(df: DataFrame, cols: dict[str, str], key: str = "_id",
                      floats: dict[str, str] | None = None) -> DataFrame:
    """Read decimal texts as integers truncated toward zero (``cols``) or as doubles
    (``floats``); junk, NaN and infinities are NULL."""
    out = [truncated_long(src).alias(name) for name, src in cols.items()]
    out += [guarded_double(src).alias(name) for name, src in (floats or {}).items()]
    return df.select(key, *out)


def nested_projection(manga: DataFrame) -> DataFrame:
    """Null-safe paths into title documents with defaults instead of errors."""
    return manga.select(
        "_id",
        F.coalesce(F.col("attributes.status"), F.lit("unknown")).alias("status"),
        F.coalesce(F.transform("attributes.tags", lambda t: t["id"]),
                   F.array().cast("array<string>")).alias("tag_ids"),
        F.coalesce(F.size("relationships").cast("bigint"), F.lit(0).cast("bigint"))
        .alias("relationship_count"),
        F.coalesce(F.col("attributes.availableTranslatedLanguages"),
                   F.array().cast("array<string>")).alias("translated_languages"),
    ).withColumn("relationship_count",
                 F.when(F.col("relationship_count") < 0, F.lit(0).cast("bigint"))
                 .otherwise(F.col("relationship_count")))


def localized_text(manga: DataFrame) -> DataFrame:
    """Display title and description: ``en`` if present, else the first language, else ''."""
    return manga.select("_id",
                        localized("attributes.title").alias("title"),
                        localized("attributes.description").alias("description"))


EXTERNAL_ID_KEYS = (("al", "anilist_id"), ("ap", "ap_slug"), ("mu", "mu_id"), ("mal", "mal_id"))


def enrich_external_ids(manga: DataFrame) -> DataFrame:
    """Lift other-site ids from the link maps: top-level ``links`` first, then ``attributes.links``."""
    cols = []
    for key, name in EXTERNAL_ID_KEYS:
        top = F.col("links")
        cols.append(F.when(F.map_contains_key(top, F.lit(key)), map_get(top, key))
                    .otherwise(map_get("attributes.links", key)).alias(name))
    return manga.select("_id", "id", *cols)


# --------------------------------------------------------------------------- validation

def _entity_id() -> Column:
    return F.when(F.col("data").isNotNull(), F.col("data.id")).otherwise(F.col("id"))


def rejection_reason(collection: str) -> Column:
    """The first failing rule of a collection's documents, NULL for a valid document."""
    none = F.lit(None).cast("string")
    if collection == "manga_docs":
        return F.when(is_blank("id"), "missing_id").otherwise(none)
    if collection == "stat_snapshots":
        return (F.when(is_blank("_id") | is_blank("mangaId"), "missing_id")
                .when(F.col("statistics").isNull(), "missing_body").otherwise(none))
    if collection == "chapter_docs":
        return F.when(is_blank(star.chapter_id_col()) | is_blank("mangaId"),
                      "missing_id").otherwise(none)
    if collection in ("creator_docs", "group_docs", "cover_docs"):
        return F.when(is_blank(_entity_id()), "missing_id").otherwise(none)
    if collection == "related_docs":
        return F.when(is_blank("_id"), "missing_id").otherwise(none)
    return none


VALIDATED = ("manga_docs", "stat_snapshots", "chapter_docs", "creator_docs",
             "group_docs", "cover_docs", "related_docs")


def validate_documents(df: DataFrame, collection: str) -> tuple[DataFrame, DataFrame]:
    """Split a collection into valid rows (unchanged) and rejected rows with a ``reason``."""
    tagged = df.withColumn("__reason", rejection_reason(collection))
    good = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    rejects = (tagged.filter(F.col("__reason").isNotNull())
               .withColumnRenamed("__reason", "reason"))
    return good, rejects


def reject_counts(docs: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per collection and reason; collections without rejects give no row."""
    out = None
    for name in VALIDATED:
        if name not in docs:
            continue
        part = (docs[name].select(rejection_reason(name).alias("reason"))
                .filter(F.col("reason").isNotNull())
                .groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
                .select(F.lit(name).alias("collection"), "reason", "rejected"))
        out = part if out is None else out.unionByName(part)
    return out


def drop_incomplete_rows(df: DataFrame, profile: str, required: list[str] | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Drop star rows lacking required columns and report the minimum filled-column count.

    Lean requires the key (first column); wide requires the first three columns.
    Returns ``(kept, report)`` with ``report(profile, rows_in, rows_kept, min_filled)``.
    """
    if required is None:
        required = df.columns[:1] if profile == "lean" else df.columns[:3]
    kept_cond = F.lit(True)
    for c in required:
        kept_cond = kept_cond & F.col(c).isNotNull()
    filled = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
    report = (df.select(kept_cond.alias("kept"), filled.alias("filled"))
              .agg(F.count(F.lit(1)).alias("rows_in"),
                   F.count_if("kept").alias("rows_kept"),
                   F.min(F.when(F.col("kept"), F.col("filled"))).cast("int").alias("min_filled"))
              .select(F.lit(profile).alias("profile"), "rows_in", "rows_kept", "min_filled"))
    return df.filter(kept_cond), report
