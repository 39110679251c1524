"""Incremental state: work lists, cursors, batch numbering and merges.

Merges take ``(target, batch)`` and return the new table; callers write it as
a new version and never overwrite the table they are reading.  Every merge
is deterministic and idempotent: replaying a batch changes nothing, and
applying two batches in order equals applying their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.functions.text import not_blank
from tankobon.functions.times import iso_utc
from tankobon.operators import star
from tankobon.operators.ordering import first_by, global_row_number, last_by


def pending_work(spark: SparkSession, stored: DataFrame, key: str,
                 first: int = 1, last: int = 150000) -> DataFrame:
    """Ids in ``[first, last]`` that have no stored document (any stored row counts)."""
    wanted = spark.range(first, last + 1).withColumnRenamed("id", key)
    done = stored.select(F.col(key).cast("bigint").alias(key)).filter(F.col(key).isNotNull())
    return wanted.join(done, key, "left_anti")


def assign_batches(work: DataFrame, key: str, size: int = 100) -> DataFrame:
    """Number a work list in ascending key order into batches of ``size``."""
    ranked = global_row_number(work.select(key), [key], "__k")
    k0 = F.col("__k") - F.lit(1)
    return ranked.select(key, F.floor(k0 / F.lit(size)).cast("bigint").alias("batch_no"),
                         F.pmod(k0, F.lit(size)).cast("int").alias("slot"))


def incremental_cursor(rows: DataFrame, stored: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """Rows strictly after the stored high-water mark on (time, id).

    The mark is one scalar computed on the cluster (a scalar subquery), so
    rows sharing the mark's time but with a greater id are not skipped.
    """
    mark = stored.agg(F.max(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i")))).scalar()
    pair = F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))
    return rows.filter(mark.isNull() | (pair > mark))


# --------------------------------------------------------------------------- envelope store

ADMITTED = ("ok", "no_reviews")


def envelope_facts(env: DataFrame) -> DataFrame:
    """The store columns of source envelopes with typed time and list sizes."""
    return env.select(
        "_id", "source", "source_id",
        iso_utc("fetched_at").alias("fetched_at"),
        "status",
        F.col("http.code").alias("http_code"),
        F.coalesce(F.size("reviews"), F.lit(0)).alias("review_count"),
        F.coalesce(F.size("recommendations"), F.lit(0)).alias("recommendation_count"),
    ).withColumn("review_count", F.greatest("review_count", F.lit(0)).cast("int")) \
     .withColumn("recommendation_count", F.greatest("recommendation_count", F.lit(0)).cast("int"))


def merge_insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: list[str],
                           order: list[Column], admit: Column | None = None) -> DataFrame:
    """First admitted write wins: batch rows whose key is not stored are appended.

    Within a batch the first row per key in ``order`` is taken (a ``min_by``
    aggregate, partial on the map side).  Keys already in the target are
    removed with an anti join, so replays change nothing.
    """
    if admit is not None:
        batch = batch.filter(admit)
    firsts = first_by(batch, keys, order)
    if target is None:
        return firsts
    fresh = firsts.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def first_admitted_order() -> list[Column]:
    """Earliest fetch first (unknown times last); at one time the richer document wins."""
    return [F.struct(F.col("fetched_at").isNull(), F.col("fetched_at")), -F.col("review_count"),
            -F.col("recommendation_count"), F.col("status"), F.col("source"), F.col("source_id")]


def envelope_store_first_wins(target: DataFrame | None, envelopes: DataFrame) -> DataFrame:
    """The envelope store where the first admitted document per id wins."""
    facts = envelope_facts(envelopes).drop("http_code")
    return merge_insert_if_absent(target, facts, ["_id"], first_admitted_order(),
                                  admit=F.col("status").isin(*ADMITTED))


def merge_first_admitted(current: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Store merge by fetch time rather than arrival: an earlier document arriving later wins."""
    both = facts if current is None else current.unionByName(facts)
    return merge_insert_if_absent(None, both, ["_id"], first_admitted_order(),
                                  admit=F.col("status").isin(*ADMITTED))


def merge_replace_document(target: DataFrame | None, batch: DataFrame, keys: list[str],
                           order: list[Column]) -> DataFrame:
    """The latest document per key replaces the whole row, whatever its status."""
    both = batch if target is None else target.unionByName(batch)
    return last_by(both, keys, order)


def envelope_store_latest(envelopes: DataFrame) -> DataFrame:
    facts = envelope_facts(envelopes)
    return merge_replace_document(
        None, facts, ["_id"],
        [F.col("fetched_at"), F.col("review_count"), F.col("recommendation_count"),
         F.col("status"), F.col("http_code"), F.col("source"), F.col("source_id")])


def merge_upsert_fields(target: DataFrame, batch: DataFrame, key: str,
                        supplied: list[str]) -> DataFrame:
    """Field upsert: supplied fields overwrite (even with NULL), the others keep stored values.

    ``batch`` carries the key and the supplied fields; absent versus NULL is
    decided by the ``supplied`` list, not by the values.  Several batch rows
    for one key are applied in ``seq`` order when the batch has a ``seq``
    column (the last one wins).  New keys are inserted with NULL for the
    unsupplied fields.
    """
    if "seq" in batch.columns:
        batch = last_by(batch, [key], [F.col("seq")]).drop("seq")
    else:
        # no sequence: any fixed choice is deterministic; the JSON text orders maps too
        batch = last_by(batch, [key], [F.to_json(F.struct(*[F.col(c) for c in supplied]))])
    b = batch.select(key, *[F.col(c).alias(f"__b_{c}") for c in supplied],
                     F.lit(True).alias("__in_batch"))
    joined = target.withColumn("__in_target", F.lit(True)).join(b, key, "full_outer")
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in supplied:
            cols.append(F.when(F.col("__in_batch"), F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


# --------------------------------------------------------------------------- endpoint crawl

def classify_endpoint_results(docs: DataFrame) -> DataFrame:
    """Status per crawled title from its metadata, recommendation and review results."""
    has_data = (F.col("metadata").isNotNull()
                | (F.coalesce(F.size("recommendations"), F.lit(0)) > 0)
                | (F.coalesce(F.size("reviews"), F.lit(0)) > 0))
    failed = F.coalesce(F.array_sort(F.map_keys("errors")), F.array().cast("array<string>"))
    return (docs.select("manga_id", has_data.alias("has_data"), failed.alias("failed_endpoints"),
                        F.col("http.metadata").alias("metadata_code"))
            .select("manga_id",
                    F.when(F.size("failed_endpoints") > 0, "partial_error")
                    .when(F.col("has_data"), "ok").otherwise("no_data").alias("status"),
                    "has_data", "failed_endpoints", "metadata_code"))


# --------------------------------------------------------------------------- phased collection

def collection_resume_plan(manga: DataFrame, related: DataFrame, stats: DataFrame,
                           chapters: DataFrame, creators: DataFrame, covers: DataFrame,
                           groups: DataFrame) -> DataFrame:
    """Per phase, the wanted ids that are not stored yet; progress comes from the tables."""
    titles = (manga.filter(not_blank("id")).select(F.col("id").alias("entity_id")).distinct())

    def edges(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
        return (df.select(F.explode("relationships").alias("r"))
                .filter(F.col("r.type").isin(*types) & not_blank("r.id"))
                .select(F.col("r.id").alias("entity_id")).distinct())

    def entity_ids(docs: DataFrame) -> DataFrame:
        return star.entity(docs).select(F.col("e.id").alias("entity_id"))

    phases = [
        ("related", titles, related.select(F.col("_id").alias("entity_id"))),
        ("statistics", titles, stats.select(F.col("mangaId").alias("entity_id"))),
        ("chapters", titles, chapters.select(F.col("mangaId").alias("entity_id"))),
        ("creators", edges(related, ("author", "artist")), entity_ids(creators)),
        ("covers", edges(related, ("cover_art",)), entity_ids(covers)),
        ("groups", edges(chapters, ("scanlation_group",)), entity_ids(groups)),
    ]
    out = None
    for phase, wanted, stored in phases:
        # de-duplicate first: one stored title may hold a large share of the rows
        stored = stored.filter(F.col("entity_id").isNotNull()).distinct()
        part = (wanted.join(stored, "entity_id", "left_anti")
                .select(F.lit(phase).alias("phase"), "entity_id"))
        out = part if out is None else out.unionByName(part)
    return out
