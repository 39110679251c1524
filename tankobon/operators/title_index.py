"""Full-text search over titles: a stored word index and ranking by relevance.

The index is a folder with three tables.  ``postings`` has one row per word and
title, partitioned by a hash of the word and sorted by word, so a search reads
the row groups of its own words.  ``words`` is the vocabulary with the number of
titles per word, and ``totals`` one row about all titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.operators.marts import current_manga
from tankobon.operators.ordering import global_row_number

WORD = r"[\p{L}\p{M}\p{Nd}]+"
BUCKETS = 64

#: How soon further occurrences of a word stop to matter, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """All runs of letters, marks and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def build_index(manga: DataFrame, path: str) -> None:
    """Write the index of all names and descriptions of the current titles to ``path``."""
    a = F.col("attributes")
    texts = F.concat(*[F.coalesce(t, F.array().cast("array<string>")) for t in (
        F.map_values(a["title"]), F.flatten(F.transform(a["altTitles"], F.map_values)), F.map_values(a["description"]))])
    titles = (current_manga(manga, ("title", "altTitles", "description"))
              .select(F.col("id").alias("manga_id"), F.flatten(F.transform(F.filter(texts, F.isnotnull), words_of)).alias("words")))
    titles.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{path}/totals")
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int")
    (titles.select("manga_id", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "manga_id", "length").agg(F.count(F.lit(1)).alias("occurrences"))
     .withColumn("bucket", bucket)
     .repartitionByRange("bucket", "word", "manga_id").sortWithinPartitions("bucket", "word", "manga_id")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    (manga.sparkSession.read.parquet(f"{path}/postings").groupBy("word", "bucket").agg(F.count(F.lit(1)).alias("titles"))
     .write.parquet(f"{path}/words"))


def meant_words(spark: SparkSession, path: str, text: str) -> list[tuple[str, int, int]]:
    """Word, bucket and number of titles of every indexed word that a search text means.

    A word that no title has stands for all words one inserted, deleted or
    replaced character away.
    """
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    vocabulary = spark.read.parquet(f"{path}/words").select("word", "bucket", "titles")
    found = {r["word"]: r for r in vocabulary.filter(F.col("word").isin(asked)).collect()}
    near = F.lit(False)
    for word in set(asked) - found.keys():
        near = near | (F.levenshtein("word", F.lit(word), 1) == 1)
    if len(found) < len(asked):  # a search text has few words, and a word few neighbours
        found |= {r["word"]: r for r in vocabulary.filter(near).collect()}
    return sorted(map(tuple, found.values()))


def scores(spark: SparkSession, path: str, words: list[tuple[str, int, int]]) -> DataFrame:
    """``manga_id`` and ``score`` of every title with one of the words; rare words count more (BM25)."""
    totals = spark.read.parquet(f"{path}/totals").first()
    weight = F.create_map(*[F.lit(x) for w, _, n in words for x in (w, float(n))]) if words else F.lit(None).cast("map<string,double>")
    n, f = weight[F.col("word")], F.col("occurrences")
    rarity = F.log1p((totals["titles"] - n + 0.5) / (n + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (totals["mean_length"] or 1.0))
    return (spark.read.parquet(f"{path}/postings")
            .filter(F.col("bucket").isin(sorted({b for _, b, _ in words})) & F.col("word").isin([w for w, *_ in words]))
            .groupBy("manga_id").agg(F.sum(rarity * (SATURATION + 1) * f / (f + held_back)).alias("score")))


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """``rank``, ``manga_id`` and ``score`` of every title with a word that ``text`` means, best first.

    Equal scores, to nine decimals, are ranked by manga_id.  A text without
    words finds nothing.
    """
    ordered = scores(spark, path, meant_words(spark, path, text)).withColumn("less", -F.round("score", 9))
    return global_row_number(ordered, ["less", "manga_id"], "rank").select(F.col("rank").cast("int"), "manga_id", "score")
