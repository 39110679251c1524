"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it has kept and ``sf_dir`` the folder of all tables, and returns the
documents that go on.  ``run`` stores the result of every stage and reads it
back for the next, so a lost executor costs one stage at most.  Any column may
hold nulls, other columns may have any name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.llm import bpe, buffers, language, mixing, near_duplicates, quality
from tankobon.session import land

LEAST_LANGUAGE_SCORE = 0.5
LEAST_SIMILARITY = 80  # percent
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, null texts among them, and those that no learned language claims clearly."""
    model = language.train(docs.select("text", "lang"))
    found = language.identify(docs, model)
    return (found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .select(*buffers.quoted(docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that resemble those labelled as bad; a null text is judged as an empty one."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    described = quality.describe(docs.select("doc_id", "text"), keep_text=False)
    model = quality.fit(described.join(labels, "doc_id"))
    return quality.rate(docs, model).where("predicted = 1").select(*buffers.quoted(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates.

    Documents without words or without a doc_id all stay.
    """
    return near_duplicates.drop_near_duplicates(docs, percent=LEAST_SIMILARITY)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents so that sources have their shares of the words."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by their token ids; a null or empty text has none."""
    ranks = bpe.read_ranks(bpe.default_vocabulary(VOCABULARY))
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("known languages", keep_known_languages),
    ("good quality", keep_good_quality),
    ("one of each near duplicates", keep_one_of_each),
    ("sources mixed to weights", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
