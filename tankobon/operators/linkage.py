"""Links from catalog titles to a review site's documents, found by comparing names.

Names are compared where they can be similar at all.  A site name is cut into
one piece more than the edits that a similar name may need, so at least one
piece stands unchanged in the other name, shifted by no more than those edits.
Site names are posted under their pieces and title names look them up; only
names that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.functions.text import map_get, not_blank
from tankobon.operators.marts import current_manga
from tankobon.session import land

SIMILARITY = 85  # percent
SITES = {"mal": "mal", "animeplanet": "ap"}


def bare(name: Column) -> Column:
    """A name in lower case, reduced to its letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


#: Most edits between a name of ``m`` characters and a similar one, and the start of its piece ``i``.
_EDITS = f"((100 - {SIMILARITY}) * (m * 100 div {SIMILARITY}) div 100)"
_START = f"(i * m div ({_EDITS} + 1))"
_LENGTH = f"((i + 1) * m div ({_EDITS} + 1) - {_START})"

_PIECES = f"""transform(sequence(0, {_EDITS}), i -> struct(m, i, substr(name, {_START} + 1, {_LENGTH}) AS piece))"""
_LOOKUPS = f"""array_distinct(flatten(flatten(transform(
    sequence(({SIMILARITY} * length(name) + 99) div 100, length(name) * 100 div {SIMILARITY}), m ->
    transform(sequence(0, {_EDITS}), i -> transform(
        filter(sequence({_START} - {_EDITS}, {_START} + {_EDITS}), at -> at >= 0 AND at + {_LENGTH} <= length(name)),
        at -> struct(m, i, substr(name, at + 1, {_LENGTH}) AS piece)))))))"""


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``name``, ``other`` and ``similarity`` of all similar pairs of a name of each table."""
    posted = (right.select(F.col("name")).distinct().filter("name <> ''").withColumn("m", F.length("name"))
              .select(F.col("name").alias("other"), F.explode(F.expr(_PIECES)).alias("key")))
    asked = left.select("name").distinct().filter("name <> ''").select("name", F.explode(F.expr(_LOOKUPS)).alias("key"))
    longer = F.greatest(F.length("name"), F.length("other"))
    edits = F.levenshtein("name", "other")
    return (asked.join(posted, "key").select("name", "other").distinct()
            .withColumn("edits", edits).filter(100 * F.col("edits") <= (100 - SIMILARITY) * longer)
            .select("name", "other", (1 - F.col("edits") / longer).alias("similarity")))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The pairs accepted when the most similar goes first and each side is used once.

    Reads ``source``, ``manga_id``, ``source_id`` and ``similarity``; ties go by
    the ids.  Every round accepts all pairs that are the best of both their
    sides, which gives the same result as going through them one by one.
    """
    accepted, left = None, land(pairs, "name-pairs")
    order = F.struct((-F.col("similarity")).alias("less"), F.col("manga_id"), F.col("source_id"))
    while not left.isEmpty():
        of_title = left.groupBy("source", "manga_id").agg(F.min(order).alias("best"))
        of_document = left.groupBy("source", "source_id").agg(F.min(order).alias("best"))
        both = land(of_title.join(of_document, ["source", "best"])
                    .select("source", "best.manga_id", "best.source_id", (-F.col("best.less")).alias("similarity")), "links")
        accepted = both if accepted is None else accepted.union(both)
        left = land(left.join(both, ["source", "manga_id"], "left_anti").join(both, ["source", "source_id"], "left_anti"),
                    "name-pairs")
    return left.select("source", "manga_id", "source_id", "similarity") if accepted is None else accepted


def site_ids(manga: DataFrame) -> DataFrame:
    """``source``, ``manga_id``, ``source_id`` (null if unknown) and ``names`` of every current title and site."""
    names = F.concat(*[F.coalesce(n, F.array().cast("array<string>")) for n in (
        F.map_values("attributes.title"), F.flatten(F.transform("attributes.altTitles", F.map_values)))])
    known = [F.struct(F.lit(source).alias("source"), F.coalesce(map_get("links", key), map_get("attributes.links", key))
                      .alias("source_id")) for source, key in SITES.items()]
    return (current_manga(manga, ("title", "altTitles", "links"), ("links",))
            .select(F.col("id").alias("manga_id"), names.alias("names"), F.explode(F.array(*known)).alias("s"))
            .select("s.source", "manga_id", F.when(not_blank("s.source_id"), F.col("s.source_id")).alias("source_id"), "names"))


def match_unlinked_titles(titles: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Proposed links ``source``, ``manga_id``, ``source_id`` and ``similarity`` between sides without one.

    ``titles`` is the result of ``site_ids``.  The similarity of two names is
    the share of the longer one that needs no edit; of a title and a document,
    that of their most similar names.
    """
    taken = titles.filter("source_id is not null").select("source", "source_id").distinct()
    names = (titles.filter("source_id is null").select("source", "manga_id", F.explode("names").alias("name"))
             .select("source", "manga_id", bare(F.col("name")).alias("name")).distinct())
    title = F.when(F.col("source") == "mal", map_get("manga_info", "engName")).otherwise(F.col("main.title"))
    documents = (envelopes.filter(F.col("source").isin(*SITES)).select("source", "source_id", bare(title).alias("other"))
                 .distinct().join(taken, ["source", "source_id"], "left_anti"))
    similar = land(similar_names(names, documents.select(F.col("other").alias("name"))), "similar-names")
    return one_to_one(names.join(similar, "name").join(documents, ["source", "other"])
                      .groupBy("source", "manga_id", "source_id").agg(F.max("similarity").alias("similarity")))


def trial(titles: DataFrame, envelopes: DataFrame, one_in: int = 4) -> DataFrame:
    """How well known links are found again when one in ``one_in`` is hidden.

    Per source: ``hidden`` links whose document is stored, ``proposed`` links
    for their titles, how many are ``right``, ``precision`` and ``recall``.
    """
    stored = envelopes.select("source", "source_id").distinct()
    hidden = land(titles.filter(F.pmod(F.xxhash64("source", "source_id"), F.lit(one_in)) == 0).join(stored, ["source", "source_id"])
                  .select("source", "manga_id", F.col("source_id").alias("truth")), "hidden-links")
    ids = hidden.select("source", F.col("truth").alias("source_id")).distinct().withColumn("hide", F.lit(True))
    masked = (titles.join(ids, ["source", "source_id"], "left")
              .select("source", "manga_id", F.when(F.col("hide").isNull(), F.col("source_id")).alias("source_id"), "names"))
    found = hidden.join(match_unlinked_titles(masked, envelopes), ["source", "manga_id"], "left")
    right = F.count_if(F.col("source_id") == F.col("truth"))
    return found.groupBy("source").agg(
        F.count(F.lit(1)).alias("hidden"), F.count("source_id").alias("proposed"), right.alias("right"),
        F.try_divide(right, F.count("source_id")).alias("precision"), (right / F.count(F.lit(1))).alias("recall"))
