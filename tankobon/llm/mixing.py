"""Mixing document sources to target weights.

Every source has a weight and a size in words.  The mix is as large as all
sources together; each source's share follows its weight, but no source is
repeated more than ``max_epochs`` times.  What a capped source cannot give is
shared again among the others by weight until no source is above its cap
(capped water-filling).  A source whose target is 2.4 times its size
contributes every document twice and a seeded selection of documents, holding
0.4 of its words, a third time.

The selection needs no sort of a whole source: documents get a seeded hash,
sizes are summed per source and hash range, and only the one range in which
the running sum reaches the target is ordered document by document.  The
result is one hash bound per source, so choosing is a comparison in the row.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankobon.session import land

_RANGE_SHIFT = 51  # the hash has 63 bits; its upper 12 name one of 4,096 ranges
#: The longest plan that is broadcast, in sources and in bytes of their names.
_MOST_SOURCES = 100_000
_MOST_NAME_BYTES = 1 << 23
_DEALT = 32


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text.

    Counts the gaps of the trimmed text.  Only texts with white space in a row
    need a pattern, which first makes one space of each run.
    """
    spaced = text
    for white in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))

    def gaps(t: Column) -> Column:
        return F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit("")))

    def words(t: Column) -> Column:
        return (F.when(t == "", F.lit(0))
                .when(F.contains(t, F.lit("  ")), gaps(F.regexp_replace(t, " {2,}", " ")) + 1)
                .otherwise(gaps(t) + 1))

    # An array of one element names the trimmed text, so that it is made once.
    return F.coalesce(F.transform(F.array(F.trim(spaced)), words)[0], F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_epochs: int = 3) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn,
    repeating.  Returns source, source_size, target.  The input holds one row
    per source, so its global order is a small window.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(1))
    caps = (sizes
            .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
            .withColumn("weight", F.element_at(cycle, F.col("turn") + 1))
            .withColumn("cap", F.col("source_size").cast("double") * max_epochs)
            .withColumn("fill", F.col("cap") / F.col("weight")))
    # Sources reach their caps in the order of cap per weight.  Level: words per
    # unit of weight when all sources before this one are full.
    before = (Window.partitionBy(F.lit(1)).orderBy("fill", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    levels = (caps
              .withColumn("level",
                          (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("open_level", F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level")))
              .withColumn("final", F.min("open_level").over(whole)["level"]))
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"))


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1)


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
             seed: int = 17) -> DataFrame:
    """One row per source: how often its documents are repeated.

    Reads ``doc_id``, ``source`` and ``size`` (words, not null) of every
    document several times, so pass a stored table.  Returns source,
    source_size, target, whole (repetitions of every document) and bound (the
    documents drawn up to it are repeated once more).
    """
    sized = sized.select("source", "size", _draw(seed).alias("draw"))
    ranges = land(sized.groupBy("source", F.shiftright("draw", _RANGE_SHIFT).alias("range"))
                  .agg(F.sum("size").alias("range_size")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = land(
        source_targets(totals, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0)))
        .withColumn("whole", F.floor("epochs").cast("int"))
        .withColumn("rest", (F.col("epochs") - F.col("whole")) * F.col("source_size")), "mix-targets")
    up_to = Window.partitionBy("source").orderBy("range")
    t, r = targets.alias("t"), ranges.withColumn("upto", F.sum("range_size").over(up_to)).alias("r")
    edge = (r.join(t, F.col("r.source").eqNullSafe(F.col("t.source")))
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("range_size") < F.col("rest")))
            .select("r.source", "range", "rest", (F.col("upto") - F.col("range_size")).alias("before")))
    e, s = edge.alias("e"), sized.alias("s")
    draws = (s.join(e, F.col("s.source").eqNullSafe(F.col("e.source"))
                    & (F.shiftright("s.draw", _RANGE_SHIFT) == F.col("e.range")))
             .groupBy("s.source", "range", "rest", "before", "draw").agg(F.sum("size").alias("size")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    bounds = (draws.withColumn("middle", F.col("before") + running - F.col("size") / 2)
              .groupBy("source", "range")
              .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last"))
              .select("source", F.coalesce("last", F.shiftleft(F.col("range"), _RANGE_SHIFT) - 1).alias("bound")))
    b = bounds.alias("b")
    return (t.join(b, F.col("t.source").eqNullSafe(F.col("b.source")), "left")
            .select("t.source", "source_size", "target", "whole", F.coalesce("bound", F.lit(-1)).alias("bound")))


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Every document with ``source_size``, ``target`` (its source's) and ``repeats``.

    ``repeats`` is the number of times the mix takes the document, 0 to the
    cap.  Columns of these names in the input are replaced.

    The plan goes to the documents, which stay where they are, if its measured
    size allows a broadcast.  A longer plan is joined by source, with every
    source's documents dealt over ``_DEALT`` tasks.
    """
    plan = land(plan, "mix-plan")
    sources, name_bytes = plan.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("source")), F.lit(0))).first()
    p = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    same = docs["source"].eqNullSafe(F.col("__source"))
    if sources <= _MOST_SOURCES and name_bytes <= _MOST_NAME_BYTES:
        joined = docs.join(F.broadcast(p), same)
    else:
        p = p.withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(_DEALT - 1))))
        share = F.coalesce(F.pmod(_draw(seed), F.lit(_DEALT)), F.lit(0))
        joined = docs.join(p.hint("merge"), same & (share == F.col("__share")))
    return (joined
            .withColumn("source_size", F.col("__source_size"))
            .withColumn("target", F.col("__target"))
            .withColumn("repeats", F.col("__whole") + (_draw(seed) <= F.col("__bound")).cast("int"))
            .drop(*p.columns))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix repeats it.

    Reads ``doc_id``, ``text`` and ``source`` and keeps all columns.  A null
    text has size 0; null sources form one source of their own.  An empty
    table gives an empty result.  Rows that repeat a doc_id within a source
    are chosen or left together.  The same rows and seed always give the same
    mix, whatever their order or partitioning.
    """
    sized = land(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized, weights, max_epochs, seed)
    mixed = apply_mix(docs.select(F.struct("*").alias("__row"), "doc_id", "source"), plan, seed)
    return mixed.select("__row", F.explode(F.expr("array_repeat(0, repeats)"))).select("__row.*")
