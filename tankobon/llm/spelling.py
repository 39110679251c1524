"""Spelling variants: words that differ by one letter, each led back to its commonest form.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  To find near words without comparing all pairs, every letter is hashed
to one of a few symbols.  Near words have reduced words that are equal or one
edit apart, and over so few symbols a reduced word has only some dozens of
one-edit neighbours.  These are joined with the reduced vocabulary, and the
pairs that meet are checked on the words themselves.

Everything here is a DataFrame operation.  Occurrences are counted before they
are shuffled, so a very common word costs no more than others.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.session import land

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A near word leads a word if it is at least so many times as frequent.
LEAD = 5
#: More symbols (up to ten) make fewer pairs to check, but longer neighbourhoods.
SYMBOLS = 4

_LOWER = [chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)]]

#: All reduced words that one edit makes of ``form``, itself included.
_NEIGHBOURS = """array_distinct(flatten(transform(sequence(0, length(form)), i -> concat(
    array(concat(left(form, i), substr(form, i + 2))),
    transform(symbols, s -> concat(left(form, i), s, substr(form, i + 2))),
    transform(symbols, s -> concat(left(form, i), s, substr(form, i + 1)))))))"""


def _lower(word: Column) -> Column:
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; words are runs of Latin letters with A-Z lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(_lower(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``near`` and the count ``near_n`` of every word that is one edit away, from ``word`` and ``n``."""
    reduced = "".join(str(crc32(c.encode()) % symbols) for c in _LOWER)
    formed = words.select("word", "n", F.translate("word", "".join(_LOWER), reduced).alias("form"))
    # Every pair meets from both sides; one of them is enough.
    edits = (formed.withColumn("symbols", F.array(*[F.lit(str(s)) for s in range(symbols)]))
             .select("word", "n", "form", F.explode(F.expr(_NEIGHBOURS)).alias("edit")).where("edit >= form"))
    a, b = edits.alias("a"), formed.alias("b")
    met = (a.join(b, F.col("a.edit") == F.col("b.form"))
           .where((F.col("a.form") < F.col("b.form")) | (F.col("a.word") < F.col("b.word")))
           .where(F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
           .select(F.explode(F.array(
               F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
               F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
           )).alias("pair")))
    return met.select("pair.*")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at the word.

    Every step doubles the length of chain that is followed.  A form is at
    least ``LEAD`` times as frequent as its word, so chains are short and have
    no loops.
    """
    found = land(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = land(found.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                       "forms")
        found = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      lead: int = LEAD, symbols: int = SYMBOLS) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Reads ``text``; a null text has no words, and an empty table gives an
    empty result.  ``form`` is the most frequent near word (ties: the smallest
    in code-point order) if it occurs at least ``lead`` times as often, else
    null.  ``root`` is where the chain of forms ends, the word itself if it has
    none.  Repeated rows count as often as given.
    """
    words = land(vocabulary(docs, least_letters, least_count), "vocabulary")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    formed = land(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(formed.where("form is not null"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
