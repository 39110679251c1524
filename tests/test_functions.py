"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tankobon.functions.numbers import truncated_long
from tankobon.functions.text import collapse_spaces, is_blank, localized, scrub_ascii, scrub_unicode
from tankobon.functions.times import epoch_seconds, iso_utc


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _apply(spark, values, fn):
    df = _one_col(spark, values)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_unicode_scrub(spark):
    got = _apply(spark, ["a\r\nb\x01c", "x\ry", "tab\tkept\nlf", "進撃 Pokémon ", None],
                 scrub_unicode)
    assert got == ["a\nb c", "x\ny", "tab\tkept\nlf", "進撃 Pokémon ", None]


def test_unicode_scrub_is_idempotent(spark):
    once = _apply(spark, ["a\r\n\r\x02b"], scrub_unicode)
    assert _apply(spark, once, scrub_unicode) == once


def test_ascii_scrub(spark):
    got = _apply(spark, ["Pokémon", "進撃", ' "q" \r\nx\ty ', None], scrub_ascii)
    assert got == ["Pok mon", "", '"q"  x y', None]


def test_blank_and_collapse(spark):
    vals = ["", "  ", " ", "a", None, "  \n"]
    assert _apply(spark, vals, is_blank) == [True, True, True, False, True, True]
    assert _apply(spark, ["  a   b\n\nc  "], collapse_spaces) == ["a b c"]


def test_iso_times(spark):
    got = _apply(spark, ["2024-05-17T06:40:55Z", "2024-05-17T06:40:55+00:00", "2024-05-17",
                         "2024-05-17T06:40:55.1234567", "soon", "", " 2024-05-17",
                         "2024-05-17T06:40:55+07:00", "2024", None], iso_utc)
    assert got[:4] == [dt.datetime(2024, 5, 17, 6, 40, 55), dt.datetime(2024, 5, 17, 6, 40, 55),
                       dt.datetime(2024, 5, 17), dt.datetime(2024, 5, 17, 6, 40, 55, 123456)]
    assert got[4:] == [None] * 6


def test_epoch_seconds(spark):
    got = _apply(spark, ["1736895600.0", "1.75E9", "NaN", "1736895600.1234567", None, "x"],
                 epoch_seconds)
    assert got == [dt.datetime(2025, 1, 14, 23, 0), dt.datetime(2025, 6, 15, 15, 6, 40), None,
                   dt.datetime(2025, 1, 14, 23, 0, 0, 123456), None, None]


def test_truncated_numbers(spark):
    got = _apply(spark, ["2010.0", "7.9", "abc", "", "-7.9", " 12 ", "1e3", "NaN", "Infinity",
                         "99999999999999999999999", "12a", None], truncated_long)
    assert got == [2010, 7, None, None, -7, 12, 1000, None, None, None, None, None]


def test_localized_keeps_stored_order(spark):
    df = spark.createDataFrame([(["ja", "ko"], ["x", "y"]), (["ja", "en"], ["x", ""]),
                                ([], [])], "k array<string>, v array<string>")
    got = [r[0] for r in df.select(localized(F.map_from_arrays("k", "v"))).collect()]
    assert got == ["x", "", ""]


def test_localized_with_language_order_and_fallback(spark):
    df = spark.createDataFrame([(["ja", "vi"], ["x", "v"]), (["ja"], ["x"]), ([], [])],
                               "k array<string>, v array<string>")
    m = F.map_from_arrays("k", "v")
    got = [r[0] for r in df.select(localized(m, ("en", "vi"), F.lit("id-1"))).collect()]
    assert got == ["v", "x", "id-1"]


def test_guarded_double(spark):
    from tankobon.functions.numbers import guarded_double
    assert _apply(spark, ["7.5", " 8 ", "NaN", "x", None], guarded_double) == [7.5, 8.0, None,
                                                                               None, None]


def test_recommended_id_from_the_text_as_written(spark):
    from tankobon.operators.sites import resolve_recommendation_ids
    raw = '{"title":"see /manga/5/x","alt":"/manga/7/y"}'
    docs = spark.createDataFrame([(1, [raw])], "manga_id long, recommendations array<string>")
    assert resolve_recommendation_ids(docs).first()["rec_manga_id"] == "5"


def test_global_row_numbers_are_gapless(spark):
    from pyspark.sql import functions as F
    from tankobon.operators.ordering import global_row_number
    table = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    numbered = global_row_number(table, ["key"])
    assert numbered.agg(F.countDistinct("row_number"), F.min("row_number"), F.max("row_number")).first()[:] == (
        400_000, 1, 400_000)


def test_components_of_a_long_chain_and_a_star(spark):
    from tankobon.operators.graph import connected_components
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {200: 200}
