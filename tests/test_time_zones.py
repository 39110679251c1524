"""Calendar dates, lake folders and ISO texts do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tankobon.plans import export_jobs, mart_jobs, page_jobs, star_jobs


@pytest.mark.parametrize("job", [mart_jobs.chapter_patterns, export_jobs.raw_lake_landing,
                                 star_jobs.normalize_timestamps, page_jobs.assemble_source_documents])
def test_results_do_not_move_with_the_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, job(spark, sf001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        east = sorted(map(repr, job(spark, sf001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = sorted(map(repr, job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == east == west
