"""Plan checks: Python runs only in page parsing, and scans read only what a job uses."""

from __future__ import annotations

import pytest

from tankobon.plans import incremental_jobs, mart_jobs, page_jobs, search_jobs, star_jobs

NATIVE = [
    (star_jobs, "dim_manga"), (star_jobs, "fact_chapters"), (star_jobs, "bridge_entity_relationship"),
    (star_jobs, "fact_statistics"), (mart_jobs, "fact_manga_popularity"),
    (mart_jobs, "chapter_patterns"), (mart_jobs, "catalog_title_record"),
    (incremental_jobs, "assign_batches"), (incremental_jobs, "merge_insert_if_absent"),
    (incremental_jobs, "collection_resume_plan"), (search_jobs, "preferred_translation"),
    (search_jobs, "volume_outline"), (page_jobs, "source_run_summary"),
    (page_jobs, "chapter_pages"), (page_jobs, "flatten_graphql_media"),
    (page_jobs, "resolve_recommendation_ids"), (page_jobs, "title_search_queries"),
]
PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,job", NATIVE, ids=[j for _, j in NATIVE])
def test_no_python_outside_page_parsing(spark, sf001, mod, job):
    plan = _plan(getattr(mod, job)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_parsing_runs_in_arrow_batches(spark, sf001):
    plan = _plan(page_jobs.extract_scored_reviews(spark, sf001))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _formatted(mart_jobs.popularity_metrics(spark, sf001))
    assert "IsNotNull(mangaId)" in plan and "IsNotNull(statistics)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("snapshotTime" not in line and "fetched_at" not in line for line in read)
    plan = _formatted(page_jobs.extract_scored_reviews(spark, sf001))
    assert "EqualTo(source,mal)" in plan and "EqualTo(http_code,200)" in plan
