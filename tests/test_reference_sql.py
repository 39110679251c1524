"""Each job equals its reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duck_rows, rows_of
from tankobon.plans import (export_jobs, incremental_jobs, mart_jobs, page_jobs, release_jobs,
                            search_jobs, star_jobs, title_jobs)

MODULES = [star_jobs, mart_jobs, incremental_jobs, page_jobs, search_jobs, export_jobs, title_jobs, release_jobs]


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(mod, job, getattr(mod, name), id=job))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", _cases())
def test_job_matches_reference_sql(spark, folder, mod, job, sql):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = rows_of(getattr(mod, job)(spark, root))
    want = duck_rows(root, sql)
    assert len(got) == len(want)
    assert got == want
