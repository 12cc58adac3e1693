"""Every job with reference SQL returns the same rows and columns as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from harborcast.plans import graph_jobs, markov_jobs, panel_jobs, source_jobs
from harborcast.plans.oracle import reference_sql
from tests.compare import duck_rows, same_rows, spark_rows

JOBS = {}
for module in (source_jobs, panel_jobs, graph_jobs, markov_jobs):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))


def _jobs_with_sql():
    return sorted(n for n in reference_sql() if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", _jobs_with_sql())
def test_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    cols_s, rows_s = spark_rows(JOBS[name](spark, base))
    cols_d, rows_d = duck_rows(base, reference_sql()[name])
    assert cols_s == cols_d
    ok, why = same_rows(rows_s, rows_d)
    assert ok, why
