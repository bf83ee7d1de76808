"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from oracle import compare, duckdb_rows
from shelfcast.plans import demand, incremental, landing, modeling, quality, reference_sql, store_day

JOB_MODULES = (store_day, demand, quality, landing, modeling, incremental)


def _jobs():
    out = {}
    for name in dir(reference_sql):
        if not name.endswith("_SQL") or name.endswith("_CTE"):
            continue
        job = name[:-4].lower()
        for module in JOB_MODULES:
            if hasattr(module, job):
                out[job] = (getattr(module, job), getattr(reference_sql, name))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    function, sql = JOBS[job]
    result = function(spark, data_dir)
    columns, rows = duckdb_rows(sql, data_dir)
    assert compare(result.collect(), result.columns, columns, rows) == []
