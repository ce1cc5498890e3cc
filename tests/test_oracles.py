"""Each job with a SQL restatement must return the same rows as DuckDB over the same tables."""

import os

import pytest

from mallsense.plans import jobs
from mallsense.plans.reference_sql import BY_JOB
from tests.oracle import duck_rows, normalized, same_rows

TOLERANCE = {"mall_cell_match": 0.011}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duck_rows(folder, BY_JOB[name])
    got = df.select(*cols).collect() if set(cols) <= set(df.columns) else pytest.fail(f"columns {cols} vs {df.columns}")
    assert sorted(cols) == sorted(df.columns)
    diff = same_rows(normalized(got), normalized(want), TOLERANCE.get(name, 1e-6))
    assert diff is None, diff
