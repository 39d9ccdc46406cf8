"""Spark jobs against equivalent SQL run by DuckDB on the same tables, including the
small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import compare_rows, duckdb_rows
from trackloss.plans import jobs
from trackloss.plans.oracles import ORACLE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{folder} not present")
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, ORACLE_SQL[name])
    assert list(df.columns) == cols
    problems = compare_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
