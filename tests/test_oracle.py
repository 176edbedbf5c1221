"""Each query against its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, duckdb_for, spark_rows
from paylake.operators.sql import oracle_queries
from paylake.plans import runs

ORACLE = oracle_queries()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_duckdb(spark, data_dir, sample, name):
    folder = f"{data_dir}/{sample}"
    got = spark_rows(getattr(runs, name)(spark, folder))
    want = duck_rows(duckdb_for(folder), ORACLE[name])
    assert diff(got, want) == ""
