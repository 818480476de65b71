"""Every job that has reference SQL gives the same rows as DuckDB on the same raw tables."""

import pytest

from reference import differences, run_duckdb
from tillpoint import jobs
from tillpoint.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    duck_columns, duck_rows = run_duckdb(data_dir, SQL[name])
    assert differences(df.columns, df.collect(), duck_columns, duck_rows) == []
