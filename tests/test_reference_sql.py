"""Every query with reference SQL returns the rows DuckDB computes from the
same tables, on the regular tables and on the odd copy."""

import os

import pytest

from parcelcast.catalog import JOBS
from parcelcast.plans import reference_sql

from .compare import duckdb_over, same_rows


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    spark_rows = JOBS[name](spark, data_dir).collect()
    sql_rows = duckdb_over(data_dir).sql(reference_sql.load(name)).fetchall()
    ok, msg = same_rows(spark_rows, sql_rows)
    assert ok, msg
