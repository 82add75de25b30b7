"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables (the regular and the odd data set)."""

import pytest

from ordermart import jobs
from ordermart.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, data_set, name):
    folder = f"{data_root}/{data_set}"
    expected = duckdb_rows(_con(folder), reference_sql(name))
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9)
