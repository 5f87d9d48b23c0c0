"""Every query with a DuckDB statement returns the same rows as that statement at sf0.01."""

from __future__ import annotations

import pytest

from audience_analytics.plans import duckdb_sql, jobs, queries
from helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_query_matches_sql(spark, sf001, name):
    query = getattr(queries, name, None) or getattr(jobs, name)
    df = query(spark, sf001)
    columns, expected = duckdb_rows(sf001, duckdb_sql.BY_QUERY[name])
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows(df.collect(), expected, context=name)
