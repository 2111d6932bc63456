"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from marketframe.plans import catalog
from tests.compare import diff, duckdb_rows, normalise, same_rows, spark_rows

SQL = catalog.expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, sf001, name):
    query = getattr(catalog, name)
    got, want = spark_rows(query(spark, sf001)), duckdb_rows(sf001, SQL[name])
    exact = normalise(got), normalise(want)
    # Running products round differently in the last digits of large numbers.
    assert exact[0] == exact[1] or same_rows(got, want), diff(*exact)
