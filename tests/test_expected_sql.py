"""Every query that has expected-result SQL returns exactly the SQL's rows, on the
regular tables and on the small tables with nulls, repeats and dirty names."""

from __future__ import annotations

import pytest

from stowage.plans import queries
from stowage.plans.expected_sql import expected_sql
from tests.compare import assert_same

SQL = expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    assert_same(getattr(queries, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_odd_rows(spark, odd_tables, name):
    assert_same(getattr(queries, name)(spark, odd_tables), odd_tables, SQL[name])
