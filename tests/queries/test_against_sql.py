"""Compare every query that has an equivalent SQL statement with DuckDB's result for that SQL."""

import pytest

from tests.support.rows import assert_same_rows
from trastienda.plans.catalogue import ready_made_queries
from trastienda.plans.sql import equivalent_sql, list_sql_queries


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_equivalent_sql(spark, sample, duck, name):
    expected = duck.execute(equivalent_sql(name))
    actual = ready_made_queries()[name](spark, sample)
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
