"""Test that row-numbering and iterative queries are deterministic when Spark recomputes stages."""

import pytest

from tests.support.rows import assert_same_rows, values
from tests.support.sessions import losing_shuffles
from trastienda.plans import directory, orders


@pytest.mark.parametrize("query", [orders.order_progress, directory.effective_roles])
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample, query):
    expected = values(query(spark, sample))
    with losing_shuffles(spark):
        assert_same_rows(query(spark, sample), expected)
