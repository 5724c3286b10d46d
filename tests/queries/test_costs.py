"""Test query scan counts, shuffle counts and cleanup of intermediate files."""

import re
from pathlib import Path

import pytest

from tests.support.sessions import get_query_plan
from trastienda.plans.catalogue import ready_made_queries
from trastienda.workspace import new_scratch_path, scratch_scope


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("customer_profiles", 2, 4),
        ("order_status_history", 2, 4),
        ("sales_revenue_rollup", 2, 5),
    ],
)
def test_scans_and_shuffles_are_bounded(
    spark, sample, like_a_cluster, name, scans, shuffles
):
    plan = get_query_plan(ready_made_queries()[name](spark, sample))
    assert len(re.findall(r"FileScan parquet (?!\[key_set)", plan)) <= scans
    assert plan.count("Exchange hashpartitioning") <= shuffles


@pytest.mark.parametrize(
    "name",
    ["customer_identity_clusters", "match_returns_to_purchases", "segment_customers"],
)
def test_decrypting_query_leaves_only_its_result_in_scratch_dir(spark, sample, name):
    with scratch_scope(spark):
        result_df = ready_made_queries()[name](spark, sample)
        (result_dir,) = Path(
            new_scratch_path(spark, "any").removeprefix("file:")
        ).parent.iterdir()
        assert (
            all(result_dir.name in file for file in result_df.inputFiles())
            and result_df.count() > 0
        )
