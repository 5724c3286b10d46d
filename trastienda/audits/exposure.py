"""Exposure analysis across audit runs: changes between runs, exposure periods and affected data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.audits.checks import (
    ACCESS_SUITE,
    FAILED,
    LIST_CHECK,
    READ_CHECK,
    RUN_KEY,
    SUCCESS,
    WRITE_CHECK,
    build_findings,
    is_confirmed,
)
from trastienda.audits.listings import LISTING_KEY, get_latest_objects, parse_pages
from trastienda.functions.times import seconds_between
from trastienda.operators.documents import explode_page_entries
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import OrderedSlices, numbered, collapse_to_periods
from trastienda.operators.picking import latest_per_key
from trastienda.orders.lists import ORDER_ID_PATTERN
from trastienda.sales.books import LOAD_KEY, SALE_KEY, latest_sales
from trastienda.sales.customers import customers_by_load
from trastienda.sales.keys import Decryptor
from trastienda.workspace import materialize

_PERMISSION_CHECKS = {
    "can_read": READ_CHECK,
    "can_write": WRITE_CHECK,
    "can_list": LIST_CHECK,
}


def compare_runs(observations: DataFrame) -> DataFrame:
    """Compare each run with the previous one per bucket and suite to find fixes and regressions."""
    partition_cols = ["bucket_name", "suite"]
    exposed_checks = F.sort_array(
        F.collect_set(F.when(is_confirmed(), F.col("test_id")))
    )
    runs = (
        build_findings(observations)
        .groupBy(*partition_cols, "run_id")
        .agg(F.min("observed_at").alias("started_at"), exposed_checks.alias("exposed"))
    )
    prev_exposed = F.coalesce("previous.exposed", F.array())
    opened = F.array_except("exposed", prev_exposed)
    closed = F.array_except(prev_exposed, "exposed")
    verdict = (
        F.when(F.isnull("previous"), "first")
        .when(F.size(opened) > 0, "worse")
        .when(F.size(closed) > 0, "better")
        .otherwise("same")
    )
    return (
        OrderedSlices.by(runs, partition_cols, ["started_at", "run_id"])
        .with_preceding(latest={"previous": F.struct("run_id", "exposed")})
        .rows.select(
            *partition_cols,
            "run_id",
            F.col("previous.run_id").alias("previous_run_id"),
            F.size("exposed").alias("exposed_count"),
            F.array_join(opened, ",").alias("opened"),
            F.array_join(closed, ",").alias("closed"),
            verdict.alias("verdict"),
        )
    )


def compute_exposure_periods(observations: DataFrame) -> DataFrame:
    """Compute how long each exposure stayed open. Only a check with status FAILED closes one."""
    partition_cols = ["bucket_name", "test_id"]
    conclusive_findings = build_findings(observations).where(
        F.col("status").isin(SUCCESS, FAILED)
    )
    return (
        collapse_to_periods(
            conclusive_findings,
            partition_cols,
            ["observed_at", "observation_id"],
            "status",
        )
        .where(is_confirmed())
        .select(
            *partition_cols,
            # Open and closed periods alternate, so halving renumbers the open ones consecutively.
            F.expr("(period_no + 1) div 2").alias("period_no"),
            F.col("valid_from").alias("opened_at"),
            F.col("last_seen_at").alias("last_confirmed_at"),
            F.col("valid_to").alias("closed_at"),
            F.col("row_count").alias("confirmations"),
            seconds_between(F.col("valid_from"), F.col("valid_to"))
            .cast("bigint")
            .alias("open_seconds"),
        )
    )


def rank_buckets_by_risk(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Rank audited buckets for remediation, by permissions in their latest run and then by size."""
    runs = (
        build_findings(observations, ACCESS_SUITE)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("observed_at").alias("started_at"),
            *(
                F.bool_or(is_confirmed(check)).alias(name)
                for name, check in _PERMISSION_CHECKS.items()
            ),
        )
    )
    bucket_sizes = (
        get_latest_objects(listings)
        .groupBy("bucket_name")
        .agg(F.count("*").alias("object_count"), F.sum("bytes").alias("total_bytes"))
    )
    latest_runs = latest_per_key(runs, ["bucket_name"], ["started_at", "run_id"])
    buckets = latest_runs.join(bucket_sizes, "bucket_name", "left").fillna(0)
    order_by = [*map(F.desc, _PERMISSION_CHECKS), F.desc("total_bytes"), "bucket_name"]
    return numbered(buckets, [], order_by, "rank_no").select(
        "bucket_name",
        "rank_no",
        "run_id",
        *_PERMISSION_CHECKS,
        "object_count",
        "total_bytes",
    )


def find_exposed_sales(
    observations: DataFrame,
    listings: DataFrame,
    sales_rows: DataFrame,
    decryptor: Decryptor,
) -> DataFrame:
    """Return the sales, with their customers, that had order files in a confirmed readable bucket.

    Only the documents of those sales are decrypted.
    """
    exposed_files = _summarize_exposed_files(observations, listings)
    exposed_sales = materialize(
        lookup_join(
            latest_sales(sales_rows, "order_id"), exposed_files, ["order_id"], "inner"
        )
    )
    customers = (
        customers_by_load(
            lookup_join(sales_rows, exposed_sales, LOAD_KEY, "left_semi"), decryptor
        )
        .groupBy(*SALE_KEY)
        .agg(F.min("customer").alias("customer"))
    )
    return exposed_sales.join(customers, list(SALE_KEY)).select(
        *SALE_KEY,
        "order_id",
        "customer",
        "file_count",
        "bucket_count",
        "first_listed_on",
    )


def _summarize_exposed_files(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Return readable file and bucket counts and the first listing date per order ID in object names."""
    read_findings = build_findings(observations, ACCESS_SUITE).where(
        is_confirmed(READ_CHECK)
    )
    pages = lookup_join(
        listings,
        read_findings.select("bucket_name").distinct(),
        ["bucket_name"],
        "inner",
    )
    order_id = F.regexp_substr(
        "entry.name", F.lit(f"(?<![0-9]){ORDER_ID_PATTERN}(?![0-9])")
    )
    return (
        explode_page_entries(parse_pages(pages), "items", *LISTING_KEY)
        .where(order_id.isNotNull())
        .groupBy(order_id.alias("order_id"))
        .agg(
            F.count_distinct("bucket_name", "entry.name").alias("file_count"),
            F.count_distinct("bucket_name").alias("bucket_count"),
            F.min("listed_on").alias("first_listed_on"),
        )
    )
