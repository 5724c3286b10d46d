"""Queries for the sales views and their customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.batches import split_by_date_range
from trastienda.plans.wiring import DEFAULT_DAY, Inputs
from trastienda.sales import checks, customers, decryption, extract, keysets, revenue
from trastienda.sales.backfill import ROWS_PER_STEP, Backfill, KeyRotation
from trastienda.sales.current import CurrentSalesTable
from trastienda.sales.retention import RetainedViews
from trastienda.sales.retirement import key_usage
from trastienda.sales.views import PROTECTED_COLUMNS, get_profile
from trastienda.sinks.reports import publish_table
from trastienda.sources.custom_sql import run_sql
from trastienda.workspace import materialize_with_cleanup

SALES_PER_COMPANY_AND_LOAD = """
    SELECT coalesce(company_code, 'unknown') AS company_code,
           partition_date,
           count(*) AS row_count,
           count(DISTINCT internal_code) AS sale_count
    FROM sales_view_a LEFT JOIN tenant_settings ON tenant = sell_tenant_id
    WHERE transaction_type = :kind
    GROUP BY ALL
"""


def sales_extract_row_aad(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Extract one day of view A, which uses per-row associated data; corrupt values are null."""
    return _run_lenient_extract(Inputs(spark, folder), "a", day, output)


def sales_extract_const_aad(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Extract one day of view B, which uses constant associated data; corrupt values are null."""
    return _run_lenient_extract(Inputs(spark, folder), "b", day, output)


def preview_latest_sales(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write a TSV preview of the ten latest rows for one day of view A."""
    inputs = Inputs(spark, folder)
    view = inputs["sales_view_a"]
    run_args = inputs.report_run(output)
    return extract.run_preview("a", view, inputs.keys(), day, *run_args).table()


def custom_sql_query(
    spark: SparkSession, folder: str, kind: str = "VENTA"
) -> DataFrame:
    """Count view A's rows and sales of one transaction type by company and load date, using SQL."""
    return run_sql(
        Inputs(spark, folder), SALES_PER_COMPANY_AND_LOAD, {"kind": kind}
    ).rows


def backfill_sales_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first: date | None = None,
    last: date | None = None,
    redo: bool = False,
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Backfill both views, decrypted, into one date-partitioned table and reconcile row counts."""
    inputs = Inputs(spark, folder)
    backfill = Backfill(spark, inputs.keys(), inputs.destination(output))
    backfill.run(inputs.sales_rows_to_decrypt(), first, last, redo, rows_per_step)
    return backfill.summary()


def audit_sales_decryption(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every protected value can still be decrypted, without exposing plaintext."""
    inputs = Inputs(spark, folder)
    return decryption.audit_decryption(
        inputs.sales_rows_to_decrypt(), inputs.decryptor()
    )


def reused_nonces(spark: SparkSession, folder: str) -> DataFrame:
    """Count nonces reused across different values; any reuse requires key rotation."""
    return decryption.audit_nonces(Inputs(spark, folder).sales_rows())


def rotate_column_keys(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Re-encrypt both views with the new keys and read the copies back using only those keys."""
    inputs = Inputs(spark, folder)
    rotation = KeyRotation(spark, inputs.keys(), inputs.destination(output))
    rotation.run(inputs.sales_rows_to_decrypt(), rows_per_step=rows_per_step)
    return rotation.read().select(
        "view_name",
        "partition_date",
        "internal_code",
        "sku_code",
        *(rotation.new_decryptor.text(name).alias(name) for name in PROTECTED_COLUMNS),
        F.col("customer_document").alias("new_document"),
    )


def decrypt_warehouse_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Decrypt the warehouse exports of both views; corrupt values are null."""
    inputs = Inputs(spark, folder)
    return keysets.decrypt_exports(
        inputs.warehouse_rows(), inputs.keysets(), strict=False
    )


def plan_key_retirement(spark: SparkSession, folder: str) -> DataFrame:
    """Report which warehouse keys the exports still need and what inactive keys make unreadable."""
    inputs = Inputs(spark, folder)
    return key_usage(inputs.warehouse_rows(), inputs.keysets())


def pseudonymize_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish sales for analysts, with a stable customer token and no PII columns."""
    inputs = Inputs(spark, folder)
    pseudonymized_df = customers.pseudonymize(inputs.sales_rows(), inputs.keys())
    return publish_table(
        pseudonymized_df, "pseudonymous_sales", *inputs.report_run(output)
    ).table()


def erase_lapsed_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recent_from: date = DEFAULT_DAY,
) -> DataFrame:
    """Write both views with PII erased for customers who have no recent sales."""
    inputs = Inputs(spark, folder)
    destination, run_time = inputs.report_run(output)
    retained_views = RetainedViews(spark, destination, recent_from, run_time)
    retained_views.write(inputs.sales_rows(), inputs.keys())
    line_cols = [
        "view_name",
        "partition_date",
        "internal_code",
        "sku_code",
        "quantity",
        "price",
    ]
    return retained_views.read().select(*line_cols, *PROTECTED_COLUMNS, "erased")


def merge_current_sales(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert daily loads in batches into a table that keeps the latest load of each sale."""
    inputs = Inputs(spark, folder)
    sales_table = CurrentSalesTable(spark, inputs.destination(output))
    for name, batch in split_by_date_range(
        inputs.sales_rows(), "partition_date", batches
    ).items():
        sales_table.merge(name, batch)
    return sales_table.summary()


def validate_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the sales that violate an accounting rule and record the violation count per rule."""
    inputs = Inputs(spark, folder)
    return checks.run_validation(
        inputs.sales_rows(), *inputs.report_run(output)
    ).table()


def receipt_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and duplicates in each POS terminal's receipt numbers."""
    return checks.find_receipt_anomalies(Inputs(spark, folder).sales_rows())


def match_orders_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Match online orders to sales, flagging unbooked, double-booked or cancelled-but-sold ones."""
    inputs = Inputs(spark, folder)
    return checks.match_orders(inputs["order_responses"], inputs.sales_rows())


def sales_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up net revenue by tenant, department and category, with subtotals."""
    return revenue.revenue_rollup(Inputs(spark, folder).sales_rows())


def store_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's daily revenue, rolling 7-day total and revenue a week earlier."""
    return revenue.daily_trend(Inputs(spark, folder).sales_rows())


def top_products_per_store(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Rank each store's top products by net revenue."""
    return revenue.top_products(Inputs(spark, folder).sales_rows(), count)


def delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchases pending delivery or pickup, by store and day."""
    return revenue.delivery_backlog(Inputs(spark, folder).sales_rows())


def products_bought_together(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in baskets and compute their lift."""
    return revenue.frequently_bought_together(
        Inputs(spark, folder).sales_rows(), min_baskets
    )


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one record per customer across both views."""
    inputs = Inputs(spark, folder)
    return customers.build_customer_profiles(inputs.sales_rows(), inputs.decryptor())


def match_returns_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the same customer's most recent purchase of that product."""
    inputs = Inputs(spark, folder)
    sales_df = inputs.sales_rows()
    decryptor = inputs.decryptor()
    return materialize_with_cleanup(
        spark, lambda: customers.match_returns(sales_df, decryptor)
    )


def customer_identity_clusters(
    spark: SparkSession, folder: str, max_sharers: int = 10
) -> DataFrame:
    """Cluster customers linked by a shared email or phone number, directly or transitively."""
    inputs = Inputs(spark, folder)
    sales_df = inputs.sales_rows()
    decryptor = inputs.decryptor()
    return materialize_with_cleanup(
        spark, lambda: customers.identity_clusters(sales_df, decryptor, max_sharers)
    )


def approx_distinct_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Persist a cardinality sketch per view and week, and estimate distinct customers from them."""
    inputs = Inputs(spark, folder)
    sketches = customers.weekly_sketches(inputs.sales_rows(), inputs.decryptor())
    published_df = publish_table(
        sketches, "customer_sketches", *inputs.report_run(output)
    ).table()
    return customers.distinct_customer_estimates(published_df)


def _run_lenient_extract(
    inputs: Inputs, profile: str, day: date, output: str | None
) -> DataFrame:
    view = inputs[get_profile(profile).table]
    run_args = inputs.report_run(output)
    return extract.run_extract(
        profile, view, inputs.keys(), day, *run_args, strict=False
    )
