"""Accounting checks: sales validation, receipt number anomalies and order reconciliation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null, parse_unsigned_int
from trastienda.operators.ordering import OrderedSlices
from trastienda.orders.documents import (
    CANCELED,
    INVOICED,
    ORDER_KEY,
    latest_order_documents,
)
from trastienda.sales.books import PURCHASE, SALE_KEY, active_sales, latest_sales, total
from trastienda.sinks.reports import Report, publish_report, write_summary
from trastienda.workspace import materialize, write_and_reload

TOTAL_TOLERANCE = Decimal("0.01")
REQUIRED_COLUMNS = ("sku_code", "quantity", "price", "sale_date", "sale_store_code")
RULES = ("total_mismatch", "missing_field", "bad_quantity", "delivered_before_sale")


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return one row per sale and violated validation rule, including annulled sales."""
    quantity = F.col("quantity")
    is_negative_purchase = (quantity < 0) & (F.col("transaction_type") == PURCHASE)
    # Flags are true or null, so the per-sale minimum is true if any line violates the rule.
    line_flags = {
        "missing_field": F.when(F.greatest(*map(F.isnull, REQUIRED_COLUMNS)), True),
        "bad_quantity": F.when((quantity == 0) | is_negative_purchase, True),
    }
    header_cols = ["total_amount_order", "sale_date", "delivery_date", *line_flags]
    order_total = F.col("total_amount_order")
    total_matches = F.col("amount").between(
        order_total - TOTAL_TOLERANCE, order_total + TOTAL_TOLERANCE
    )
    flagged_df = latest_sales(
        df.withColumns(line_flags), *header_cols, amount=True
    ).withColumns(
        {
            "total_mismatch": order_total.isNull() | ~total_matches,
            "delivered_before_sale": F.col("delivery_date") < F.col("sale_date"),
        }
    )
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in RULES))
    )
    return flagged_df.select(
        *SALE_KEY,
        F.explode(violated_rules).alias("rule_name"),
        "partition_date",
        order_total,
        "amount",
    )


def run_validation(df: DataFrame, output: str, run_time: datetime) -> Report:
    """Publish :func:`find_rule_violations` and a per-rule ``summary`` as ``sales_checks_<stamp>``."""
    spark = df.sparkSession

    def write(folder: str) -> None:
        violations_df = write_and_reload(find_rule_violations(df), f"{folder}/rows")
        counts = dict(violations_df.groupBy("rule_name").count().collect())
        write_summary(spark, folder, **{rule: counts.get(rule, 0) for rule in RULES})

    return publish_report(spark, output, "sales_checks", run_time, write)


def find_receipt_anomalies(df: DataFrame) -> DataFrame:
    """Find receipt number gaps and reuse per POS terminal, which suggest lost or duplicate sales."""
    terminal_key = ["view_name", "sale_store_code", "pos"]
    number = F.col("number")
    previous = F.col("previous")
    receipts_df = (
        df.select(
            *terminal_key,
            parse_unsigned_int(F.col("sequence_no"), 18).alias("number"),
            "internal_code",
        )
        .dropna()
        .groupBy(*terminal_key, number)
        .agg(F.count_distinct("internal_code").alias("sale_count"))
    )
    ordered_receipts = OrderedSlices.by(receipts_df, terminal_key, ["number"])
    gaps_df = (
        ordered_receipts.with_preceding(latest={"previous": number})
        .rows.where(number - previous > 1)
        .select(*terminal_key, previous + 1, number - 1, F.lit("gap"), F.lit(0))
    )
    reused_df = ordered_receipts.rows.where(F.col("sale_count") > 1).select(
        *terminal_key, number, number, F.lit("reused"), "sale_count"
    )
    return gaps_df.union(reused_df).toDF(
        *terminal_key, "first_number", "last_number", "problem", "sale_count"
    )


def match_orders(order_responses_df: DataFrame, raw_sales_df: DataFrame) -> DataFrame:
    """Reconcile online orders against active sales, for the tenants present in the sales views."""
    tenants_df = materialize(
        raw_sales_df.select(F.col("sell_tenant_id").alias("tenant")).distinct()
    )
    orders_df = latest_order_documents(
        order_responses_df.join(tenants_df, "tenant", "left_semi"),
        order_status=F.col("document.status"),
        has_order=F.lit(True),
    )
    sales_by_order_df = (
        active_sales(raw_sales_df, "sell_tenant_id", "order_id", amount=True)
        .withColumnRenamed("sell_tenant_id", "tenant")
        .dropna(subset=list(ORDER_KEY))
        .groupBy(*ORDER_KEY)
        .agg(F.count("*").alias("sale_count"), total("amount").alias("amount"))
    )
    status = F.col("order_status")
    sale_count = fill_null("sale_count", 0)
    verdict = (
        F.when(F.isnull("has_order"), "no_order")
        .when(sale_count > 1, "booked_twice")
        .when((status == CANCELED) & (sale_count > 0), "canceled_but_sold")
        .when((status == INVOICED) & (sale_count == 0), "not_booked")
        .otherwise("ok")
    )
    return orders_df.join(sales_by_order_df, list(ORDER_KEY), "full").select(
        *ORDER_KEY,
        status,
        sale_count.alias("sale_count"),
        fill_null("amount", 0).alias("amount"),
        verdict.alias("verdict"),
    )
