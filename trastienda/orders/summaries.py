"""Summary statistics and progress checkpoints for reconciled order lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.ordering import OrderedSlices
from trastienda.orders.lists import order_lines
from trastienda.orders.reconciliation import (
    ORDER_ERROR,
    PAYMENT_ERROR,
    UNEXPECTED_ERROR,
)

_ERROR_COUNTS = {
    "order_errors": ORDER_ERROR,
    "unexpected_errors": UNEXPECTED_ERROR,
    "payment_errors": PAYMENT_ERROR,
}


def outcome_counts() -> list[Column]:
    """Return the ``total_orders``, ``successful`` and ``failed`` aggregates for a report."""
    return [
        F.count("success").alias("total_orders"),
        F.count_if("success").alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
    ]


def run_summary(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Compute totals, rates and error counts per list, including lists with no report rows."""
    list_ids = order_lines(lines).select("list_id")
    return (
        report.select("list_id", "success", "error_prefix")
        .unionByName(list_ids, allowMissingColumns=True)
        .groupBy("list_id")
        .agg(
            *outcome_counts(),
            *(
                F.count_if(F.col("error_prefix") == prefix).alias(name)
                for name, prefix in _ERROR_COUNTS.items()
            ),
        )
        .select(
            "list_id",
            "total_orders",
            "successful",
            "failed",
            _percent_of_list("successful").alias("success_pct"),
            _percent_of_list("failed").alias("failed_pct"),
            *_ERROR_COUNTS,
        )
    )


def progress(report: DataFrame, step_pct: int = 10) -> DataFrame:
    """Return running counts at checkpoints at least ``step_pct`` percent apart in each list.

    The counts cover the rows before the checkpoint, not the checkpoint row itself.
    """
    running_counts = (
        OrderedSlices.by(
            report.select("list_id", "seq", "success"), ["list_id"], ["seq"]
        )
        .with_preceding(
            sums={
                "successful_before": F.col("success"),
                "failed_before": ~F.col("success"),
            }
        )
        .with_group_size("total_orders")
        .rows.withColumn(
            "request_no", F.col("successful_before") + F.col("failed_before") + 1
        )
    )
    # A checkpoint is always the first row at its percentage, so most rows skip the array lookup.
    is_first_at_pct = F.expr(
        "request_no * 100 div total_orders > (request_no - 1) * 100 div total_orders"
    )
    is_checkpoint = F.array_contains(_checkpoint_rows(step_pct), F.col("request_no"))
    return running_counts.where(is_first_at_pct & is_checkpoint).select(
        "list_id",
        "request_no",
        "total_orders",
        _percent_of_list("request_no").alias("progress_pct"),
        "successful_before",
        "failed_before",
    )


def _checkpoint_rows(step_pct: int) -> Column:
    """Return an array of a list's checkpoint row numbers, which depend only on its length."""
    next_pct = f"element_at(found, -1) * 100 div total_orders + {step_pct:d}"
    return F.expr(
        f"aggregate(sequence(1, {100 // step_pct}), array(0L),"
        f" (found, step) -> array_append(found, (({next_pct}) * total_orders + 99) div 100))"
    )


def _percent_of_list(count_col: str) -> Column:
    return F.expr(f"coalesce({count_col} * 100 div nullif(total_orders, 0), 0)").cast(
        "int"
    )
