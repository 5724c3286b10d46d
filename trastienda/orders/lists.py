"""Parsing and pre-run validation of submitted order ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import has_content, trim
from trastienda.operators.joins import salted_lookup_join
from trastienda.sources.text_lists import ORDER_LIST

ORDER_ID_PATTERN = "[0-9]{13}-[0-9]{2}"


def order_lines(lines: DataFrame) -> DataFrame:
    """Filter to order list lines, lowercase ``tenant`` and add ``order_id`` (null if blank)."""
    return lines.where(F.col("list_kind") == ORDER_LIST).withColumns(
        {
            "tenant": F.lower("tenant"),
            "order_id": F.when(has_content("line_text"), trim("line_text")),
        }
    )


def accepted_requests(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the non-blank order lines of known tenants. Duplicate IDs are preserved."""
    return (
        order_lines(lines)
        .where(has_content("line_text"))
        .join(tenants, "tenant", "left_semi")
    )


def rejected_requests(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the non-blank order lines whose tenant is missing or unknown."""
    requests = order_lines(lines).where(has_content("line_text"))
    return requests.join(tenants, "tenant", "left_anti").select(
        "seq", "list_id", "tenant", "order_id"
    )


def validate_lists(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count each list's problems. Only an unknown tenant keeps a list from being accepted."""
    request_count = F.count("order_id")
    unknown_tenant_count = F.count_if("unknown_tenant")
    return (
        _flag_invalid_lines(lines, tenants)
        .groupBy("list_id")
        .agg(
            F.count("*").alias("line_count"),
            request_count.alias("request_count"),
            unknown_tenant_count.alias("unknown_tenant_count"),
            F.count_if("malformed").alias("malformed_count"),
            (request_count - F.count_distinct("order_id")).alias("repeated_count"),
            (unknown_tenant_count == 0).alias("accepted"),
        )
    )


def offending_lines(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return one row per line and ``reason`` for the errors counted by :func:`validate_lists`."""
    request_key = ["list_id", "order_id"]
    requests = _flag_invalid_lines(lines, tenants).where(F.col("order_id").isNotNull())
    duplicates = (
        requests.groupBy(*request_key)
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    flagged_df = salted_lookup_join(requests, duplicates, request_key).withColumn(
        "repeated", F.col("seq") > F.col("first_seq")
    )
    reasons = (
        F.when(F.col(flag), flag)
        for flag in ("unknown_tenant", "malformed", "repeated")
    )
    reason = F.explode(F.array_compact(F.array(*reasons)))
    return flagged_df.select(
        "list_id", "seq", "tenant", "line_text", reason.alias("reason")
    )


def _flag_invalid_lines(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    order_id = F.col("order_id")
    return (
        order_lines(lines)
        .join(tenants.select("tenant", "company_code"), "tenant", "left")
        .withColumns(
            {
                "unknown_tenant": order_id.isNotNull() & F.col("company_code").isNull(),
                "malformed": ~order_id.rlike(rf"\A{ORDER_ID_PATTERN}\z"),
            }
        )
    )
