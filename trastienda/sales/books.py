"""Derive sales and sale lines from the raw rows of the sales views.

A *sale* is identified by its view and ``internal_code``. It is reloaded whenever its state changes,
and only its latest load is used. Its *lines* are that load's rows, deduplicated on all unencrypted
columns. The *header value* of a column is its minimum non-null value in that load.

This module uses aggregations instead of window functions, so no sale has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.digest import DIGEST_COLUMNS, row_digest
from trastienda.functions.text import fill_null
from trastienda.operators.joins import lookup_join
from trastienda.operators.picking import latest_per_key
from trastienda.sales.views import UNENCRYPTED_COLUMNS

SALE_KEY = ("view_name", "internal_code")
LOAD_KEY = (*SALE_KEY, "partition_date")

# Codes used in the sales views: the two transaction types, the state of an annulled sale, and the
# delivery modes with deferred fulfillment.
PURCHASE = "VENTA"
RETURN = "DEVOLUCION"
ANNULLED = "ANULADO"
DEFERRED_DELIVERY_MODES = ("DOMICILIO", "RETIRO")


class BuyerResolver(NamedTuple):
    """The ``columns`` that identify a buyer, and a transform replacing them with plaintext values."""

    columns: Sequence[str]
    reveal: Callable[[DataFrame], DataFrame]


def line_amount() -> Column:
    """Return the exact line amount, which is negative for returns."""
    return F.col("quantity") * F.col("price")


def total(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of ``amount``, or 0 if there are no values."""
    return fill_null(F.sum(amount), 0).cast("decimal(38,4)")


def latest_sales(
    df: DataFrame,
    *header_cols: str,
    amount: bool = False,
    buyers: BuyerResolver | None = None,
) -> DataFrame:
    """Return one row per sale, with the ``partition_date`` and ``header_cols`` of its latest load.

    ``amount`` adds the sum of the line amounts, which requires reading every unencrypted column.
    ``buyers`` adds the header values of the resolved buyer columns. The input is always scanned once.
    """
    input_cols = [*header_cols, *(buyers.columns if buyers else ())]
    projected_df = (
        _split_header_and_line(df, input_cols)
        if amount
        else df.select(*LOAD_KEY, *input_cols)
    )
    if amount or buyers:
        projected_df = projected_df.distinct().drop(*DIGEST_COLUMNS)
    if buyers:
        projected_df = buyers.reveal(projected_df)
    agg_exprs = [
        F.min(name).alias(name)
        for name in projected_df.drop(*LOAD_KEY, "amount").columns
    ]
    if amount:
        agg_exprs.append(total("amount").alias("amount"))
    return latest_per_key(
        projected_df.groupBy(*LOAD_KEY).agg(*agg_exprs), SALE_KEY, ["partition_date"]
    )


def active_sales(
    df: DataFrame,
    *header_cols: str,
    amount: bool = False,
    buyers: BuyerResolver | None = None,
) -> DataFrame:
    """Return the :func:`latest_sales` that are not annulled, including returns."""
    sales_df = latest_sales(
        df, *header_cols, "current_state", amount=amount, buyers=buyers
    )
    return sales_df.where(~F.col("current_state").eqNullSafe(ANNULLED)).drop(
        "current_state"
    )


def purchases(
    df: DataFrame,
    *header_cols: str,
    amount: bool = False,
    buyers: BuyerResolver | None = None,
) -> DataFrame:
    """Return the :func:`active_sales` whose transaction type is a purchase."""
    active_df = active_sales(
        df, *header_cols, "transaction_type", amount=amount, buyers=buyers
    )
    return active_df.where(F.col("transaction_type") == PURCHASE).drop(
        "transaction_type"
    )


def get_sale_lines(
    sales_df: DataFrame, raw_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per line of ``sales_df``, with the sale's columns and the line's ``columns``."""
    return lookup_join(all_lines(raw_df, *columns), sales_df, LOAD_KEY, "inner")


def all_lines(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per line of every load, including superseded and annulled ones."""
    digest = _line_digest()
    return (
        df.withColumns(digest)
        .select(*LOAD_KEY, *columns, *digest)
        .distinct()
        .drop(*digest)
    )


def get_sale_products(
    sales_df: DataFrame, raw_df: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per sale in ``sales_df`` and distinct ``sku_code`` (and ``columns``) in its lines."""
    products_df = (
        raw_df.where(F.isnotnull("sku_code"))
        .select(*LOAD_KEY, "sku_code", *columns)
        .distinct()
    )
    return lookup_join(products_df, sales_df, LOAD_KEY, "inner")


def _split_header_and_line(df: DataFrame, header_cols: Sequence[str]) -> DataFrame:
    """Explode each row into a header row and a line row, so each can be deduplicated independently."""
    line_exprs = {"amount": line_amount(), **_line_digest()}
    is_line = F.col("is_line")
    return (
        df.withColumns(line_exprs)
        .withColumn("is_line", F.explode(F.lit([False, True])))
        .select(
            *LOAD_KEY,
            *(F.when(~is_line, F.col(name)).alias(name) for name in header_cols),
            *(F.when(is_line, F.col(name)).alias(name) for name in line_exprs),
        )
    )


def _line_digest() -> dict[str, Column]:
    """Hash the unencrypted line columns, to shuffle a digest instead of forty columns."""
    return row_digest(name for name in UNENCRYPTED_COLUMNS if name not in LOAD_KEY)
