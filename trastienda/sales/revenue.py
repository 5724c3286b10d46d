"""Revenue, product and delivery reports over the unioned sales views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.naming import alias_columns
from trastienda.functions.subtotals import or_all, fill_unknown
from trastienda.functions.text import fill_null
from trastienda.operators.cooccurrence import find_frequent_pairs
from trastienda.operators.picking import top_n_per_key
from trastienda.sales.books import (
    ANNULLED,
    DEFERRED_DELIVERY_MODES,
    LOAD_KEY,
    RETURN,
    SALE_KEY,
    all_lines,
    line_amount,
    get_sale_lines,
    active_sales,
    get_sale_products,
    purchases,
    total,
)
from trastienda.workspace import materialize

_STORE_KEY = ["view_name", "sale_store_code"]


def revenue_rollup(df: DataFrame) -> DataFrame:
    """Roll up net revenue by tenant, department and category, with subtotals at every level.

    Each load is pre-aggregated by category before filtering to active sales, so the input is
    scanned once and the per-sale window runs over categories rather than line items.
    """
    levels = ["sell_tenant_id", "department_code", "category_code"]
    lines_df = all_lines(
        df,
        "current_state",
        *(fill_unknown(level).alias(level) for level in levels),
        line_amount().alias("amount"),
        (F.col("transaction_type") == RETURN).alias("is_return"),
    )
    load_totals_df = lines_df.groupBy(*LOAD_KEY, *levels, "current_state").agg(
        F.count("*").alias("lines"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("is_return"), F.col("amount"))).alias("returned"),
    )
    sale_window = Window.partitionBy(*SALE_KEY).orderBy(F.desc("partition_date"))
    is_latest = F.col("partition_date") == F.max("partition_date").over(sale_window)
    is_annulled = F.min("current_state").over(sale_window).eqNullSafe(ANNULLED)
    sale_totals_df = (
        load_totals_df.dropna(subset=LOAD_KEY)
        .withColumn("live", is_latest & ~is_annulled)
        .where("live")
    )
    metrics = {
        "line_count": F.sum("lines"),
        "sale_count": F.count_distinct(*SALE_KEY),
        "net_amount": total("amount"),
        "returned_amount": -total("returned"),
    }
    depth = F.size(F.array_compact(F.array(*levels)))
    return (
        sale_totals_df.rollup(*levels)
        .agg(*alias_columns(metrics))
        .select(depth.alias("depth"), *map(or_all, levels), *metrics)
    )


def daily_trend(df: DataFrame) -> DataFrame:
    """Return revenue per store and calendar day, with a 7-day rolling sum and a 7-day lag."""
    store_window = Window.partitionBy(*_STORE_KEY).orderBy("sale_day")
    trading_days_df = (
        active_sales(df, "sale_store_code", "sale_date", amount=True)
        .dropna(subset=["sale_store_code", "sale_date"])
        .groupBy(*_STORE_KEY, F.col("sale_date").cast("date").alias("sale_day"))
        .agg(F.count("*").alias("sale_count"), total("amount").alias("net_amount"))
        .withColumn(
            "last_day",
            F.coalesce(F.lead("sale_day").over(store_window) - 1, "sale_day"),
        )
    )
    # Fill date gaps: each trading day also generates the days without sales up to the next one.
    is_trading_day = F.col("day") == F.col("sale_day")
    calendar_df = trading_days_df.withColumn(
        "day", F.explode(F.sequence("sale_day", "last_day"))
    )
    return calendar_df.select(
        *_STORE_KEY,
        F.col("day").alias("sale_day"),
        fill_null(F.when(is_trading_day, F.col("sale_count")), 0).alias("sale_count"),
        fill_null(F.when(is_trading_day, F.col("net_amount")), 0).alias("net_amount"),
    ).withColumns(
        {
            "amount_7_days": F.sum("net_amount").over(store_window.rowsBetween(-6, 0)),
            "amount_week_before": F.lag("net_amount", 7).over(store_window),
        }
    )


def top_products(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products with the highest net revenue in each store."""
    columns = [
        "sale_store_code",
        "sku_code",
        "product_name",
        line_amount().alias("amount"),
    ]
    valid_df = df.dropna(subset=["sale_store_code", "sku_code"])
    metrics = {
        "product_name": F.min("product_name"),
        "net_amount": total("amount"),
        "sale_count": F.count_distinct("internal_code"),
    }
    lines_df = get_sale_lines(active_sales(df), valid_df, *columns)
    products_df = lines_df.groupBy(*_STORE_KEY, "sku_code").agg(*alias_columns(metrics))
    ranked_df = top_n_per_key(
        products_df, _STORE_KEY, [F.desc("net_amount"), "sku_code"], top_n, "rank_no"
    )
    return ranked_df.select(*_STORE_KEY, "rank_no", "sku_code", *metrics)


def delivery_backlog(df: DataFrame) -> DataFrame:
    """Summarize the purchases awaiting delivery or pickup, per origin store and day.

    Purchases with the same store and open date range are aggregated before the range is exploded
    into days, so the exploded row count scales with the calendar rather than with sales volume.
    """
    origin_key = ["view_name", "origin_store_code"]
    last_load_date = df.agg(F.max("partition_date")).scalar()
    columns = ["origin_store_code", "delivery_mode", "sale_date", "delivery_date"]
    date_ranges_df = (
        purchases(df, *columns, amount=True)
        .where(F.col("delivery_mode").isin(*DEFERRED_DELIVERY_MODES))
        .dropna(subset=["origin_store_code", "sale_date"])
        .groupBy(
            *origin_key,
            F.col("sale_date").cast("date").alias("first_day"),
            F.col("delivery_date").cast("date").alias("delivery_day"),
        )
        .agg(F.count("*").alias("sales"), total("amount").alias("amount"))
        .withColumn("last_day", F.least(F.col("delivery_day") - 1, last_load_date))
    )
    open_days = F.when(
        F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day")
    )
    return (
        date_ranges_df.withColumn("backlog_day", F.explode(open_days))
        .groupBy(*origin_key, "backlog_day")
        .agg(
            F.sum("sales").alias("open_sales"),
            total("amount").alias("open_amount"),
            F.datediff("backlog_day", F.min("first_day")).alias("oldest_days"),
        )
    )


def frequently_bought_together(df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    items_df = materialize(
        get_sale_products(purchases(df), df)
        .select(*SALE_KEY, "sku_code")
        .toDF("scope", "basket", "item")
    )
    basket_counts_df = items_df.groupBy("scope").agg(
        F.count_distinct("basket").alias("baskets")
    )
    lift_numerator = F.col("pair_count").cast("double") * F.col("baskets")
    lift_denominator = F.col("first_count").cast("double") * F.col("second_count")
    return (
        find_frequent_pairs(items_df, min_baskets)
        .join(basket_counts_df, "scope")
        .select(
            F.col("scope").alias("view_name"),
            F.col("first_item").alias("first_sku"),
            F.col("second_item").alias("second_sku"),
            F.col("pair_count").alias("pair_baskets"),
            F.col("first_count").alias("first_baskets"),
            F.col("second_count").alias("second_baskets"),
            (lift_numerator / lift_denominator).alias("lift"),
        )
    )
