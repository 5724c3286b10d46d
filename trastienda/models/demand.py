"""Forecast next week's demand per department."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.sales.books import get_sale_lines, purchases
from trastienda.workspace import materialize

_DEPARTMENT_KEY = ["view_name", "department_code"]

# A day is an outlier if a view's sales exceed PEAK_FACTOR times its median for that weekday, plus
# NOISE_STDDEVS standard deviations to allow for Poisson noise in small counts.
PEAK_FACTOR = 1.5
NOISE_STDDEVS = 3


def forecast_demand(sales: DataFrame, last_known_day: date, days: int = 7) -> DataFrame:
    """Return the forecast and actual number of sale lines per department and day.

    The forecast is the department's share of its view times the view's baseline for that weekday.
    Weekly seasonality is estimated per view because department counts are too noisy, and outlier
    peaks are excluded. The first aggregation reduces the data to one row per department and day,
    regardless of sales volume.
    """
    daily_counts = materialize(_count_daily_sales_lines(sales))
    history = daily_counts.where(F.col("day") <= last_known_day)
    shares = (
        history.groupBy(*_DEPARTMENT_KEY)
        .agg(F.sum("lines").alias("lines"))
        .withColumn(
            "share",
            F.col("lines") / F.sum("lines").over(Window.partitionBy("view_name")),
        )
        .drop("lines")
    )
    forecast_dates = [
        last_known_day + timedelta(days=offset + 1) for offset in range(days)
    ]
    return (
        shares.withColumn("day", F.explode(F.lit(forecast_dates)))
        .withColumn("weekday", F.weekday("day"))
        .join(
            _compute_weekday_baselines(history, last_known_day),
            ["view_name", "weekday"],
            "left",
        )
        .join(daily_counts, [*_DEPARTMENT_KEY, "day"], "left")
        .select(
            *_DEPARTMENT_KEY,
            F.col("day").alias("forecast_day"),
            fill_null("lines", 0).alias("actual_lines"),
            fill_null(F.col("share") * F.col("level"), 0.0).alias("forecast_lines"),
        )
    )


def _count_daily_sales_lines(sales: DataFrame) -> DataFrame:
    dated_purchases = purchases(sales, "sale_date").where(F.isnotnull("sale_date"))
    return (
        get_sale_lines(
            dated_purchases,
            sales.where(F.isnotnull("department_code")),
            "department_code",
        )
        .groupBy(*_DEPARTMENT_KEY, F.col("sale_date").cast("date").alias("day"))
        .agg(F.count("*").alias("lines"))
    )


def _compute_weekday_baselines(history: DataFrame, last_known_day: date) -> DataFrame:
    """Average daily lines per view and weekday, zero-filling missing days and excluding peaks."""
    first_day = history.agg(F.min("day")).first()[0] or last_known_day
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_known_day)))
    zero_counts = (
        history.select("view_name").distinct().select("view_name", date_spine, F.lit(0))
    )
    weekday_median = F.median("lines").over(Window.partitionBy("view_name", "weekday"))
    outlier_threshold = weekday_median * PEAK_FACTOR + NOISE_STDDEVS * F.sqrt(
        weekday_median + 1
    )
    return (
        history.select("view_name", "day", "lines")
        .union(zero_counts)
        .groupBy("view_name", "day", F.weekday("day").alias("weekday"))
        .agg(F.sum("lines").alias("lines"))
        .withColumn("ceiling", outlier_threshold)
        .where(F.col("lines") <= F.col("ceiling"))
        .groupBy("view_name", "weekday")
        .agg(F.avg("lines").alias("level"))
    )
