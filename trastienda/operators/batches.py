"""Split a table into batches using range filters that can be pushed down to a Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_id_range(
    df: DataFrame, column: str, max_batches: int
) -> dict[str, DataFrame]:
    """Split into up to ``max_batches`` named batches by equal-width ranges of an integer column."""
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    ranges = [] if min_id is None else _split_range_evenly(min_id, max_id, max_batches)
    return _build_named_batches(df, column, ranges)


def split_by_date_range(
    df: DataFrame, column: str, max_batches: int
) -> dict[str, DataFrame]:
    """Split into up to ``max_batches`` named batches with equal numbers of distinct dates."""
    dates = collect_distinct_dates(df, column)
    ranges = [
        (dates[first], dates[last])
        for first, last in _split_range_evenly(0, len(dates) - 1, max_batches)
    ]
    return _build_named_batches(df, column, ranges)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates, oldest first. Bounded by the date range, not the row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def group_dates_by_row_count(
    df: DataFrame, column: str, rows_per_batch: int, weight: Column | int = 1
) -> list[list[date]]:
    """Group the sorted dates of ``column`` into batches of about ``rows_per_batch`` rows.

    Rows are weighted by ``weight``. A date that exceeds the limit gets its own batch.
    """
    batches: list[list[date]] = []
    remaining_capacity = 0
    for day, row_count in sorted(
        df.groupBy(column).agg(F.sum(F.lit(weight))).collect()
    ):
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = rows_per_batch
        batches[-1].append(day)
        remaining_capacity -= row_count
    return batches


def _split_range_evenly(
    first: int, last: int, max_ranges: int
) -> list[tuple[int, int]]:
    boundaries = sorted(
        {first + (last - first + 1) * i // max_ranges for i in range(max_ranges + 1)}
    )
    return [(start, stop - 1) for start, stop in pairwise(boundaries)]


def _build_named_batches(
    df: DataFrame, column: str, ranges: Sequence[tuple]
) -> dict[str, DataFrame]:
    value = F.col(column)
    batches = {
        f"{low}_to_{high}": df.where(value.between(low, high)) for low, high in ranges
    }
    return batches or {"empty": df.limit(0)}
