"""Skew-tolerant window calculations over groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned by group
*and* sort order, so a large group spans many partitions, called slices. Each slice is processed
independently, with state from earlier slices supplied by a summary of one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.workspace import materialize

_SLICE_KEY = ["_group", "_slice"]


@dataclass(frozen=True)
class OrderedSlices:
    """Rows sorted within their groups and range-partitioned into slices. Create with :meth:`by`."""

    _stored: DataFrame
    _sliced: DataFrame

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedSlices:
        """Sort each group of ``keys`` by ``order_by``, a total ordering. Null is a valid key.

        The slices are materialized so that later steps and retried tasks see the same partitioning.
        """
        materialized = _materialize_slices(df, keys, order_by)
        return cls(materialized, materialized)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._sliced.drop(*_SLICE_KEY, "_place")

    def with_row_number(self, output_column: str) -> OrderedSlices:
        """Add each row's 1-based row number within its group."""
        preceding_count = fill_null(
            F.sum("_rows").over(_preceding_rows_window(["_group"], "_slice")), 0
        )
        offsets = (
            self._stored.groupBy(*_SLICE_KEY)
            .agg(F.count("*").alias("_rows"), F.min("_place").alias("_start"))
            .select(
                *_SLICE_KEY, (preceding_count + 1 - F.col("_start")).alias("_shift")
            )
        )
        row_number = F.col("_place") + F.col("_shift")
        # Materializing the offsets gives them a known size, so Spark can broadcast them if small.
        joined = self._sliced.join(materialize(offsets), _SLICE_KEY)
        return replace(
            self, _sliced=joined.withColumn(output_column, row_number).drop("_shift")
        )

    def with_group_size(
        self, output_column: str, weight: Column | int = 1
    ) -> OrderedSlices:
        """Add the row count of each row's group, weighted by ``weight``."""
        group_sizes = (
            self._stored.groupBy(*_SLICE_KEY)
            .agg(F.sum(F.lit(weight)).alias("_rows"))
            .select(
                *_SLICE_KEY,
                F.sum("_rows").over(Window.partitionBy("_group")).alias(output_column),
            )
        )
        return replace(self, _sliced=self._sliced.join(group_sizes, _SLICE_KEY))

    def with_preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> OrderedSlices:
        """Add running aggregates over the rows that strictly precede each row in its group.

        ``sums`` maps an output column to an integer or boolean expression to sum. ``latest``
        maps an output column to an expression whose last non-null value is carried forward.
        """
        slice_window = _preceding_rows_window(_SLICE_KEY, "_place")
        group_window = _preceding_rows_window(["_group"], "_slice")
        slice_aggs = []
        carryover_columns = {}
        output_columns = {}
        for name, value in (sums or {}).items():
            total = F.sum(value.cast("bigint"))
            slice_aggs.append(total.alias(name))
            carryover_columns[f"_{name}"] = F.sum(name).over(group_window)
            output_columns[name] = fill_null(total.over(slice_window), 0) + fill_null(
                f"_{name}", 0
            )
        for name, value in (latest or {}).items():
            non_null_position = F.when(value.isNotNull(), F.col("_place"))
            slice_aggs.append(F.max_by(value, non_null_position).alias(name))
            carryover_columns[f"_{name}"] = F.last(name, ignorenulls=True).over(
                group_window
            )
            output_columns[name] = F.coalesce(
                F.last(value, ignorenulls=True).over(slice_window), f"_{name}"
            )

        # Only a slice's first group can start in an earlier slice, so at most one row per slice is
        # broadcast.
        carryover_df = (
            self._sliced.groupBy(*_SLICE_KEY)
            .agg(*slice_aggs)
            .withColumns(
                {**carryover_columns, "_earlier": F.count("*").over(group_window)}
            )
            .where(F.col("_earlier") > 0)
            .select(*_SLICE_KEY, *carryover_columns)
        )
        joined = self._sliced.join(F.broadcast(carryover_df), _SLICE_KEY, "left")
        return replace(
            self, _sliced=joined.withColumns(output_columns).drop(*carryover_columns)
        )


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a bigint ``row_number()`` for groups of any size. Empty ``keys`` numbers the whole table."""
    return OrderedSlices.by(df, keys, order_by).with_row_number(output_column).rows


def with_streak_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], continues: Column
) -> DataFrame:
    """Add a ``streak`` ID shared by consecutive rows meeting ``continues`` and the row ending them."""
    return (
        OrderedSlices.by(df, keys, order_by)
        .with_preceding(sums={"streak": ~continues})
        .rows
    )


def collapse_to_periods(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_column`` into periods (gaps and islands).

    Values are compared null-safely, and ``order_by`` must start with a time column. The result has
    the keys, a 1-based ``period_no``, the value, the period's first and last time as ``valid_from``
    and ``last_seen_at``, the next period's first time as ``valid_to``, and ``row_count``.
    """
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("_place")
    group_window = Window.partitionBy("_group").orderBy("_slice")
    state = F.struct(value_column)
    time_column = order_by[0]
    runs = (
        _materialize_slices(df.select(*keys, *order_by, value_column), keys, order_by)
        .withColumn("_opens", ~F.lag(state).over(slice_window).eqNullSafe(state))
        .withColumn("_run", F.count_if("_opens").over(slice_window))
        .groupBy(*_SLICE_KEY, "_run", value_column)
        .agg(
            F.min(time_column).alias("_from"),
            F.max(time_column).alias("_last"),
            F.count("*").alias("_rows"),
        )
    )
    # A slice's first run may continue the previous slice's last run. Only a slice's first group
    # can start in an earlier slice, so at most one row per slice is broadcast.
    continues_previous_run = (
        F.lag("_last_state").over(group_window).eqNullSafe(F.col("_first_state"))
    )
    offsets = (
        runs.groupBy(*_SLICE_KEY)
        .agg(
            F.min_by(state, "_run").alias("_first_state"),
            F.max_by(state, "_run").alias("_last_state"),
            F.max("_run").alias("_runs"),
        )
        .withColumn("_opened", F.col("_runs") - continues_previous_run.cast("int"))
        .select(
            *_SLICE_KEY,
            (F.sum("_opened").over(group_window) - F.col("_runs")).alias("_shift"),
        )
        .where(F.col("_shift") != 0)
    )
    # Each run is also replicated to the previous period to supply that period's ``valid_to``.
    run_period_no = F.col("_run") + fill_null("_shift", 0)
    is_in_period = F.col("period_no") == run_period_no
    return (
        runs.join(F.broadcast(offsets), _SLICE_KEY, "left")
        .withColumn(
            "period_no",
            F.explode(
                F.sequence(F.greatest(run_period_no - 1, F.lit(1)), run_period_no)
            ),
        )
        .groupBy(*(F.col("_group")[key].alias(key) for key in keys), "period_no")
        .agg(
            F.max(F.when(is_in_period, F.col(value_column))).alias(value_column),
            F.min("_from").alias("valid_from"),
            F.max(F.when(is_in_period, F.col("_last"))).alias("last_seen_at"),
            F.min(F.when(~is_in_period, F.col("_from"))).alias("valid_to"),
            F.sum(F.when(is_in_period, F.col("_rows"))).alias("row_count"),
        )
    )


def _materialize_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    slice_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(slice_columns))


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
