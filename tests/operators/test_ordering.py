import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.rows import assert_same_rows, make_df, values
from trastienda.operators.ordering import OrderedSlices, numbered, collapse_to_periods
from trastienda.operators.picking import top_n_per_key

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key string, time int, value int"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half its rows on one hot key and some null keys."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, None, "a", "b", "z"]
    times = rng.sample(range(10**9), 600)
    return make_df(
        spark, SCHEMA, [(rng.choice(keys), t, rng.choice([1, 2, None])) for t in times]
    )


def test_ordered_slices_match_window_functions(rows):
    value = F.col("value")
    sparse_value = F.when(F.col("time") % 97 == 0, F.col("time"))
    slices = (
        OrderedSlices.by(rows, ["key"], [F.desc("time")])
        .with_row_number("number")
        .with_group_size("size")
        .with_preceding(sums={"total": value}, latest={"rare": sparse_value})
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(F.desc("time")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        F.count("*").over(preceding_window) + 1,
        F.count("*").over(key_window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.last(sparse_value, ignorenulls=True).over(preceding_window),
    )
    assert_same_rows(slices.rows, expected_df.collect())


def test_large_group_is_split_into_multiple_slices(rows):
    hot_key_df = OrderedSlices.by(rows, ["key"], ["time"]).rows.where("key = 'hot'")
    assert hot_key_df.select(F.input_file_name()).distinct().count() >= 3


def test_collapse_to_periods_matches_sequential_scan(rows):
    expected = []
    for key, group in groupby(values(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for period_no, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append(
                (key, period_no, run[0][2], run[0][1], run[-1][1], end_time, len(run))
            )
    assert_same_rows(collapse_to_periods(rows, ["key"], ["time"], "value"), expected)


@pytest.mark.parametrize("count", [3, 5000])
def test_top_n_per_key_with_small_and_large_n(rows, count):
    expected = [
        (*row, rank)
        for _, group in groupby(values(rows), lambda row: row[0])
        for rank, row in enumerate(list(group)[:count], 1)
    ]
    assert_same_rows(top_n_per_key(rows, ["key"], ["time"], count, "rank"), expected)


def test_row_numbering_handles_empty_input(spark):
    assert numbered(make_df(spark, SCHEMA, []), [], ["time"], "number").count() == 0
