from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.rows import RUN_TIME, RUN_TIMESTAMP, day, make_df, values
from trastienda.sinks.batch_logs import BatchLog
from trastienda.sinks.dated_tables import read_table, replace_dates
from trastienda.sinks.merged_tables import AppendOnlyTable, MergedTable
from trastienda.sinks.reports import publish_report


def test_publish_report_is_atomic_and_idempotent(spark, tmp_path):
    def write(text, stop=False):
        def write_part_file(directory):
            Path(directory, "part").write_text(text)
            if stop:
                raise KeyboardInterrupt

        return publish_report(spark, str(tmp_path), "report", RUN_TIME, write_part_file)

    with pytest.raises(KeyboardInterrupt):
        write("half", stop=True)
    assert list(tmp_path.iterdir()) == []
    write("whole")
    report = write("again")
    assert [path.name for path in tmp_path.iterdir()] == [f"report_{RUN_TIMESTAMP}"]
    assert Path(report.path, "part").read_text() == "whole"


def test_replace_dates_overwrites_or_clears_only_the_given_partitions(spark, tmp_path):
    schema = "day date, text string"
    path = str(tmp_path / "table")
    dates = [day(0), day(1), day(2)]
    replace_dates(
        make_df(spark, schema, [(partition_date, "old") for partition_date in dates]),
        path,
        "day",
        dates,
    )
    replace_dates(make_df(spark, schema, [(day(1), "new")]), path, "day", dates[1:])
    assert values(read_table(spark, path, schema)) == [(day(0), "old"), (day(1), "new")]


def make_counter_table(spark, directory):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    return MergedTable(spark, str(directory), ["id"], sum_counts)


def ones(spark, num_rows):
    return spark.range(0, num_rows, 1, 1).withColumn("count", F.lit(1).cast("bigint"))


def test_merging_small_batch_does_not_rewrite_existing_data(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.merge("large", ones(spark, 20_000))
    paths_before = set(table.paths())
    table.merge("small", ones(spark, 1))
    (new_path,) = set(table.paths()) - paths_before
    assert (
        paths_before < set(table.paths()) and spark.read.parquet(new_path).count() == 1
    )
    assert values(table.read().where("id < 2")) == [(0, 2), (1, 1)]


def test_compaction_limits_file_count_and_preserves_files_from_previous_run(
    spark, tmp_path
):
    make_counter_table(spark, tmp_path).merge(0, ones(spark, 1))
    previous_run_paths = set(tmp_path.rglob("*"))
    table = make_counter_table(spark, tmp_path)
    for batch_id in range(9):
        table.merge(batch_id, ones(spark, 1))
    assert values(table.read()) == [(0, 9)]
    assert (
        len([*tmp_path.rglob("*.parquet")]) == 3 and len([*tmp_path.glob("*/*")]) == 6
    )
    assert previous_run_paths < set(tmp_path.rglob("*"))


def test_appended_rows_are_compacted_per_date_partition(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), F.col("day"), "id")
    for batch_id in range(7):
        table.merge(
            batch_id,
            make_df(spark, "day date, id int", [(day(batch_id > 0), batch_id)]),
        )
    assert len(table.paths()) == 3 and values(table.read(), "id") == [*range(7)]
    assert values(table.read([day(0), day(5)]), "id") == [0]


def test_partially_written_batch_is_ignored_and_rewritten(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    (tmp_path / "000000000-first").mkdir()
    (tmp_path / "000000000-first" / "part").write_text("half")
    assert batch_log.batches() == []
    batch_log.add(
        "first", lambda directory: Path(directory, "part").write_text("whole")
    )
    (batch,) = batch_log.batches()
    assert Path(batch.path, "part").read_text() == "whole"
    assert [file.read_text() for file in tmp_path.glob("_unfinished-*/part")] == [
        "half"
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    make_counter_table(spark, tmp_path).merge("first", ones(spark, 1))
    failing_df = ones(spark, 2).where(F.assert_true(F.col("id") == 0).isNull())
    with pytest.raises(PySparkException):
        make_counter_table(spark, tmp_path).merge("second", failing_df)
    assert values(make_counter_table(spark, tmp_path).read()) == [(0, 1)]

    reopened_table = make_counter_table(spark, tmp_path)
    reopened_table.merge("first", ones(spark, 1))
    reopened_table.merge("second", ones(spark, 2))
    assert values(reopened_table.read()) == [(0, 2), (1, 1)]
