"""Helpers for configuring and inspecting Spark and DuckDB sessions in tests."""

from __future__ import annotations

import io
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from threading import Event

import duckdb
from pyspark.sql import DataFrame, SparkSession

from trastienda.sources.schemas import SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def losing_shuffles(spark: SparkSession, every_jobs: int = 4) -> Iterator[None]:
    """Simulate executor loss by periodically dropping all shuffle output while a job is running."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    done = Event()

    def drop_shuffle_output() -> int:
        n_losses = next_job_id = 0
        while not done.wait(0.02):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and min(active_job_ids) >= next_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                n_losses = n_losses + 1
                next_job_id = max(active_job_ids) + every_jobs
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            done.set()
    assert loss_count_future.result() > 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is filled on exit with the block's ``rows_read`` and ``rows_shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


@contextmanager
def duck_session(folder: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with a view over each table in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        yield connection


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as text. For an executed query, return only the final AQE plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]
