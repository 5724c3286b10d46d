from pathlib import Path
from unittest.mock import Mock

import pytest

from trastienda.workspace import (
    materialize,
    run_concurrently,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_dir,
)


def make_session(master, configured_dir):
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_shared_dir():
    assert get_shared_dir(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_cluster_without_configured_shared_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn", None))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    def materialize_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    existing_file = materialize_file()
    with scratch_scope(spark):
        scoped_files = [materialize_file(), *run_concurrently(spark, materialize_file)]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)


def test_result_at_explicit_path_survives_scope_cleanup(spark, tmp_path):
    with scratch_scope(spark):
        materialize_with_cleanup(
            spark, lambda: materialize(spark.range(3)), f"{tmp_path}/kept"
        )
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 3


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
