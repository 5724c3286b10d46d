"""Schema and query plan checks applied to every built-in query run by tests in this package."""

import functools
import json
import re
import sys
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from trastienda.plans.catalogue import ready_made_queries

RESULT_COLUMNS = json.loads(Path(__file__).with_name("result_columns.json").read_text())


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapInPandas", plan), plan


@pytest.fixture(autouse=True)
def checked_queries(spark, monkeypatch):
    """Validate each query's result schema and its physical plans, including intermediate writes.

    Plans must not contain Cartesian products, nested loop joins or Python UDFs.
    """

    def add_checks(name, query):
        @functools.wraps(query)
        def wrapper(*args, **kwargs):
            result_df = query(*args, **kwargs)
            expected_schema = StructType.fromDDL(RESULT_COLUMNS[name])
            assert result_df.schema.simpleString() == expected_schema.simpleString()
            assert_scalable_plan(result_df)
            return result_df

        return wrapper

    def get_checked_writer(df):
        assert_scalable_plan(df)
        return original_write_getter(df)

    for name, query in ready_made_queries().items():
        monkeypatch.setattr(
            sys.modules[query.__module__], name, add_checks(name, query)
        )
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget
    monkeypatch.setattr(dataframe_cls, "write", property(get_checked_writer))
