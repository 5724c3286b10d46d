import pytest
from pyspark.errors import AnalysisException

from trastienda.sources.custom_sql import run_sql
from trastienda.sources.tables import Tables


def test_parameter_binding_prevents_sql_injection(spark, sample):
    statement = "SELECT * FROM tenant_settings WHERE tenant = :name"
    result = run_sql(Tables(spark, sample), statement, {"name": "x' OR 'a' = 'a"})
    assert result.row_count == 0 and result.rows.count() == 0


def test_preserves_column_names_from_statement(spark, sample):
    result = run_sql(
        Tables(spark, sample), "SELECT 1 AS a, 2 AS a, count(*) FROM tenant_settings"
    )
    assert result.rows.dtypes == [("a", "int"), ("a", "int"), ("count(1)", "bigint")]
    assert result.row_count == 1


def test_invalid_statement_raises_analysis_exception(spark, sample):
    with pytest.raises(AnalysisException, match="no_such_column"):
        run_sql(Tables(spark, sample), "SELECT no_such_column FROM tenant_settings")


def test_preserves_sort_order_across_partitions(spark, sample, like_a_cluster):
    result = run_sql(
        Tables(spark, sample), "SELECT id FROM range(0, 9000, 1, 5) ORDER BY id DESC"
    )
    assert [row.id for row in result.rows.collect()] == [*reversed(range(9000))]
    assert result.row_count == 9000


def test_returns_types_unsupported_by_file_formats(spark, sample):
    result = run_sql(Tables(spark, sample), "SELECT make_interval(0, 1, 0, 2) AS span")
    assert result.rows.dtypes == [("span", "interval")] and result.row_count == 1
