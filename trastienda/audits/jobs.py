"""Audit jobs that write files. Evidence is masked on read, before anything is persisted."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.audits import listings, run_reports
from trastienda.audits.checks import ACCESS_SUITE, RUN_KEY, VULNERABILITY_SUITE
from trastienda.audits.evidence import with_masked_evidence
from trastienda.audits.explanations import build_explained_findings
from trastienda.operators.batches import collect_distinct_dates
from trastienda.sinks.dated_tables import read_partitions, replace_dates
from trastienda.sinks.reports import Report, publish_report
from trastienda.sinks.text_files import write_lines
from trastienda.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    write_and_reload,
)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_REPORT_RESULTS_SCHEMA = """
    run_id bigint, bucket_name string,
    results array<struct<
        observation_id bigint, test_id string, status string, risk_level string,
        observed_at timestamp_ntz, description string, error_kind string, error_message string,
        advice string>>"""


def run_access_report(
    observations: DataFrame, output: str, run_time: datetime
) -> Report:
    """Publish ``storage_access_<timestamp>`` with per-run summary ``rows``, ``json`` and ``text``."""
    spark = observations.sparkSession

    def write_report(report_dir: str) -> None:
        findings = materialize(_build_redacted_findings(observations, ACCESS_SUITE))
        text_reports = run_reports.build_text_reports(findings, run_time)
        run_concurrently(
            spark,
            lambda: _write_json(
                findings, run_reports.access_summaries, report_dir, run_time
            ),
            lambda: write_lines(
                text_reports, "report_text", RUN_KEY, f"{report_dir}/text"
            ),
        )

    return publish_report(spark, output, "storage_access", run_time, write_report)


def run_vulnerability_report(
    observations: DataFrame, output: str, run_time: datetime
) -> Report:
    """Publish ``vulnerabilities_<timestamp>`` with per-run summary ``rows`` and ``json``."""

    def write_report(report_dir: str) -> None:
        findings = materialize(
            _build_redacted_findings(observations, VULNERABILITY_SUITE)
        )
        _write_json(findings, run_reports.vulnerability_summaries, report_dir, run_time)

    return publish_report(
        observations.sparkSession, output, "vulnerabilities", run_time, write_report
    )


def reported_results(report: Report) -> DataFrame:
    """Read the JSON output of an access or vulnerability report as one row per result."""
    reader = report.spark.read.schema(_REPORT_RESULTS_SCHEMA).options(
        **_JSON_WRITE_OPTIONS, mode="FAILFAST"
    )
    results = reader.json(f"{report.path}/json").select(*RUN_KEY, F.inline("results"))
    return results.select(
        "observation_id",
        *results.drop("observation_id", "advice").columns,
        F.isnotnull("advice").alias("has_advice"),
        "advice",
    )


def run_text_report(observations: DataFrame, output: str, run_time: datetime) -> Report:
    """Publish only the text reports to ``storage_access_text_<timestamp>``, as ``rows`` and ``text``."""

    def write_report(report_dir: str) -> None:
        findings = _build_redacted_findings(observations, ACCESS_SUITE)
        text_reports = write_and_reload(
            run_reports.build_text_reports(findings, run_time), f"{report_dir}/rows"
        )
        write_lines(text_reports, "report_text", RUN_KEY, f"{report_dir}/text")

    return publish_report(
        observations.sparkSession, output, "storage_access_text", run_time, write_report
    )


def run_inventory(object_listings: DataFrame, output: str) -> DataFrame:
    """Write objects to ``<output>/inventory`` and malformed pages to ``<output>/quarantine``.

    Both are partitioned by date, and a rerun overwrites the partitions for the dates in its input.
    Returns the stored objects for those dates.
    """
    spark = object_listings.sparkSession
    dates = collect_distinct_dates(object_listings, "listed_on")
    is_malformed = F.isnull("document")
    parsed_pages = listings.parse_pages(object_listings)
    with scratch_scope(spark):
        pages = materialize(
            parsed_pages.withColumn("body", F.when(is_malformed, F.col("body")))
        )
        objects = listings.build_inventory(pages)
        malformed_pages = pages.where(is_malformed).drop("document").distinct()
        run_concurrently(
            spark,
            lambda: replace_dates(objects, f"{output}/inventory", "listed_on", dates),
            lambda: replace_dates(
                malformed_pages, f"{output}/quarantine", "listed_on", dates
            ),
        )
    return read_partitions(
        spark, f"{output}/inventory", objects.schema, "listed_on", dates
    )


def _build_redacted_findings(observations: DataFrame, suite: str) -> DataFrame:
    """Build findings with masked evidence. Error text is omitted, as secrets in it can't be detected."""
    return build_explained_findings(
        with_masked_evidence(observations), suite, "evidence"
    )


def _write_json(
    findings: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    report_dir: str,
    run_time: datetime,
) -> None:
    summaries = write_and_reload(summarize(findings), f"{report_dir}/rows")
    reports = run_reports.build_nested_reports(findings, summaries, run_time)
    reports.write.options(**_JSON_WRITE_OPTIONS).json(f"{report_dir}/json")
