"""Queries for recorded storage audits and bucket listings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trastienda.audits import checks, evidence, exposure, jobs, listings
from trastienda.plans.wiring import Inputs
from trastienda.workspace import run_concurrently


def classify_audit_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Classify recorded observations into findings with a status and a risk level."""
    return checks.build_findings(Inputs(spark, folder)["audit_observations"]).drop(
        "suite"
    )


def mask_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """List all evidence with passwords and tokens masked and file contents truncated."""
    return evidence.explode_evidence(Inputs(spark, folder)["audit_observations"])


def report_storage_access(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize each run's access checks and write its JSON and text reports."""
    inputs = Inputs(spark, folder)
    return jobs.run_access_report(
        inputs["audit_observations"], *inputs.report_run(output)
    ).table()


def report_vulnerabilities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize each run's vulnerability checks and write its JSON report."""
    inputs = Inputs(spark, folder)
    observations = inputs["audit_observations"]
    return jobs.run_vulnerability_report(
        observations, *inputs.report_run(output)
    ).table()


def explain_audit_findings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write both suites' JSON reports and list each result with its reason and recommendation."""
    inputs = Inputs(spark, folder)
    job_args = inputs["audit_observations"], *inputs.report_run(output)
    report_jobs = (jobs.run_access_report, jobs.run_vulnerability_report)
    reports = run_concurrently(spark, *(partial(job, *job_args) for job in report_jobs))
    return reduce(DataFrame.union, map(jobs.reported_results, reports))


def audit_text_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Render and write the plain-text report for each access audit run."""
    inputs = Inputs(spark, folder)
    return jobs.run_text_report(
        inputs["audit_observations"], *inputs.report_run(output)
    ).table()


def compare_audit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run with the bucket's previous run to detect fixes and regressions."""
    return exposure.compare_runs(Inputs(spark, folder)["audit_observations"])


def exposure_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each confirmed exposure."""
    return exposure.compute_exposure_periods(
        Inputs(spark, folder)["audit_observations"]
    )


def bucket_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank buckets for remediation by their latest confirmed access and the data at risk."""
    inputs = Inputs(spark, folder)
    return exposure.rank_buckets_by_risk(
        inputs["audit_observations"], inputs["object_listings"]
    )


def exposed_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sales and customers whose order files were stored in readable buckets."""
    inputs = Inputs(spark, folder)
    observations = inputs["audit_observations"]
    pages = inputs["object_listings"]
    return exposure.find_exposed_sales(
        observations, pages, inputs.sales_rows(), inputs.decryptor()
    )


def object_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the object inventory table in listing order and quarantine malformed pages."""
    inputs = Inputs(spark, folder)
    return jobs.run_inventory(inputs["object_listings"], inputs.destination(output))


def listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pages, objects, bytes and top-level folders in each listing."""
    return listings.summarize_listings(Inputs(spark, folder)["object_listings"])


def sample_objects(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the first objects of each listing as evidence, with their encoded paths."""
    return listings.get_first_objects(Inputs(spark, folder)["object_listings"], count)


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects added, removed or overwritten between a bucket's listings."""
    return listings.diff_listings(Inputs(spark, folder)["object_listings"])


def folder_size_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recursive object counts and byte totals for every folder in each bucket."""
    return listings.build_folder_tree(Inputs(spark, folder)["object_listings"])
