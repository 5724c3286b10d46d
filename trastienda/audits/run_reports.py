"""Build summary, nested JSON and text reports per audit run from the findings of one suite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.audits.checks import (
    CRITICAL,
    ERROR,
    FAILED,
    HIGH,
    MEDIUM,
    RISK_LEVELS,
    RUN_KEY,
    SKIPPED,
    SUCCESS,
    get_check_attribute,
    is_confirmed,
)
from trastienda.audits.explanations import EXPLANATION_COLUMNS
from trastienda.functions.text import join_in_order, translate_codes

# Maps each check ID to the permission (access checks) or vulnerability that it tests for.
CHECK_TYPES = {
    "FSA-001": "AUTHENTICATION_TEST",
    "FSA-002": "METADATA_ACCESS_TEST",
    "FSA-003": "READ_PERMISSION_TEST",
    "FSA-004": "WRITE_PERMISSION_TEST",
    "FSA-005": "LIST_PERMISSION_TEST",
    "VULN-001": "HARDCODED_CREDENTIALS",
    "VULN-002": "TOKEN_EXPOSURE",
    "VULN-003": "UNAUTHORIZED_BUCKET_ACCESS",
    "VULN-004": "BUCKET_ENUMERATION",
}

# Section labels and templates for the text report. Only the checks listed here get a section.
SECTION_LABELS = {"FSA-001": "1", "FSA-005": "2", "FSA-003": "3", "FSA-004": "4"}
_TEXT_HEADER = """=== INFORME DE ACCESO AL ALMACENAMIENTO ===
Fecha: %s
Bucket: %s
Storage Comprometido: %s"""
_TEXT_SECTION = """%s. %s
   Estado: %s
   Resultado: %s"""
_TEXT_FOOTER = "=== FIN DEL REPORTE ==="

VERDICTS = {
    SUCCESS: "Se confirmó la exposición",
    FAILED: "No se confirmó la exposición",
    SKIPPED: "No se probó, por falta de token",
    ERROR: "La prueba no llegó a terminar",
}


def access_summaries(findings: DataFrame) -> DataFrame:
    """Aggregate access findings per run, listing the confirmed permissions in check order."""
    permission = F.when(is_confirmed(), translate_codes("test_id", CHECK_TYPES))
    return findings.groupBy(*RUN_KEY).agg(
        *_risk_aggregates("access_found", RISK_LEVELS, "storage_compromised"),
        join_in_order(permission, "observation_id", ",").alias("permissions_found"),
    )


def vulnerability_summaries(findings: DataFrame) -> DataFrame:
    """Aggregate vulnerability findings per run."""
    aggregates = _risk_aggregates(
        "vulnerabilities_found", (CRITICAL, HIGH), "bucket_compromised"
    )
    return findings.groupBy(*RUN_KEY).agg(*aggregates)


def build_nested_reports(
    findings: DataFrame, summaries: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one nested row per run from explained findings, with its summary and results.

    Results are in check order. The run's recommendations are their deduplicated ``advice`` values.
    """
    result = F.struct(
        "observation_id",
        "test_id",
        get_check_attribute("name").alias("test_name"),
        translate_codes("test_id", CHECK_TYPES).alias("check_type"),
        "status",
        "risk_level",
        "observed_at",
        translate_codes("status", VERDICTS).alias("details"),
        *EXPLANATION_COLUMNS,
        "evidence",
    )
    results = findings.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(result)).alias("results"),
        F.min("suite").alias("suite"),
    )
    return results.join(summaries, RUN_KEY).select(
        F.concat_ws("-", "suite", *RUN_KEY).alias("report_id"),
        F.lit(run_time.isoformat(timespec="seconds")).alias("generated_at"),
        *RUN_KEY,
        F.struct(*summaries.drop(*RUN_KEY).columns).alias("summary"),
        "results",
        F.array_distinct(F.array_compact("results.advice")).alias(
            "general_recommendations"
        ),
    )


def build_text_reports(findings: DataFrame, run_time: datetime) -> DataFrame:
    """Build a plain-text report for each run from access findings with masked evidence."""
    label = translate_codes("test_id", SECTION_LABELS)

    def concat_sections(value: Column, separator: str) -> Column:
        return join_in_order(
            F.when(label.isNotNull(), value), "observation_id", separator
        )

    runs = findings.groupBy(*RUN_KEY).agg(
        F.when(F.bool_or(is_confirmed()), "SÍ").otherwise("NO").alias("compromised"),
        concat_sections(label, ",").alias("section_labels"),
        concat_sections(F.col("status"), ",").alias("section_statuses"),
        concat_sections(F.concat(_format_section(label), F.lit("\n")), "").alias(
            "sections"
        ),
    )
    generated_at = F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}")
    header = F.format_string(_TEXT_HEADER, generated_at, "bucket_name", "compromised")
    report_text = F.concat(header, F.lit("\n"), "sections", F.lit(_TEXT_FOOTER))
    return runs.withColumn("report_text", report_text).drop("sections")


def _risk_aggregates(
    confirmed_alias: str, counted_levels: tuple[str, ...], compromised_alias: str
) -> list[Column]:
    """Build risk aggregates. Level counts cover all checks; ``confirmed_risk`` only confirmed ones."""
    risk = F.col("risk_level")
    levels = F.lit(list(RISK_LEVELS))
    risk_index = F.array_position(levels, risk).cast("int") - 1
    overall_index = F.least(F.min(risk_index), F.lit(RISK_LEVELS.index(MEDIUM)))
    return [
        F.min("observed_at").alias("started_at"),
        F.count("*").alias("total_tests"),
        F.count_if(is_confirmed()).alias(confirmed_alias),
        *(
            F.count_if(risk == level).alias(f"{level.lower()}_count")
            for level in counted_levels
        ),
        F.get(levels, overall_index).alias("overall_risk"),
        F.get(levels, F.min(F.when(is_confirmed(), risk_index))).alias(
            "confirmed_risk"
        ),
        F.bool_or(is_confirmed()).alias(compromised_alias),
    ]


def _format_section(label: Column) -> Column:
    def format_line(field_name: Column, text: Column) -> Column:
        # Replace line breaks so that evidence cannot inject fake lines into the report.
        return F.regexp_replace(
            F.concat(F.lit("   "), field_name, F.lit(": "), text), r"\R", " "
        )

    non_null_evidence = F.filter(
        "evidence", lambda entry: entry["field_text"].isNotNull()
    )
    endpoints = F.filter(
        non_null_evidence, lambda entry: entry["field_name"] == "endpoint"
    )
    other_evidence = F.filter(
        non_null_evidence, lambda entry: entry["field_name"] != "endpoint"
    )
    title = F.upper(get_check_attribute("name"))
    verdict = translate_codes("status", VERDICTS)
    return F.concat_ws(
        "\n",
        F.format_string(_TEXT_SECTION, label, title, "status", verdict),
        format_line(F.lit("Endpoint"), F.get(endpoints, 0)["field_text"]),
        F.transform(
            other_evidence,
            lambda entry: format_line(entry["field_name"], entry["field_text"]),
        ),
    )
