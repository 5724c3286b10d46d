"""Audit check definitions and the rules that classify recorded observations into findings.

A *run* is the set of observations that share ``run_id`` and ``bucket_name``. A finding with status
``SUCCESS`` indicates a security problem: the check succeeded in confirming an exposure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.http import NOT_FOUND, is_success
from trastienda.functions.text import fill_null, translate_codes
from trastienda.operators.joins import lookup_join
from trastienda.operators.projection import compute_once

RUN_KEY = ["run_id", "bucket_name"]

# Check suites, finding statuses, and risk levels in descending order of severity.
ACCESS_SUITE, VULNERABILITY_SUITE = "FSA", "VULN"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
ERROR = "ERROR"
CRITICAL, HIGH, MEDIUM, LOW = RISK_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

READ_CHECK = "FSA-003"
WRITE_CHECK = "FSA-004"
LIST_CHECK = "FSA-005"


@dataclass(frozen=True)
class Check:
    """The definition of an audit check.

    A check succeeds if every requirement in ``needs`` is met: a 2xx ``status``, the expected
    ``payload``. Checks that require a ``token`` count only in runs where their suite's sign-in
    succeeded.
    """

    test_id: str
    name: str
    risk: str
    needs: tuple[str, ...]
    is_sign_in: bool = False
    risk_if_failed: str | None = None

    @property
    def suite(self) -> str:
        return self.test_id.partition("-")[0]


CHECKS = (
    Check(
        "FSA-001", "Inicio de sesión", CRITICAL, ("status", "payload"), is_sign_in=True
    ),
    Check("FSA-002", "Consulta de la cuenta", MEDIUM, ("token", "status", "payload")),
    Check("FSA-003", "Lectura de archivos", CRITICAL, ("token", "status")),
    Check(
        "FSA-004",
        "Escritura de archivos",
        HIGH,
        ("token", "status"),
        risk_if_failed=MEDIUM,
    ),
    Check(
        "FSA-005", "Listado de archivos", HIGH, ("token", "status"), risk_if_failed=LOW
    ),
    Check("VULN-001", "Credenciales en el código", CRITICAL, ("payload",)),
    Check(
        "VULN-002",
        "Obtención de un token",
        CRITICAL,
        ("status", "payload"),
        is_sign_in=True,
    ),
    Check("VULN-003", "Acceso al bucket", HIGH, ("token", "status")),
    Check("VULN-004", "Inventario del bucket", HIGH, ("token", "status", "payload")),
)


def check_matches(predicate: Callable[[Check], bool]) -> Column:
    """Return whether a row's ``test_id`` identifies a known check that satisfies ``predicate``."""
    return F.col("test_id").isin(
        [check.test_id for check in CHECKS if predicate(check)]
    )


def get_check_attribute(name: str) -> Column:
    """Look up an attribute of the :class:`Check` identified by a row's ``test_id``."""
    return translate_codes(
        "test_id", {check.test_id: getattr(check, name) for check in CHECKS}
    )


def is_confirmed(test_id: str | None = None) -> Column:
    """Return whether a finding confirms an exposure, optionally for a specific check."""
    confirmed = F.col("status") == SUCCESS
    return confirmed if test_id is None else confirmed & (F.col("test_id") == test_id)


def is_sign_in() -> Column:
    """Return whether a row's check is its suite's sign-in check."""
    return check_matches(lambda check: check.is_sign_in)


def requires_sign_in() -> Column:
    """Return whether a row's check requires a successful sign-in."""
    return _check_requires("token")


def classify_observations(observations: DataFrame) -> DataFrame:
    """Filter observations to known checks and add ``suite``, ``status`` and ``risk_level``."""
    # If listing fails, the read check requests a single object. Even a 404 proves it had access.
    fallback_status = F.when(F.col("test_id") == READ_CHECK, F.col("fallback_status"))
    request_succeeded = is_success(F.col("http_status")) | is_success(fallback_status)
    fallback_not_found = ~request_succeeded & fallback_status.eqNullSafe(NOT_FOUND)
    status_is_met = ~_check_requires("status") | request_succeeded | fallback_not_found
    payload_is_met = ~_check_requires("payload") | F.col("has_payload")
    status = (
        F.when(F.isnotnull("error_text"), ERROR)
        .when(requires_sign_in() & ~fill_null("has_token", False), SKIPPED)
        .when(status_is_met & payload_is_met, SUCCESS)
        .otherwise(FAILED)
    )
    risk_override = F.when(is_confirmed() & fallback_not_found, MEDIUM).when(
        F.col("status") == FAILED, get_check_attribute("risk_if_failed")
    )
    risk = F.when(
        F.col("status") != ERROR, F.coalesce(risk_override, get_check_attribute("risk"))
    )
    known_checks_df = observations.where(
        F.col("test_id").isin([check.test_id for check in CHECKS])
    )
    return compute_once(known_checks_df, status=status).withColumns(
        {"suite": get_check_attribute("suite"), "risk_level": risk}
    )


def build_findings(
    observations: DataFrame, suite: str | None = None, *extra_columns: str
) -> DataFrame:
    """Classify and deduplicate observations, optionally for one suite, keeping ``extra_columns``.

    Checks that require a sign-in are dropped from runs with no successful sign-in for their suite.
    """
    if suite is not None:
        observations = observations.where(
            check_matches(lambda check: check.suite == suite)
        )
    columns = [
        "observation_id",
        *RUN_KEY,
        "test_id",
        "status",
        "risk_level",
        "observed_at",
        "suite",
    ]
    classified_df = classify_observations(observations).select(*columns, *extra_columns)
    signed_in_runs_df = (
        classified_df.where(is_sign_in() & is_confirmed())
        .select(*RUN_KEY, "suite", F.lit(True).alias("signed_in"))
        .distinct()
    )
    return (
        lookup_join(classified_df.distinct(), signed_in_runs_df, [*RUN_KEY, "suite"])
        .where(F.col("signed_in") | ~requires_sign_in())
        .select(*classified_df.columns)
    )


def _check_requires(requirement: str) -> Column:
    return check_matches(lambda check: requirement in check.needs)
