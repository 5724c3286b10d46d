import json
from itertools import product

from tests.support.rows import (
    RUN_TIME,
    assert_same_rows,
    make_df,
    make_observation,
    read_part_files,
    values,
)
from tests.support.sessions import duck_session
from trastienda.audits import jobs, run_reports
from trastienda.audits.checks import CHECKS, build_findings
from trastienda.audits.evidence import explode_evidence
from trastienda.plans.sql import equivalent_sql

# Fake credentials for testing.
PASSWORD = "made-up-password"
TOKEN = "t" * 50 + "-made-up-tail"


def make_observations_df(spark, rows):
    return make_df(spark, "audit_observations", rows)


def make_evidence(*entries):
    return [
        entry and {"field_name": entry[0], "field_text": entry[1]} for entry in entries
    ]


def test_findings_match_reference_sql_for_all_input_combinations(spark, sample):
    choices = {
        "test_id": [*(check.test_id for check in CHECKS), "FSA-006", "fsa-001"],
        "has_token": [True, False, None],
        "has_payload": [True, False, None],
        "http_status": [204, 404, None],
        "fallback_status": [200, 403, 404, None],
        "error_text": ["", None],
    }
    combinations = (dict(zip(choices, combo)) for combo in product(*choices.values()))
    shared_run_rows = [
        make_observation(i, **columns) for i, columns in enumerate(combinations)
    ]
    separate_run_rows = [
        {**row, "observation_id": -i, "run_id": -i}
        for i, row in enumerate(shared_run_rows, 1)
    ]
    observations_df = make_observations_df(spark, shared_run_rows + separate_run_rows)
    with duck_session(sample) as duck:
        duck.register("audit_observations", observations_df.toArrow())
        expected = duck.execute(equivalent_sql("classify_audit_checks")).fetchall()
    assert_same_rows(build_findings(observations_df).drop("suite"), expected)


def test_risk_is_critical_for_single_failed_sign_in_and_medium_for_single_error(spark):
    rows = [
        make_observation(1, "FSA-001", http_status=400),
        make_observation(2, "FSA-003"),
        make_observation(3, "VULN-002"),
        make_observation(4, "FSA-001", run_id=2, error_text=""),
    ]
    summaries = run_reports.access_summaries(
        build_findings(make_observations_df(spark, rows), "FSA")
    )
    assert values(
        summaries, "run_id", "total_tests", "overall_risk", "confirmed_risk"
    ) == [
        (1, 1, "CRITICAL", None),
        (2, 1, "MEDIUM", None),
    ]


def test_evidence_masking_boundary_cases(spark):
    cases = [
        ("PASSWORD_token", TOKEN, "********"),
        ("password", "", "********"),
        ("password", None, None),
        ("idToken", "😀" * 50, "********"),
        ("idToken", "😀" * 51, "😀" * 50 + "..."),
        ("file_content", "x" * 100, "x" * 100),
        ("file_content", "x" * 101, "x" * 100 + "..."),
        (None, "x" * 101, "x" * 101),
    ]
    row = make_observation(1, "unknown", evidence=make_evidence(None, *cases))
    expected = [
        (1, position, name, masked)
        for position, (name, _, masked) in enumerate(cases, 2)
    ]
    assert_same_rows(
        explode_evidence(make_observations_df(spark, [row, row])), expected
    )


def test_written_reports_are_complete_and_redact_secrets(spark, tmp_path):
    evidence = make_evidence(
        ("endpoint", None), ("endpoint", "/login"), ("idToken", TOKEN), None
    )
    rows = [
        make_observation(3, "FSA-005", error_text=f"failed with {TOKEN}"),
        make_observation(
            1, "FSA-001", evidence=evidence + make_evidence(("note", "a\n=== FIN"))
        ),
        make_observation(
            2, "FSA-002", evidence=make_evidence(("exposedPassword", PASSWORD))
        ),
    ]
    report = jobs.run_access_report(
        make_observations_df(spark, rows), str(tmp_path), RUN_TIME
    )
    (text_report,), json_report = read_part_files(f"{report.path}/text"), "".join(
        read_part_files(f"{report.path}/json")
    )
    assert text_report.splitlines()[1:] == [
        "Fecha: 2025-06-01 08:30:15",
        "Bucket: b",
        "Storage Comprometido: SÍ",
        "1. INICIO DE SESIÓN",
        "   Estado: SUCCESS",
        "   Resultado: Se confirmó la exposición",
        "   Endpoint: /login",
        f"   idToken: {'t' * 50}...",
        "   note: a === FIN",
        "2. LISTADO DE ARCHIVOS",
        "   Estado: ERROR",
        "   Resultado: La prueba no llegó a terminar",
        "=== FIN DEL REPORTE ===",
    ]
    assert PASSWORD not in json_report and TOKEN not in json_report
    document = json.loads(json_report)
    assert [result["observation_id"] for result in document["results"]] == [1, 2, 3]
    assert (
        document["summary"]["permissions_found"]
        == "AUTHENTICATION_TEST,METADATA_ACCESS_TEST"
    )
    assert (
        document["generated_at"] == RUN_TIME.isoformat()
        and document["general_recommendations"]
    )


def test_writes_one_json_document_per_run_regardless_of_size(spark, tmp_path):
    rows = [
        make_observation(10_000 * n, "VULN-001", has_payload=False)
        for n in range(10_001)
    ]
    rows.append(make_observation(1, "VULN-001", run_id=2))
    report = jobs.run_vulnerability_report(
        make_observations_df(spark, rows), str(tmp_path), RUN_TIME
    )
    documents = map(
        json.loads, "".join(read_part_files(f"{report.path}/json")).splitlines()
    )
    sizes = {
        d["run_id"]: (len(d["results"]), len(d["general_recommendations"]))
        for d in documents
    }
    assert sizes == {1: (10_001, 0), 2: (1, 1)}
