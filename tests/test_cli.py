import shutil
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support.rows import RUN_TIME, RUN_TIMESTAMP, values
from tests.support.services import one_user
from trastienda.cli import main
from trastienda.sources.calling import Quota
from trastienda.sources.fetch import Service
from trastienda.sources.pacing import Pacing

pytestmark = pytest.mark.usefixtures("spark")


def test_query_accepts_typed_parameters(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "top_roles",
            "--tables",
            sample,
            "--set",
            "count=2",
            "--save",
            output_path,
        ]
    )
    assert set(values(spark.read.parquet(output_path), "rank_no")) == {1, 2}


def test_query_rejects_unknown_parameter(sample):
    with pytest.raises(SystemExit, match="no parameter 'limit'"):
        main(["query", "top_roles", "--tables", sample, "--set", "limit=2"])


def test_sql_prints_row_count(sample, capsys):
    main(["sql", "SELECT :word AS word", "--tables", sample, "--set", "word=a=b"])
    stdout = capsys.readouterr().out
    assert "a=b" in stdout and stdout.endswith("1 rows\n")


def test_report_name_includes_run_timestamp(sample, tmp_path):
    run_args = [
        "--tables",
        sample,
        "--output",
        str(tmp_path),
        "--run-time",
        RUN_TIME.isoformat(),
    ]
    main(["extract", *run_args, "--profile", "b", "--day", "2025-05-05", "--lenient"])
    assert {path.name for path in tmp_path.iterdir()} == {
        "extract_b",
        f"preview_b_2025-05-05_{RUN_TIMESTAMP}",
    }


def test_missing_id_file_raises(sample, tmp_path):
    missing_file_args = ["--user-file", str(tmp_path / "absent.txt")]
    with pytest.raises(FileNotFoundError):
        main(
            [
                "audit-users",
                "--tables",
                sample,
                "--output",
                str(tmp_path),
                *missing_file_args,
            ]
        )


def test_stream_reads_landing_directory(spark, sample, tmp_path):
    landing_dir = tmp_path / "audit_observations"
    landing_dir.mkdir()
    shutil.copy(f"{sample}/audit_observations.parquet", landing_dir)
    dir_args = ["--landing", str(tmp_path), "--output", str(tmp_path / "job")]
    save_args = ["--save", str(tmp_path / "alerts")]
    main(["stream", "audit-alerts", "--tables", sample, *dir_args, *save_args])
    assert spark.read.parquet(str(tmp_path / "alerts")).count() > 0


def test_crawl_directory_loads_transport_by_name(spark, tmp_path):
    run_args = ["--output", str(tmp_path), "--run-time", RUN_TIME.isoformat()]
    url_args = [
        "--users-url",
        "/u",
        "--roles-url",
        "/r",
        "--user-roles-url",
        "/u/{user_id}",
    ]
    main(
        [
            "crawl-directory",
            *run_args,
            *url_args,
            "--transport",
            "tests.support.services:one_user",
        ]
    )
    users = spark.read.parquet(f"{tmp_path}/directory_{RUN_TIMESTAMP}/rows")
    assert values(users, "snapshot_date", "assigned_roles") == [
        (RUN_TIME.date(), "/u/u1")
    ]


@pytest.mark.parametrize(
    ("job", "arguments", "quota"),
    [
        (
            "fetch_and_reconcile",
            "fetch-orders --tables {} --id-file t f --payment-url /p",
            None,
        ),
        (
            "fetch_and_audit_users",
            "fetch-users --user-file f --user-url / --user-roles-url /p",
            Quota(),
        ),
    ],
)
def test_fetch_commands_forward_options(sample, job, arguments, quota):
    fetch_args = ["--transport", "tests.support.services:one_user", "--max-age", "1.5"]
    with patch(f"trastienda.cli.{job}", autospec=True) as mock_job:
        main([*arguments.format(sample).split(), "--output", "reports", *fetch_args])
    assert Service("/p", one_user) in mock_job.call_args.args
    expected = {
        "max_age": timedelta(minutes=90),
        "retry_faults": False,
        "pacing": Pacing(quota),
    }
    assert mock_job.call_args.kwargs == expected
