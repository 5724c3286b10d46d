"""The command line. ``--help`` lists the commands."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pkgutil import resolve_name
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from trastienda.audits.jobs import run_access_report, run_vulnerability_report
from trastienda.directory.fetching import DIRECTORY_PACING, DirectoryService
from trastienda.directory.jobs import (
    crawl_and_analyze,
    fetch_and_audit_users,
    run_directory_analysis,
    run_user_audit,
    run_user_audit_from_file,
)
from trastienda.orders.fetching import ORDER_URL
from trastienda.orders.jobs import (
    fetch_and_reconcile,
    run_reconciliation,
    run_reconciliation_of_file,
)
from trastienda.plans.catalogue import ready_made_queries
from trastienda.plans.streams import STREAM_JOBS
from trastienda.plans.wiring import Inputs
from trastienda.sales.extract import run_extract
from trastienda.sales.keysets import KeysetRing
from trastienda.sales.views import PROFILES
from trastienda.session import build_session
from trastienda.sources.calling import Breaker, Paging, Quota
from trastienda.sources.custom_sql import run_sql
from trastienda.sources.fetch import Service
from trastienda.sources.pacing import Pacing
from trastienda.streaming.inputs import read_landing_stream
from trastienda.workspace import scratch_scope

Action = Callable[[Inputs, Namespace], None]

_ARG_PARSERS: dict[type, Callable[[str], Any]] = {
    bool: lambda text: bool(("false", "true").index(text)),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def reconcile(inputs: Inputs, options: Namespace) -> None:
    """Reconcile an ID file, or all order lists, with the recorded responses."""
    arguments = inputs.order_records(), options.output, options.run_time
    if options.id_file:
        report = run_reconciliation_of_file(*options.id_file, *arguments)
    else:
        report = run_reconciliation(inputs["request_lines"], *arguments)
    print(report.path)


def extract(inputs: Inputs, options: Namespace) -> None:
    """Decrypt one day of a sales view, and write its preview."""
    if options.warehouse:
        table = f"warehouse_sales_{options.profile}"
        keys = KeysetRing(inputs.keysets())
    else:
        table = PROFILES[options.profile].table
        keys = inputs.keys()
    view = inputs.spark.table(options.view) if options.view else inputs[table]
    run = options.day, options.output, options.run_time
    rows = run_extract(options.profile, view, keys, *run, strict=not options.lenient)
    print(f"{rows.count()} rows")


def audit_users(inputs: Inputs, options: Namespace) -> None:
    """Audit a user file, or all user lists, and write the role matrix."""
    arguments = (
        inputs["user_responses"],
        inputs["memberships"],
        options.output,
        options.run_time,
    )
    if options.user_file:
        report = run_user_audit_from_file(options.user_file, *arguments)
    else:
        report = run_user_audit(inputs["request_lines"], *arguments)
    print(report.path)


def analyze_directory(inputs: Inputs, options: Namespace) -> None:
    """Write the user, account, department and role reports of every directory export."""
    print(
        run_directory_analysis(inputs.exports(), options.output, options.run_time).path
    )


def fetch_orders(inputs: Inputs, options: Namespace) -> None:
    """Reconcile an ID file with what the order and payment services say."""
    services = (
        _service(url, options) for url in (options.order_url, options.payment_url)
    )
    job = (
        *options.id_file,
        inputs["tenant_settings"],
        *services,
        options.output,
        options.run_time,
    )
    print(
        fetch_and_reconcile(
            *job, **_get_cache_options(options), pacing=_build_pacing(options)
        ).path
    )


def fetch_users(inputs: Inputs, options: Namespace) -> None:
    """Audit a user file by what the directory says."""
    users = _service(options.user_url, options)
    roles = replace(
        _service(options.user_roles_url, options), paging=_build_paging(options)
    )
    job = (
        inputs.spark,
        options.user_file,
        users,
        roles,
        options.output,
        options.run_time,
    )
    print(
        fetch_and_audit_users(
            *job, **_get_cache_options(options), pacing=_build_pacing(options)
        ).path
    )


def crawl_directory(inputs: Inputs, options: Namespace) -> None:
    """Fetch the whole directory, and write its tables and reports."""
    urls = options.users_url, options.roles_url, options.user_roles_url
    directory = DirectoryService(
        options.transport, *urls, _build_paging(options), options.max_in_flight
    )
    run = options.day or options.run_time.date(), options.output, options.run_time
    print(
        crawl_and_analyze(
            inputs.spark, directory, *run, pacing=_build_pacing(options)
        ).path
    )


def report_audits(inputs: Inputs, options: Namespace) -> None:
    """Write the storage-access and vulnerability reports of every recorded audit run."""
    for job in (run_access_report, run_vulnerability_report):
        print(job(inputs["audit_observations"], options.output, options.run_time).path)


def sql(inputs: Inputs, options: Namespace) -> None:
    """Run a SQL statement over the tables."""
    result = run_sql(inputs, options.statement, dict(options.set))
    _write_or_show(result.rows, options.save)
    print(f"{result.row_count} rows")


def query(inputs: Inputs, options: Namespace) -> None:
    """Run a ready-made query."""
    function = ready_made_queries()[options.name]
    arguments = {
        name: _coerce_argument(function, name, text) for name, text in options.set
    }
    _write_or_show(function(inputs.spark, inputs.folder, **arguments), options.save)


def stream(inputs: Inputs, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in LANDING/<table>."""
    job = STREAM_JOBS[options.name](inputs, options.output)
    streams = (
        read_landing_stream(inputs.spark, f"{options.landing}/{table}", table)
        for table in job.inputs
    )
    job.start(*streams, every=options.every).awaitTermination()
    if options.save:
        _write_or_show(job.read(), options.save)


def build_parser() -> ArgumentParser:
    """One subcommand per action, described by its docstring."""
    parser = ArgumentParser(prog="trastienda", description="Back-office jobs on Spark.")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Action, reads_tables: bool = True) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        if reads_tables:
            added.add_argument(
                "--tables", required=True, help="the folder of input tables"
            )
        added.set_defaults(action=action, tables=None)
        return added

    def report_command(action: Action, reads_tables: bool = True) -> ArgumentParser:
        added = command(action, reads_tables)
        added.add_argument("--output", required=True, help="the folder to write to")
        added.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the time that stamps the report; give the same one to repeat a stopped run",
        )
        return added

    def result_command(action: Action) -> ArgumentParser:
        added = command(action)
        added.add_argument(
            "--set",
            type=_assignment,
            action="append",
            default=[],
            metavar="PARAMETER=VALUE",
        )
        added.add_argument(
            "--save", help="write all rows to this new table; else show the first"
        )
        return added

    report_command(reconcile).add_argument(
        "--id-file", nargs=2, metavar=("TENANT", "PATH")
    )

    extracting = report_command(extract)
    extracting.add_argument("--profile", required=True, choices=PROFILES)
    extracting.add_argument("--day", required=True, type=date.fromisoformat)
    extracting.add_argument(
        "--view", help="a catalog table to read in place of the profile's"
    )
    extracting.add_argument(
        "--lenient", action="store_true", help="undecryptable values are null"
    )
    extracting.add_argument(
        "--warehouse", action="store_true", help="read the warehouse's export"
    )

    report_command(audit_users).add_argument("--user-file", metavar="PATH")
    report_command(analyze_directory)
    report_command(report_audits)
    _add_remote_options(
        report_command(fetch_orders),
        report_command(fetch_users, reads_tables=False),
        report_command(crawl_directory, reads_tables=False),
    )
    result_command(sql).add_argument("statement")
    result_command(query).add_argument(
        "name", choices=ready_made_queries(), metavar="NAME", help="one of %(choices)s"
    )

    streaming = command(stream)
    streaming.add_argument("name", choices=STREAM_JOBS)
    streaming.add_argument("--landing", required=True)
    streaming.add_argument(
        "--output", required=True, help="the job's checkpoint and tables"
    )
    streaming.add_argument(
        "--every", help='such as "1 minute"; without it, stop when caught up'
    )
    streaming.add_argument(
        "--save", help="once caught up, copy the result to this new table"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove its intermediate results afterwards."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trastienda").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        options.action(Inputs(spark, options.tables), options)


def _add_remote_options(
    orders: ArgumentParser, users: ArgumentParser, crawl: ArgumentParser
) -> None:
    directory_quota = DIRECTORY_PACING.quota.calls
    for added, quota in (
        (orders, None),
        (users, directory_quota),
        (crawl, directory_quota),
    ):
        added.set_defaults(run_time=datetime.now(UTC).replace(microsecond=0))
        added.add_argument(
            "--transport", required=True, type=resolve_name, metavar="MODULE:FUNCTION"
        )
        added.add_argument("--max-in-flight", type=int, default=Service.max_in_flight)
        added.add_argument(
            "--quota", type=int, default=quota, help="the calls in ten minutes"
        )
        added.add_argument(
            "--max-faults", type=int, help="stop after so many faults in a row"
        )
        added.add_argument(
            "--stop-on",
            type=int,
            action="append",
            default=[],
            metavar="STATUS",
            help="stop at this HTTP status, such as 401, and do not store that answer",
        )
    for added in (orders, users):
        added.add_argument("--retry-faults", action="store_true")
        added.add_argument(
            "--max-age",
            type=lambda hours: timedelta(hours=float(hours)),
            metavar="HOURS",
            help="ask again for answers that are older, or faulty",
        )
    for added in (users, crawl):
        added.add_argument(
            "--user-roles-url", required=True, help="may use {user_id:encoded}"
        )
        added.add_argument(
            "--cursor-field", default=Paging.cursor_field, help="else %(default)s"
        )
        added.add_argument(
            "--next-url", default=Paging.next_url, help="else %(default)s"
        )

    orders.add_argument("--id-file", required=True, nargs=2, metavar=("TENANT", "PATH"))
    orders.add_argument("--order-url", default=ORDER_URL, help="by default %(default)s")
    orders.add_argument("--payment-url", required=True, help="may use {lookup_path}")
    users.add_argument("--user-file", required=True, metavar="PATH")
    users.add_argument("--user-url", required=True, help="may use {lookup_key:encoded}")
    crawl.add_argument("--users-url", required=True, help="the first page of users")
    crawl.add_argument("--roles-url", required=True, help="the first page of roles")
    crawl.add_argument(
        "--day", type=date.fromisoformat, help="by default that of the run time"
    )


def _service(url_pattern: str, options: Namespace) -> Service:
    return Service(url_pattern, options.transport, options.max_in_flight)


def _build_paging(options: Namespace) -> Paging:
    return Paging(options.cursor_field, options.next_url)


def _build_pacing(options: Namespace) -> Pacing:
    quota = None if options.quota is None else Quota(options.quota)
    return Pacing(quota, breaker=Breaker(options.max_faults, tuple(options.stop_on)))


def _get_cache_options(options: Namespace) -> dict[str, Any]:
    return {"max_age": options.max_age, "retry_faults": options.retry_faults}


def _assignment(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise ArgumentTypeError(f"expected PARAMETER=VALUE, not {text!r}")
    return name, value


def _coerce_argument(function: Callable[..., DataFrame], name: str, text: str) -> Any:
    """The text as a value of the type that the function declares for the parameter."""
    settable = list(inspect.signature(function).parameters)[2:]
    if name not in settable:
        raise SystemExit(
            f"{function.__name__} has no parameter {name!r}; it has {settable}"
        )
    declared = get_type_hints(function)[name]
    kind = (get_args(declared) or [declared])[0]
    return _ARG_PARSERS.get(kind, kind)(text)


def _write_or_show(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        rows.show()
