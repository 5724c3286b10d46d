"""Query tests on small synthetic edge-case datasets with manually computed expected results."""

from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support.rows import (
    DAY,
    NOON,
    make_arrow_table,
    to_json_body,
    day,
    line,
    at_minute,
    make_observation,
    response,
    values,
)
from tests.support.sales import make_sales_row
from trastienda.plans import audits, directory, orders, sales
from trastienda.sources.schemas import SCHEMAS

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a query on them.

    Omitted tables are empty, except for `tenant_settings`, which defaults to a single tenant.
    """

    def run_query(query, **tables):
        tables.setdefault("tenant_settings", [("casa", "c1", "https://casa.example")])
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return values(query(spark, str(tmp_path)))

    return run_query


def make_responses(**bodies):
    return [response(index, *item) for index, item in enumerate(bodies.items())]


def order(status, payment_method=None):
    payments = [{"paymentSystemName": payment_method}]
    return {"status": status, "paymentData": {"transactions": [{"payments": payments}]}}


def page(page_id, entries, on=DAY, kind="users"):
    return page_id, on, kind, to_json_body({"value": entries})


def make_role_membership(member_id, role_name, role_id=None, on=DAY, description=None):
    return on, member_id, "directoryRole", role_id or role_name, role_name, description


def make_group_membership(member_id, group_id, on=DAY):
    return on, member_id, "group", group_id


def enumerate_rows(*rows):
    return [(index, *row) for index, row in enumerate(rows)]


def test_payment_lookups_count_requests_and_flag_missing_responses(run):
    line_texts = ["paid", "paid", " paid", "failed", "new", "cash", "accent", "unknown"]
    error_response = response(9, "failed", {}, http_status=500)
    result = run(
        orders.plan_payment_lookups,
        request_lines=[
            *map(line, count(), line_texts),
            line(20, "paid", tenant="other"),
        ],
        order_responses=make_responses(
            paid={},
            failed={},
            new={},
            cash=order("x", "LOTÉRICA"),
            accent=order("x", "Loterica"),
        ),
        payment_responses=[*make_responses(paid={}, failed={}), error_response],
    )
    assert result == [
        ("c1", "accent", "/c1/accent/detail", 1, True),
        ("c1", "failed", "/c1/failed/detail", 1, True),
        ("c1", "new", "/c1/new/detail", 1, True),
        ("c1", "paid", "/c1/paid/detail", 3, False),
    ]


def test_detects_each_payment_mismatch_type(run):
    invoiced = order("invoiced")
    approved = {"status": "APPROVED"}
    valid_orders = {
        "e": invoiced,
        "f": order("invoiced", "safetypay"),
        "g": order("Canceled"),
    }
    result = run(
        orders.order_payment_mismatches,
        order_responses=make_responses(
            a=order("canceled"), b=invoiced, c=invoiced, **valid_orders
        ),
        payment_responses=[
            *make_responses(a=approved, b={}, e=approved, g=approved),
            response(9, "a", approved, company_code="c9"),
        ],
    )
    assert result == [
        ("c1", "a", "casa", "canceled_but_charged", "canceled", "APPROVED"),
        ("c1", "b", "casa", "invoiced_unpaid", "invoiced", None),
        ("c1", "c", "casa", "no_payment", "invoiced", None),
        ("c9", "a", None, "orphan_payment", None, "APPROVED"),
    ]


def test_approval_rate_counts_refunds_as_approved_and_excludes_pending(run):
    statuses = {
        "a": "APPROVED",
        "b": "REFUNDED",
        "c": "DECLINED",
        "d": "APPROVED",
        "e": "approved",
    }
    card_payments = {
        key: {"status": status, "paymentMethod": "card"}
        for key, status in statuses.items()
    }
    result = run(
        orders.payment_approval_rates,
        payment_responses=make_responses(**card_payments, f={}),
    )
    assert len(result) == 12
    assert result[:2] == [
        (0, "c1", "card", "unknown", 5, 2, 1, 1, 0.75),
        (0, "c1", "unknown", "unknown", 1, 0, 0, 0, None),
    ]
    assert result[-1] == (7, "ALL", "ALL", "ALL", 6, 2, 1, 1, 0.75)


def test_lead_times_count_ties_and_group_by_week_in_lima_time(run):
    def make_canceled_order(requested_at):
        return {
            "status": "canceled",
            "cancellationData": {"CancellationDate": "2025-05-05T04:00Z"},
            "cancellationRequests": [{"cancellationRequestDate": requested_at}],
        }

    valid_times = (
        ["05T03:59:59Z"] * 5 + ["05T03:00Z"] * 3 + ["04T04:00Z", "04T03:59:59.9999Z"]
    )
    invalid_times = ["05T04:01Z", "05T03:00"]
    bodies = {
        f"o{n}": make_canceled_order(f"2025-05-{time}")
        for n, time in enumerate(valid_times + invalid_times)
    }
    assert run(
        orders.cancellation_lead_times, order_responses=make_responses(**bodies)
    ) == [("casa", date(2025, 4, 28), 10, 1000, 86_400_000, 86_400_001, 1)]


def test_sales_validation_flags_violations_with_one_cent_tolerance(run):
    def sale(code, total="10", **columns):
        return make_sales_row(
            code, total_amount_order=total and Decimal(total), **columns
        )

    rows = [
        sale("cent", "10.01", delivery_date=NOON),
        sale("cent", "99", partition_date=day(-1)),
        sale("return", "-10", quantity=Decimal(-1), transaction_type="DEVOLUCION"),
        sale("two cents", "9.98"),
        sale("no total", None),
        sale("undated", sale_date=None, delivery_date=NOON),
        sale("negative", "-10", quantity=Decimal(-1)),
        sale("early", delivery_date=at_minute(-1)),
    ]
    assert [row[1:3] for row in run(sales.validate_sales, sales_view_a=rows * 2)] == [
        ("early", "delivered_before_sale"),
        ("negative", "bad_quantity"),
        ("no total", "total_mismatch"),
        ("two cents", "total_mismatch"),
        ("undated", "missing_field"),
    ]


def test_detects_receipt_number_gaps_and_reuse_per_pos_terminal(run):
    receipt_numbers = {
        "a": "3",
        "b": "004",
        "c": "4",
        "d": "8",
        "e": "6x",
        "f": "1" * 19,
        "g": "10",
    }
    rows = [
        make_sales_row(code, pos="1", sequence_no=number)
        for code, number in receipt_numbers.items()
    ]
    rows += [rows[0], make_sales_row("h", pos="2", sequence_no="6")]
    assert run(sales.receipt_number_gaps, sales_view_a=rows) == [
        ("a", "s1", "1", 4, 4, "reused", 2),
        ("a", "s1", "1", 5, 7, "gap", 0),
        ("a", "s1", "1", 9, 9, "gap", 0),
    ]


def test_assigns_each_reconciliation_status_to_online_orders(run):
    order_id_by_sale = {"1": "a", "2": "b", "3": "b", "4": "c", "5": "e"}
    rows = [
        make_sales_row(code, sell_tenant_id="casa", order_id=key)
        for code, key in order_id_by_sale.items()
    ]
    rows.append(
        make_sales_row(
            "6", sell_tenant_id="casa", order_id="d", current_state="ANULADO"
        )
    )
    responses = make_responses(
        b=order("canceled"), c=order("canceled"), d=order("invoiced"), e={}
    )
    responses.append(response(9, "z", order("invoiced"), tenant="ropa"))
    assert run(
        sales.match_orders_to_sales, sales_view_a=rows, order_responses=responses
    ) == [
        ("casa", "a", None, 1, 10, "no_order"),
        ("casa", "b", "canceled", 2, 20, "booked_twice"),
        ("casa", "c", "canceled", 1, 10, "canceled_but_sold"),
        ("casa", "d", "invoiced", 0, 0, "not_booked"),
        ("casa", "e", None, 1, 10, "ok"),
    ]


def test_rollup_counts_multi_category_sale_once_in_subtotals(run):
    rows = [
        make_sales_row("1", category_code="x"),
        make_sales_row("1", category_code="x", sku_code="p2"),
        make_sales_row("1", category_code="y", price=None),
        make_sales_row("1", category_code="old", partition_date=day(-1)),
        make_sales_row(
            "2",
            category_code="x",
            quantity=Decimal("-0.5"),
            transaction_type="DEVOLUCION",
        ),
        make_sales_row("3", current_state="ANULADO"),
    ]
    assert run(sales.sales_revenue_rollup, sales_view_a=rows + rows[:1]) == [
        (0, "ALL", "ALL", "ALL", 4, 2, 15, 5),
        (1, "unknown", "ALL", "ALL", 4, 2, 15, 5),
        (2, "unknown", "unknown", "ALL", 4, 2, 15, 5),
        (3, "unknown", "unknown", "x", 3, 2, 15, 5),
        (3, "unknown", "unknown", "y", 1, 1, 0, 0),
    ]


def test_rollup_excludes_sale_with_any_voided_line_in_its_latest_partition(run):
    rows = [
        make_sales_row(
            "revived",
            category_code="x",
            current_state="ANULADO",
            partition_date=day(-1),
        ),
        make_sales_row("revived", category_code="x", current_state=None),
        make_sales_row("annulled", category_code="x", partition_date=day(-1)),
        make_sales_row("annulled", category_code="x", current_state=None),
        make_sales_row("annulled", category_code="y", current_state="ANULADO"),
    ]
    result = run(sales.sales_revenue_rollup, sales_view_a=rows)
    assert [row[3:] for row in result] == [
        (category, 1, 1, 10, 0) for category in ["ALL"] * 3 + ["x"]
    ]


def test_daily_trend_fills_missing_dates_and_uses_seven_day_window(run):
    rows = [
        make_sales_row("1"),
        make_sales_row("2", sale_date=at_minute(7 * MINUTES_PER_DAY), price=Decimal(3)),
        make_sales_row("undated", sale_date=None),
    ]
    assert [row[2:] for row in run(sales.store_daily_trend, sales_view_a=rows)] == [
        (DAY, 1, 10, 10, None),
        *((day(offset), 0, 0, 10, None) for offset in range(1, 7)),
        (day(7), 1, 3, 3, 10),
    ]


def test_top_products_break_ties_by_sku_and_subtract_returns(run):
    rows = [make_sales_row("1", sku_code=sku) for sku in "abcdefghijkl"]
    rows.append(make_sales_row("2", sku_code="l", product_name="Lamp"))
    rows.append(
        make_sales_row(
            "3", sku_code="a", quantity=Decimal(-1), transaction_type="DEVOLUCION"
        )
    )
    assert [
        row[2:] for row in run(sales.top_products_per_store, sales_view_a=rows)
    ] == [
        (1, "l", "Lamp", 20, 2),
        *((rank, sku, None, 10, 1) for rank, sku in enumerate("bcdefghij", 2)),
    ]


def test_backlog_includes_purchase_until_day_before_delivery(run):
    def purchase(code, sale_day, delivery_day, mode="RETIRO", **columns):
        timestamps = [
            None if on is None else at_minute(on * MINUTES_PER_DAY)
            for on in (sale_day, delivery_day)
        ]
        dates = dict(zip(("sale_date", "delivery_date"), timestamps))
        return make_sales_row(
            code, origin_store_code="o", delivery_mode=mode, **dates, **columns
        )

    rows = [
        purchase("1", 0, 2),
        purchase("never delivered", 1, None, partition_date=day(3)),
        purchase("same day", 0, 0),
        purchase("undated", None, None),
        purchase("taken home", 0, None, "INMEDIATO"),
    ]
    assert [row[2:] for row in run(sales.delivery_backlog, sales_view_a=rows)] == [
        (day(0), 1, 10, 0),
        (day(1), 2, 20, 1),
        (day(2), 1, 10, 1),
        (day(3), 1, 10, 2),
    ]


def test_computes_lift_for_pair_in_exactly_three_baskets(run):
    baskets = ["abc", "abc", "aba", "a", "b", "b", "d", "d", [None]]
    rows = [
        make_sales_row(str(n), sku_code=sku)
        for n, basket in enumerate(baskets)
        for sku in basket
    ]
    assert run(sales.products_bought_together, sales_view_a=rows) == [
        ("a", "a", "b", 3, 4, 5, 1.2)
    ]


def test_catalogue_usage_includes_unused_and_unlisted_roles(run):
    catalogue = [{"id": "r1", "displayName": "Admin", "description": "d"}, {"id": "r2"}]
    role_rows = [make_role_membership("u", "Old", "r1")] * 2 + [
        make_role_membership("g", "Z", "r3"),
        make_role_membership("g", "B", "r3"),
    ]
    pages = [page(1, [{"id": "u"}]), page(2, [*catalogue, {"id": "r1"}], kind="roles")]
    result = run(
        directory.role_catalogue_usage,
        directory_pages=pages,
        memberships=enumerate_rows(*role_rows),
    )
    assert result == [
        (DAY, "r1", "Admin", "d", True, 1),
        (DAY, "r2", "", "", True, 0),
        (DAY, "r3", "B", "", False, 0),
    ]


def test_members_use_export_order_and_assignments_use_response_order(run):
    role_rows = [
        make_role_membership("a", "R", "r2", description="d"),
        make_role_membership("a", "R", "r1"),
        make_role_membership("z", "R"),
    ]
    tables = {
        "directory_pages": [
            page(2, [{"id": "a", "displayName": "Ana"}]),
            page(1, [{"id": "z"}]),
        ],
        "memberships": enumerate_rows(*role_rows, make_role_membership("group", "R")),
    }
    assert run(directory.role_members, **tables) == [
        (DAY, "R", "a", 2, "Ana", 2),
        (DAY, "R", "z", 1, "", 1),
    ]
    assert run(directory.role_assignments, **tables) == [
        (DAY, "a", 1, "r2", "R", "d", "Direct"),
        (DAY, "a", 2, "r1", "R", "", "Direct"),
        (DAY, "z", 1, "R", "R", "", "Direct"),
    ]


def test_confusable_roles_require_distinct_role_ids(run):
    role_names = ["Help Desk", "HelpDesk", "Admin", "admin.", "Admins"]
    role_rows = [
        *(make_role_membership("u", name) for name in role_names),
        make_role_membership("u", "A B", "one"),
        make_role_membership("u", "a.b", "one"),
    ]
    assert [
        row[1:3]
        for row in run(
            directory.confusable_roles, memberships=enumerate_rows(*role_rows)
        )
    ] == [
        ("admin", "Admin"),
        ("admin", "admin."),
        ("helpdesk", "Help Desk"),
        ("helpdesk", "HelpDesk"),
    ]


def test_stale_role_holders_report_last_enabled_date_before_export(run):
    def make_enabled_users(*user_ids):
        return [{"id": user_id, "accountEnabled": True} for user_id in user_ids]

    pages = [
        page(1, make_enabled_users("off", "gone"), day(-2)),
        page(2, make_enabled_users("off"), day(-1)),
        page(3, [*make_enabled_users("on"), {"id": "off"}, {"id": "later"}]),
        page(4, make_enabled_users("later"), day(1)),
    ]
    role_rows = [
        make_role_membership(member, "R")
        for member in ("on", "off", "off", "gone", "later", "team")
    ]
    memberships = enumerate_rows(
        *role_rows,
        make_group_membership("on", "team", day(-9)),
        make_role_membership("gone", "R", on=day(-9)),
    )
    assert run(
        directory.stale_role_holders, directory_pages=pages, memberships=memberships
    ) == [
        (DAY, "gone", "R", "unknown_member", day(-2)),
        (DAY, "later", "R", "disabled", None),
        (DAY, "off", "R", "disabled", day(-1)),
    ]


def test_unusual_role_threshold_includes_exactly_five_percent(run):
    dept_sizes = {"big": 20, "small": 19, "": 40}
    users = [
        {"id": f"{dept}{n}", "department": dept}
        for dept in dept_sizes
        for n in range(dept_sizes[dept])
    ]
    role_rows = [
        make_role_membership(user_id, "Rare")
        for user_id in ("big0", "big0", "small0", "0")
    ]
    memberships = enumerate_rows(
        *role_rows,
        make_role_membership("big1", "Twice"),
        make_role_membership("big2", "Twice"),
    )
    pages = [page(1, users), page(2, users)]
    assert run(
        directory.unusual_role_holders, directory_pages=pages, memberships=memberships
    ) == [(DAY, "big0", "Rare", "big", 1, 20)]


def test_effective_roles_prefer_shortest_path_then_lowest_group_id(run):
    group_rows = [
        make_group_membership(*edge) for edge in ("ub", "ua", "bc", "cb", "cc")
    ]
    members_by_role = {"Own": "ua", "Tie": "ab", "Far": "c"}
    role_rows = [
        make_role_membership(member, role)
        for role in members_by_role
        for member in members_by_role[role]
    ]
    tables = {
        "directory_pages": [page(1, [{"id": "u"}])],
        "memberships": enumerate_rows(*group_rows, *role_rows),
    }
    assert run(directory.effective_roles, **tables) == [
        ("u", "Far", 2, "Group", "c"),
        ("u", "Own", 0, "Direct", None),
        ("u", "Tie", 1, "Group", "a"),
    ]


def make_audit_runs(*runs):
    """Build observations from (run ID, bucket, numbers of the successful access checks) tuples."""
    checks = [
        (run_id, bucket, number)
        for run_id, bucket, numbers in runs
        for number in numbers
    ]
    return [
        make_observation(index, f"FSA-00{number}", run_id=run_id, bucket_name=bucket)
        for index, (run_id, bucket, number) in enumerate(checks)
    ]


def test_audit_runs_are_compared_chronologically_and_regressions_outweigh_fixes(run):
    observations = make_audit_runs(
        (9, "b", "13"), (2, "b", "144"), (3, "b", "1"), (4, "b", "1")
    )
    assert [
        row[2:]
        for row in run(audits.compare_audit_runs, audit_observations=observations)
    ] == [
        (2, 9, 2, "FSA-004", "FSA-003", "worse"),
        (3, 2, 1, "", "FSA-004", "better"),
        (4, 3, 1, "", "", "same"),
        (9, None, 2, "FSA-001,FSA-003", "", "first"),
    ]


def test_buckets_are_ranked_by_access_in_latest_run_then_by_size(run):
    runs = [
        (1, "a", "13"),
        (2, "b", "13"),
        (3, "c", "145"),
        (9, "d", "13"),
        (4, "d", "1"),
    ]
    objects = [
        {"name": name, "size": size} for name, size in ("x7", "x9", ("y", "1 KB"))
    ]
    listings = [
        (1, "b", DAY, to_json_body({"items": objects})),
        (2, "a", day(-1), to_json_body({"items": objects})),
        (3, "a", DAY, "{}"),
        (4, "unaudited", DAY, "{}"),
    ]
    tables = {"audit_observations": make_audit_runs(*runs), "object_listings": listings}
    assert run(audits.bucket_risk_ranking, **tables) == [
        ("a", 2, 1, True, False, False, 0, 0),
        ("b", 1, 2, True, False, False, 2, 7),
        ("c", 3, 3, False, True, True, 0, 0),
        ("d", 4, 4, False, False, False, 0, 0),
    ]


def test_each_finding_has_expected_error_kind_and_remediation(run):
    cases = [
        ("FSA-001", {}, None, True),
        ("FSA-001", {"has_payload": False}, "no_token", False),
        ("FSA-002", {"has_payload": False}, None, False),
        ("FSA-003", {"has_payload": None}, None, False),
        ("FSA-003", {"http_status": 403, "fallback_status": 404}, None, False),
        (
            "FSA-003",
            {"http_status": 403, "fallback_status": 200, "has_payload": False},
            None,
            True,
        ),
        ("FSA-004", {"has_payload": False}, None, True),
        ("FSA-004", {"http_status": None}, "http", False),
        ("FSA-005", {"has_token": False}, None, False),
        ("FSA-005", {"error_text": "https://host.example/?key=1"}, "exception", False),
        (
            "VULN-001",
            {"has_payload": False, "http_status": None},
            "no_credentials",
            False,
        ),
        (
            "VULN-002",
            {"http_status": 400, "observed_at": at_minute(1e-7)},
            "http",
            False,
        ),
    ]
    observations = [
        make_observation(n, test_id, **overrides)
        for n, (test_id, overrides, *_) in enumerate(cases)
    ]
    result = run(audits.explain_audit_findings, audit_observations=observations * 2)
    assert [(row[8], row[10]) for row in result] == [case[2:] for case in cases]
    assert [row[6] for row in result] == [row["observed_at"] for row in observations]
    for *_, description, kind, message, has_remediation, remediation in result:
        assert (
            bool(description) == (kind != "exception")
            and bool(remediation) == has_remediation
        )
        assert bool(message) == bool(kind) and "example" not in (message or "")
    assert len({row[11] for row in result} - {None}) == 3
