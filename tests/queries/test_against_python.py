"""Compare queries that decrypt or approximate with brute-force Python reference implementations."""

import hmac
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support.aes_gcm import unseal
from tests.support.rows import DAY, assert_same_rows, read_part_files
from tests.support.sales import (
    KEY_CODES,
    ENCRYPTED_COLUMNS,
    sum_amounts,
    group_by_key,
    plain_rows,
    plain_sales,
    sample_keys,
    min_non_null,
    trim_text,
)
from trastienda.plans import audits, calls, sales, streams
from trastienda.plans.sql import equivalent_sql
from trastienda.sales.keysets import list_keys
from trastienda.sources.schemas import SALES_COLUMNS


def expected_extract_rows(sample, view_name, load_date=None):
    columns = [
        name for name in SALES_COLUMNS if view_name == "a" or name != "source_system"
    ]
    return {
        tuple(row[name] for name in columns)
        for row in plain_rows(sample)
        if row["view_name"] == view_name and load_date in (None, row["partition_date"])
    }


def group_by_view_and_load_date(sample):
    return group_by_key(
        plain_rows(sample), lambda row: (row["view_name"], row["partition_date"])
    )


def is_sound(row):
    return set(row["verdicts"].values()) <= {"null", "good"}


def test_sales_extract_with_per_row_aad(spark, sample):
    assert_same_rows(
        sales.sales_extract_row_aad(spark, sample),
        expected_extract_rows(sample, "a", DAY),
    )


def test_sales_extract_with_constant_aad(spark, sample):
    assert_same_rows(
        sales.sales_extract_const_aad(spark, sample),
        expected_extract_rows(sample, "b", DAY),
    )


def test_erase_lapsed_customers(spark, sample):
    rows = plain_rows(sample)
    active_customers = {
        row["customer"] for row in rows if row["partition_date"] >= DAY
    } - {None}
    retained_sales = {
        (row["view_name"], row["internal_code"])
        for row in rows
        if row["partition_date"] >= DAY or row["customer"] in active_customers
    }
    columns = ["partition_date", "internal_code", "sku_code", "quantity", "price"]
    expected = [
        (
            view,
            *map(row.get, columns),
            *(None if erased else row[name] for name in ENCRYPTED_COLUMNS),
            erased,
        )
        for view in "ab"
        for row in pq.read_table(f"{sample}/sales_view_{view}.parquet").to_pylist()
        for erased in [(view, row["internal_code"]) not in retained_sales]
    ]
    assert_same_rows(sales.erase_lapsed_customers(spark, sample), expected)


def test_streaming_sales_extract(spark, sample):
    assert_same_rows(
        streams.stream_sales_extract(spark, sample), expected_extract_rows(sample, "a")
    )


def test_preview(spark, sample, tmp_path):
    def format_cell(value):
        text = str(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )
        return (
            "NULL" if value is None else text if len(text) <= 30 else text[:27] + "..."
        )

    sale_date_index = list(SALES_COLUMNS).index("sale_date")
    lines = sorted(
        (
            datetime.max - (row[sale_date_index] or datetime.min),
            trim_text("\t".join(map(format_cell, row))),
        )
        for row in expected_extract_rows(sample, "a", DAY)
    )
    expected = ["\t".join(SALES_COLUMNS), "-" * 80, *(text for _, text in lines[:10])]
    actual = sales.preview_latest_sales(spark, sample, str(tmp_path))
    assert_same_rows(actual, enumerate(expected, 1))
    assert read_part_files(next(tmp_path.glob("preview_a_*/text"))) == [
        "\n".join(expected) + "\n"
    ]


def test_backfill(spark, sample):
    expected = []
    for key, rows in group_by_view_and_load_date(sample).items():
        valid_rows = list(filter(is_sound, rows))
        written_rows = {
            tuple(row[name] for name in SALES_COLUMNS): row for row in valid_rows
        }.values()
        documents = {row["customer_document"] for row in written_rows} - {None}
        counts = (
            len(rows),
            len(rows) - len(valid_rows),
            len(written_rows),
            len(documents),
        )
        expected.append((*key, *counts, sum_amounts(written_rows)))
    assert_same_rows(sales.backfill_sales_extracts(spark, sample), expected)


def test_decryption_audit(spark, sample):
    expected = []
    for (key, rows), name in product(
        group_by_view_and_load_date(sample).items(), ENCRYPTED_COLUMNS
    ):
        counts = Counter(row["verdicts"][name] for row in rows)
        expected.append(
            (
                *key,
                name,
                counts["null"],
                counts["failed"],
                counts["not_text"],
                counts["good"],
            )
        )
    assert_same_rows(sales.audit_sales_decryption(spark, sample), expected)


def test_key_rotation(spark, sample):
    rotated_df = sales.rotate_column_keys(spark, sample)
    keys = sample_keys(sample)
    columns = ("view_name", "partition_date", "internal_code", "sku_code")
    valid_rows = filter(is_sound, plain_rows(sample))
    expected = [(*(row[name] for name in columns), *row["raw"]) for row in valid_rows]
    assert_same_rows(rotated_df.drop("new_document"), expected)

    encrypted_rows = rotated_df.where("customer_document IS NOT NULL").collect()
    assert len({row.new_document[:12] for row in encrypted_rows}) == len(encrypted_rows)
    for row in encrypted_rows:
        decrypt_args = row.internal_code, row.new_document
        assert (
            unseal(keys["next", "C_ID"], *decrypt_args)
            == row.customer_document.encode()
        )
        assert unseal(keys["a", "C_ID"], *decrypt_args) is None


def test_pseudonymization(spark, sample):
    secret = sample_keys(sample)["next", "C_TOKEN"]
    columns = (
        "view_name",
        "internal_code",
        "sale_date",
        "sale_store_code",
        "current_state",
    )
    expected = []
    for customer, group in group_by_key(
        plain_sales(sample), lambda sale: sale["customer"]
    ).items():
        token = customer and hmac.new(secret, customer.encode(), "sha256").hexdigest()
        for sale in group:
            sale_fields = (sale[name] for name in columns)
            expected.append(
                (
                    *sale_fields,
                    sum_amounts(sale.lines),
                    token,
                    len(group) if token else 0,
                )
            )
    assert_same_rows(sales.pseudonymize_sales(spark, sample), expected)


def test_customer_profiles(spark, sample):
    active_sales = (
        sale for sale in plain_sales(sample) if sale.is_live() and sale["customer"]
    )
    expected = []
    for customer, group in group_by_key(
        active_sales, lambda sale: sale["customer"]
    ).items():
        view_counts = Counter(sale["view_name"] for sale in group)
        dates = [sale["sale_date"] for sale in group if sale["sale_date"]] or [None]
        email_sales_by_date = group_by_key(
            (sale for sale in group if sale["email"]),
            lambda s: s["sale_date"] or datetime.min,
        )
        email = min_non_null(
            sale["email"]
            for sale in email_sales_by_date[max(email_sales_by_date, default=None)]
        )
        amount = sum(sum_amounts(sale.lines) for sale in group)
        expected.append(
            (
                customer,
                view_counts["a"],
                view_counts["b"],
                amount,
                min(dates),
                max(dates),
                email,
            )
        )
    assert_same_rows(sales.customer_profiles(spark, sample), expected)


def test_returns_are_matched_to_purchases(spark, sample):
    purchases_by_customer = group_by_key(
        (
            s
            for s in plain_sales(sample)
            if s.is_live("VENTA") and s["customer"] and s["sale_date"]
        ),
        lambda sale: (sale["view_name"], sale["customer"]),
    )
    expected = []
    for sale in (sale for sale in plain_sales(sample) if sale.is_live("DEVOLUCION")):
        view_name, returned_at = sale["view_name"], sale["sale_date"]
        for sku in sale.products:
            prior_purchases = [
                (purchase["sale_date"], purchase["internal_code"])
                for purchase in purchases_by_customer[view_name, sale["customer"]]
                if sku in purchase.products
                and returned_at
                and purchase["sale_date"] <= returned_at
            ]
            purchased_at, purchase_code = max(prior_purchases, default=(None, None))
            days_between = (
                purchased_at and (returned_at.date() - purchased_at.date()).days
            )
            return_fields = view_name, sale["internal_code"], sku, returned_at
            expected.append((*return_fields, purchase_code, purchased_at, days_between))
    assert_same_rows(sales.match_returns_to_purchases(spark, sample), expected)


def test_identity_clusters(spark, sample):
    rows = [row for row in plain_rows(sample) if row["customer"]]
    clusters = {row["customer"]: {row["customer"]} for row in rows}
    for field in ("email", "phone"):
        for contact, group in group_by_key(
            rows, lambda row, field=field: row[field]
        ).items():
            linked_customers = {row["customer"] for row in group}
            if contact and len(linked_customers) <= 10:
                merged = set().union(
                    *(clusters[customer] for customer in linked_customers)
                )
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (customer, min(cluster), len(cluster)) for customer, cluster in clusters.items()
    ]
    assert_same_rows(sales.customer_identity_clusters(spark, sample), expected)


def test_distinct_customer_estimates(spark, sample):
    customers_by_group = {}
    for row in plain_rows(sample):
        if row["customer"] and row["sale_date"]:
            week_start = row["sale_date"].date() - timedelta(
                days=row["sale_date"].weekday()
            )
            for key in product((row["view_name"], "ALL"), (str(week_start), "ALL")):
                customers_by_group.setdefault(key, []).append(row["customer"])
    estimates = sales.approx_distinct_customers(spark, sample).collect()
    assert sorted(row[:2] for row in estimates) == sorted(customers_by_group)
    for row in estimates:
        assert row.row_count == len(customers_by_group[row[:2]])
        assert row.customer_estimate == pytest.approx(
            len(set(customers_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_latency_estimates(spark, sample):
    latencies_by_group = {}
    for service in ("order", "payment", "user"):
        for call in pq.read_table(f"{sample}/{service}_responses.parquet").to_pylist():
            if call["elapsed_ms"] is not None:
                daily_latencies = latencies_by_group.setdefault(
                    (service, call["fetched_at"].date()), {}
                )
                daily_latencies[call["response_id"]] = call["elapsed_ms"]
    estimates = calls.approx_lookup_latency(spark, sample).collect()
    assert sorted(row[:2] for row in estimates) == sorted(latencies_by_group)
    for row in estimates:
        latencies = sorted(latencies_by_group[row[:2]].values())
        count = len(latencies)
        assert row[2:5] == (
            count,
            sum(latency >= 30_000 for latency in latencies),
            latencies[-1],
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[5:]):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_exposed_order_files(spark, sample, duck):
    findings = duck.execute(equivalent_sql("classify_audit_checks")).fetchall()
    readable_buckets = {
        row[2] for row in findings if row[3:5] == ("FSA-003", "SUCCESS")
    }
    files_by_order = {}
    for bucket, listed_on, name, *_ in duck.execute(
        equivalent_sql("object_inventory")
    ).fetchall():
        order_id_match = re.search(r"(?<![0-9])[0-9]{13}-[0-9]{2}(?![0-9])", name)
        if order_id_match and bucket in readable_buckets:
            files_by_order.setdefault(order_id_match[0], []).append(
                (bucket, name, listed_on)
            )
    expected = []
    for sale in (
        sale for sale in plain_sales(sample) if sale["order_id"] in files_by_order
    ):
        buckets, names, dates = zip(*files_by_order[sale["order_id"]])
        sale_fields = (
            sale[name]
            for name in ("view_name", "internal_code", "order_id", "customer")
        )
        expected.append(
            (*sale_fields, len(set(zip(buckets, names))), len(set(buckets)), min(dates))
        )
    assert_same_rows(audits.exposed_order_files(spark, sample), expected)


def test_text_report_sections(spark, sample, duck):
    labels = {"FSA-001": "1", "FSA-005": "2", "FSA-003": "3", "FSA-004": "4"}
    findings = sorted(duck.execute(equivalent_sql("classify_audit_checks")).fetchall())
    findings_by_run = group_by_key(
        (row for row in findings if row[3].startswith("FSA")), lambda row: row[1:3]
    )
    reports = audits.audit_text_report(spark, sample).collect()
    assert sorted(report[:2] for report in reports) == sorted(findings_by_run)
    for report in reports:
        run_findings, text = findings_by_run[report[:2]], report.report_text
        sections = [
            (labels[row[3]], row[4]) for row in run_findings if row[3] in labels
        ]
        assert report.compromised == (
            "SÍ" if any(row[4] == "SUCCESS" for row in run_findings) else "NO"
        )
        assert report.section_labels == ",".join(label for label, _ in sections)
        assert report.section_statuses == ",".join(status for _, status in sections)
        assert (
            re.findall(r"(?m)^(\d)\. .+\n   Estado: (\w+)\n   Resultado: .", text)
            == sections
        )


def test_warehouse_export_decryption_and_key_usage(spark, sample):
    keysets = {
        (row["key_set"], row["code"]): list_keys(row["keyset_bytes"])
        for row in pq.read_table(f"{sample}/warehouse_keysets.parquet").to_pylist()
    }
    decrypted_counts, locked_counts, emails = Counter(), Counter(), set()
    for view_name in "ab":
        rows = pq.read_table(
            f"{sample}/warehouse_sales_{view_name}.parquet"
        ).to_pylist()
        for row, (column, code) in product(
            rows, zip(ENCRYPTED_COLUMNS, KEY_CODES[view_name])
        ):
            aad, ciphertext = row["internal_code"] if view_name == "a" else "1", row[
                column
            ] or b""
            matching_keys = [
                key
                for key in keysets[view_name, code]
                if ciphertext.startswith(key.prefix)
            ]
            enabled_keys = (key for key in matching_keys if key.secret)
            attempts = {
                key: unseal(key.secret, aad, ciphertext[len(key.prefix) :])
                for key in enabled_keys
            }
            plaintexts = {
                key: text for key, text in attempts.items() if text is not None
            }
            decrypted_counts.update((view_name, code, key.key_id) for key in plaintexts)
            disabled_keys = (
                key
                for key in matching_keys
                if key.prefix and not key.secret and not plaintexts
            )
            locked_counts.update((view_name, code, key.key_id) for key in disabled_keys)
            if column == "customer_email":
                emails |= {(row["internal_code"], text) for text in plaintexts.values()}

    all_keys = [(*name, key.key_id) for name, keys in keysets.items() for key in keys]
    usage_df = sales.plan_key_retirement(spark, sample)
    assert_same_rows(
        usage_df.select("key_set", "code", "key_id", "opened_values", "locked_values"),
        [(*key, decrypted_counts[key], locked_counts[key]) for key in all_keys],
    )
    decrypted_df = sales.decrypt_warehouse_exports(spark, sample)
    assert_same_rows(
        decrypted_df.select("internal_code", "customer_email").dropna().distinct(),
        [
            (code, email.decode())
            for code, email in emails
            if "\ufffd" not in email.decode(errors="replace")
        ],
    )
