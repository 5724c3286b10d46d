"""Test customer analytics. All document numbers, contacts and corrupt values are synthetic."""

import pytest

from tests.support.rows import NOON, at_minute, values
from tests.support.sales import make_key_ring, make_sales_row, make_sales_df
from trastienda.sales import customers
from trastienda.sales.keys import Decryptor

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def decryptor(spark):
    return Decryptor(make_key_ring(spark))


def make_sale(code, document, view_name="a", **columns):
    return make_sales_row(code, view_name, customer_document=document, **columns)


ANONYMOUS_SALES = [
    make_sale("blank", " "),
    make_sale("damaged", b"damaged"),
    make_sale("untyped", "7", customer_document_type=None),
]


def test_profile_merges_views_and_uses_latest_valid_email(spark, decryptor):
    rows = [
        make_sale("undated", "7", sale_date=None, customer_email="a@x"),
        make_sale("tie 1", "00000007", "b", customer_email=" C@X "),
        make_sale("tie 2", " 7", customer_email="d@x"),
        make_sale("no e-mail", "07", sale_date=at_minute(1), customer_email=b"damaged"),
        make_sale(
            "annulled",
            "7",
            sale_date=at_minute(2),
            customer_email="e@x",
            current_state="ANULADO",
        ),
    ]
    profiles_df = customers.build_customer_profiles(
        make_sales_df(spark, rows * 2 + ANONYMOUS_SALES), decryptor
    )
    assert values(profiles_df) == [
        ("DNI:00000007", 3, 1, 40, NOON, at_minute(1), "c@x")
    ]


def test_tokens_depend_only_on_customer_identity(spark):
    rows = [
        make_sale("one", "7"),
        make_sale("two", "007", "b"),
        make_sale("ce", "7", customer_document_type="CE"),
    ]
    pseudonymized_df = customers.pseudonymize(
        make_sales_df(spark, rows + ANONYMOUS_SALES), make_key_ring(spark)
    )
    tokens = dict(values(pseudonymized_df, "internal_code", "customer_token"))
    assert tokens["one"] == tokens["two"] != tokens["ce"]
    assert values(pseudonymized_df, "token_sales") == [0, 0, 0, 1, 2, 2]


def test_return_matches_latest_purchase_as_of_return_time(
    spark, decryptor, like_a_cluster
):
    def make_return(code, document, **columns):
        return make_sale(code, document, transaction_type="DEVOLUCION", **columns)

    rows = [
        make_sale("eve", "7", sale_date=at_minute(-MINUTES_PER_DAY / 2 - 1)),
        make_sale("tie 1", "7"),
        make_sale("tie 2", "7"),
        make_sale("after", "7", sale_date=at_minute(1)),
        make_return("at noon", "7"),
        make_return("earlier", "7", sale_date=at_minute(-1)),
        make_return("nobody's", None),
        make_return("other view", "7", view_name="b"),
        make_return("undated", "7", sale_date=None),
    ]
    matches_df = customers.match_returns(
        make_sales_df(spark, rows + ANONYMOUS_SALES), decryptor
    )
    assert values(matches_df, "return_code", "purchase_code", "days_between") == [
        ("at noon", "tie 2", 0),
        ("earlier", "eve", 1),
        *((code, None, None) for code in ("nobody's", "other view", "undated")),
    ]


def test_clusters_link_transitively_and_ignore_placeholder_contacts(spark, decryptor):
    contacts = [("A@x", None), ("a@x ", "555"), (None, "555"), ("555", " "), ("", " ")]
    contacts += [("store@x", None)] * 3
    rows = [
        make_sale(str(index), str(index), customer_email=email, customer_phone=phone)
        for index, (email, phone) in enumerate(contacts)
    ]
    clusters_df = customers.identity_clusters(
        make_sales_df(spark, rows), decryptor, max_sharers=2
    )
    assert [(cluster[-1], size) for _, cluster, size in values(clusters_df)] == [
        *[("0", 3)] * 3,
        *((digit, 1) for digit in "34567"),
    ]


def test_distinct_estimates_count_customer_once_in_totals(spark, decryptor):
    rows = [
        make_sale("s", "7"),
        make_sale("s", "7"),
        make_sale("t", "07", "b", sale_date=at_minute(-MINUTES_PER_DAY)),
    ]
    sketches_df = customers.weekly_sketches(
        make_sales_df(spark, rows + ANONYMOUS_SALES), decryptor
    )
    estimates_df = customers.distinct_customer_estimates(sketches_df)
    assert values(estimates_df.where("view_name = 'ALL'")) == [
        ("ALL", "2025-04-28", 1, 1),
        ("ALL", "2025-05-05", 2, 1),
        ("ALL", "ALL", 3, 1),
    ]
