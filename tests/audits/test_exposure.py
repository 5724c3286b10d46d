from tests.support.rows import (
    DAY,
    to_json_body,
    day,
    make_df,
    at_minute,
    make_observation,
    values,
)
from tests.support.sales import make_key_ring, make_sales_row, make_sales_df
from trastienda.audits import exposure
from trastienda.sales.keys import Decryptor

# Synthetic order IDs for testing.
ORDER = "1111111111111-01"
OTHER_ORDER = "2222222222222-02"


def test_only_failed_check_closes_exposure_period(spark, like_a_cluster):
    outcomes = [False, True, "error", True, False, False, True]
    rows = [
        make_observation(
            n,
            "VULN-001",
            has_payload=outcome is True,
            error_text="" if outcome == "error" else None,
        )
        for n, outcome in enumerate(outcomes)
    ]
    periods_df = exposure.compute_exposure_periods(
        make_df(spark, "audit_observations", rows * 2)
    )
    assert values(periods_df.drop("bucket_name", "test_id")) == [
        (1, at_minute(1), at_minute(3), at_minute(4), 2, 180),
        (2, at_minute(6), at_minute(6), None, 1, None),
    ]


def test_exposed_sales_match_only_first_full_order_id_in_readable_buckets(spark):
    def make_page(page_id, bucket, listed_on, *names):
        return (
            page_id,
            bucket,
            listed_on,
            to_json_body({"items": [{"name": name} for name in names]}),
        )

    pages = [
        make_page(
            1, "b", DAY, f"{ORDER}.pdf", f"0{OTHER_ORDER}", f"{OTHER_ORDER}0/{ORDER}"
        ),
        make_page(2, "b", day(1), f"{ORDER}.pdf", f"{ORDER}_{OTHER_ORDER}"),
        make_page(3, "locked", day(-1), ORDER, OTHER_ORDER),
    ]
    observations = [make_observation(1, "FSA-001"), make_observation(2, "FSA-003")]
    sales_rows = [
        make_sales_row("s", order_id=ORDER, customer_document="7"),
        make_sales_row(
            "s", order_id=ORDER, customer_document="1", partition_date=day(-1)
        ),
        make_sales_row("t", order_id=OTHER_ORDER),
    ]
    exposed_df = exposure.find_exposed_sales(
        make_df(spark, "audit_observations", observations),
        make_df(spark, "object_listings", pages),
        make_sales_df(spark, sales_rows),
        Decryptor(make_key_ring(spark)),
    )
    assert values(exposed_df) == [("a", "s", ORDER, "DNI:00000007", 3, 1, DAY)]
