"""Tests for object listings. All pages, including the malformed ones, are synthetic."""

from tests.support.rows import DAY, to_json_body, day, make_df, values
from trastienda.audits import listings
from trastienda.audits.jobs import run_inventory


def page(page_id, *items, on=DAY):
    entries = [{"name": item} if isinstance(item, str) else item for item in items]
    return page_id, "b", on, to_json_body({"items": entries})


def table(spark, *pages):
    return make_df(spark, "object_listings", pages)


def test_derives_folders_from_edge_case_object_names(spark):
    pages_df = table(
        spark, page(1, "/a", "a//b", "a/", "a-b/c", {"name": "top", "size": 5})
    )
    assert values(listings.summarize_listings(pages_df))[0][2:] == (
        1,
        0,
        5,
        5,
        3,
        "/a/a-b/",
    )
    assert values(listings.build_folder_tree(pages_df).drop("bucket_name")) == [
        ("", 0, 5, 1, 5),
        ("/", 1, 1, 1, 0),
        ("a-b/", 1, 1, 1, 0),
        ("a/", 1, 2, 1, 0),
        ("a//", 2, 1, 1, 0),
    ]


def test_first_objects_have_url_encoded_paths(spark):
    pages_df = table(spark, page(2, "a b/~*ñ", "later"), page(1, None, {}, "z", "z"))
    assert values(
        listings.get_first_objects(pages_df, 2), "object_no", "object_path"
    ) == [
        (1, "b/o/z"),
        (2, "b/o/a+b%2F%7E*%C3%B1"),
    ]


def test_diff_treats_malformed_listing_as_empty(spark):
    pages_df = table(
        spark,
        page(1, {"name": "x", "generation": 1}, {"name": "y", "generation": 1}),
        page(2, {"name": "x", "generation": 2}, "y", on=day(1)),
        (3, "b", day(2), None),
    )
    assert values(
        listings.diff_listings(pages_df), "listed_on", "object_name", "change_kind"
    ) == [
        (day(1), "x", "overwritten"),
        (day(2), "x", "removed"),
        (day(2), "y", "removed"),
    ]


def test_rerun_overwrites_inventory_and_quarantine_only_for_input_dates(
    spark, tmp_path
):
    initial_df = table(spark, page(1, "old"), (2, "b", DAY, "{"), (3, "b", day(1), "{"))
    run_inventory(initial_df, str(tmp_path))
    rerun_df = run_inventory(
        table(spark, page(2, {"name": "new", "updated": ""})), str(tmp_path)
    )
    assert values(rerun_df) == [
        ("b", DAY, "new", 1, "unknown", "unknown", "", "unknown")
    ]
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "page_id") == [3]
