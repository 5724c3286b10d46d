"""Parse and analyze exported bucket listings.

A *listing* is the set of pages with the same bucket and date. Its *objects* are the named entries
of its valid pages, deduplicated by name, keeping the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.naming import alias_columns
from trastienda.functions.subtotals import fill_unknown
from trastienda.functions.text import join_in_order, fill_null, parse_unsigned_int
from trastienda.operators.documents import explode_page_entries, with_parsed_document
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import numbered
from trastienda.operators.picking import first_per_key, top_n_per_key
from trastienda.operators.snapshots import snapshot_date_pairs
from trastienda.workspace import materialize

LISTING_KEY = ["bucket_name", "listed_on"]
LISTING_ORDER = ["page_id", "place"]

# Maps each object metadata column to its source field in the listing entry.
OBJECT_FIELDS = {
    "size_text": "size",
    "content_type": "contentType",
    "updated": "updated",
    "generation": "generation",
}
_PAGE_SCHEMA = (
    "items array<struct<"
    "name string, size string, contentType string, updated string, generation string>>"
)


def parse_pages(listings: DataFrame) -> DataFrame:
    """Parse each page into a ``document`` column, which is null if the page is malformed."""
    return with_parsed_document(listings, _PAGE_SCHEMA).drop("is_json_null")


def explode_objects(pages: DataFrame, **fields: Column) -> DataFrame:
    """Explode parsed pages to one row per object, with its position and ``fields`` of its ``entry``."""
    entries = (
        explode_page_entries(pages, "items", *LISTING_KEY, "page_id")
        .select(
            *LISTING_KEY,
            F.col("entry.name").alias("object_name"),
            *LISTING_ORDER,
            *alias_columns(fields),
        )
        .where(F.isnotnull("object_name"))
    )
    return first_per_key(entries, [*LISTING_KEY, "object_name"], LISTING_ORDER)


def entry_size_bytes() -> Column:
    """Parse an entry's size as an unsigned integer, defaulting to 0 if it is missing or invalid."""
    return fill_null(parse_unsigned_int(F.col("entry.size"), 15), 0)


def get_latest_objects(listings: DataFrame) -> DataFrame:
    """Return the objects in each bucket's latest listing, with their size in ``bytes``."""
    latest_dates = listings.groupBy("bucket_name").agg(
        F.max("listed_on").alias("listed_on")
    )
    return explode_objects(
        parse_pages(lookup_join(listings, latest_dates, LISTING_KEY, "inner")),
        bytes=entry_size_bytes(),
    )


def build_inventory(pages: DataFrame) -> DataFrame:
    """Return all objects in the parsed pages, numbered in listing order. Missing metadata is 'unknown'."""
    fields = {
        name: fill_unknown(f"entry.{field}") for name, field in OBJECT_FIELDS.items()
    }
    numbered_objects = numbered(
        explode_objects(pages, **fields), LISTING_KEY, LISTING_ORDER, "object_no"
    )
    return numbered_objects.select(
        *LISTING_KEY, "object_name", "object_no", *OBJECT_FIELDS
    )


def summarize_listings(listings: DataFrame) -> DataFrame:
    """Summarize the pages, objects, bytes and top-level folders per listing, including empty ones."""
    pages = materialize(parse_pages(listings).drop("body"))
    page_counts = (
        pages.select(*LISTING_KEY, "page_id", F.isnull("document").alias("unreadable"))
        .distinct()
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("unreadable").alias("unreadable_pages"),
        )
    )
    object_name = F.col("object_name")
    top_folder = F.when(
        object_name.contains("/"), F.substring_index(object_name, "/", 1)
    )
    object_stats = (
        explode_objects(pages, bytes=entry_size_bytes())
        .groupBy(*LISTING_KEY, top_folder.alias("folder"))
        .agg(F.count("*").alias("objects"), F.sum("bytes").alias("bytes"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
            F.count("folder").alias("folder_count"),
            join_in_order(F.concat("folder", F.lit("/")), "folder", "").alias(
                "folders"
            ),
        )
    )
    return page_counts.join(object_stats, LISTING_KEY, "left").fillna(0).fillna("")


def get_first_objects(listings: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` objects of each listing, with the path to cite as evidence."""
    first_objects = top_n_per_key(
        explode_objects(parse_pages(listings)),
        LISTING_KEY,
        LISTING_ORDER,
        count,
        "object_no",
    )
    path = F.concat("bucket_name", F.lit("/o/"), F.url_encode("object_name"))
    return first_objects.select(
        *LISTING_KEY, "object_no", "object_name", path.alias("object_path")
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the objects added, removed or overwritten since each bucket's previous listing."""
    entries = explode_page_entries(
        parse_pages(listings), "items", *LISTING_KEY, "page_id"
    ).select(
        *LISTING_KEY,
        F.col("entry.name").alias("object_name"),
        F.struct(
            *LISTING_ORDER, entry_size_bytes().alias("bytes"), "entry.generation"
        ).alias("seen"),
    )
    date_pairs = snapshot_date_pairs(listings, ["bucket_name"], "listed_on")
    is_later = F.col("is_later")
    before = F.col("before")
    after = F.col("after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before["generation"] != after["generation"], "overwritten")
    )
    return (
        lookup_join(
            entries.where(F.isnotnull("object_name")), date_pairs, LISTING_KEY, "inner"
        )
        .groupBy("bucket_name", "later_date", "object_name", "earlier_date")
        .agg(
            F.min(F.when(~is_later, F.col("seen"))).alias("before"),
            F.min(F.when(is_later, F.col("seen"))).alias("after"),
        )
        .where(change_kind.isNotNull())
        .select(
            "bucket_name",
            F.col("later_date").alias("listed_on"),
            "object_name",
            F.col("earlier_date").alias("previous_on"),
            change_kind.alias("change_kind"),
            before["bytes"].alias("bytes_before"),
            after["bytes"].alias("bytes_after"),
        )
    )


def build_folder_tree(listings: DataFrame) -> DataFrame:
    """Roll up object counts and bytes for folders at every depth of each bucket's latest listing.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    folder_path = F.col("folder_path")
    depth = F.col("depth")

    def get_depth(path: Column | str) -> Column:
        return F.size(F.split(path, "/")) - 1

    def get_prefix(path: Column | str, level: Column) -> Column:
        return F.array_join(
            F.array_append(F.slice(F.split(path, "/"), 1, level), ""), "/"
        )

    parent_folder = get_prefix("object_name", get_depth("object_name"))
    is_direct_parent = depth == get_depth(folder_path)
    return (
        get_latest_objects(listings)
        .groupBy("bucket_name", parent_folder.alias("folder_path"))
        .agg(F.count("*").alias("objects"), F.sum("bytes").alias("bytes"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), get_depth(folder_path))))
        .withColumn("direct", F.when(is_direct_parent, F.col("objects")).otherwise(0))
        .groupBy(
            "bucket_name", get_prefix(folder_path, depth).alias("folder_path"), depth
        )
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("direct").alias("direct_objects"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
