"""Customer analytics keyed on encrypted identity documents.

The ``customer`` ID is ``<document type>:<document>``, with the document decrypted, padded and
trimmed. It is null if either part is missing, or if the document is blank or fails decryption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.subtotals import or_all
from trastienda.functions.text import has_content, normalize_text, fill_null, trim
from trastienda.functions.times import epoch_seconds, week_start
from trastienda.operators.graphs import connected_components
from trastienda.operators.joins import lookup_join, salted_lookup_join
from trastienda.operators.ordering import OrderedSlices
from trastienda.operators.projection import compute_once
from trastienda.sales.books import (
    LOAD_KEY,
    PURCHASE,
    RETURN,
    SALE_KEY,
    BuyerResolver,
    active_sales,
    get_sale_products,
    latest_sales,
    total,
)
from trastienda.sales.decryption import pad_document
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import PROFILES
from trastienda.workspace import materialize

CONTACT_FIELDS = ("email", "phone")

# Key set and code of the HMAC key used to generate customer tokens.
TOKEN_KEY = ("next", "C_TOKEN")


def build_buyer_resolver(decryptor: Decryptor, *contact_fields: str) -> BuyerResolver:
    """Build a resolver that decrypts the ``customer`` ID and the normalized ``contact_fields``."""
    encrypted_cols = {
        "document": "customer_document",
        **{name: f"customer_{name}" for name in contact_fields},
    }
    input_cols = ["customer_document_type", *encrypted_cols.values()]
    document = F.col("document")
    document_type = F.col("customer_document_type")
    customer_id = F.concat(
        document_type, F.lit(":"), trim(pad_document(document, document_type))
    )

    def decrypt_buyer(df: DataFrame) -> DataFrame:
        plaintexts = {
            name: decryptor.text(column) for name, column in encrypted_cols.items()
        }
        return compute_once(df, **plaintexts).select(
            *df.drop(*input_cols).columns,
            F.when(has_content(document), customer_id).alias("customer"),
            *(normalize_text(name).alias(name) for name in contact_fields),
        )

    return BuyerResolver(input_cols, decrypt_buyer)


def customers_by_load(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Return the ``customer`` recorded in each load of each sale."""
    return _decrypt_customers(df, decryptor, LOAD_KEY).drop("row_count")


def build_customer_profiles(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Aggregate active sales from all views into one record per customer, with their latest email."""
    sold_at = F.col("sale_date")
    email = F.col("email")
    latest_first = F.struct(sold_at.isNull(), -epoch_seconds(sold_at), email)
    return (
        active_sales(
            df,
            "sale_date",
            amount=True,
            buyers=build_buyer_resolver(decryptor, "email"),
        )
        .where(F.isnotnull("customer"))
        .groupBy("customer")
        .agg(
            *(
                F.count_if(F.col("view_name") == view).alias(f"sales_{view}")
                for view in PROFILES
            ),
            total("amount").alias("net_amount"),
            F.min(sold_at).alias("first_sale_date"),
            F.max(sold_at).alias("last_sale_date"),
            F.min(F.when(email.isNotNull(), latest_first))["email"].alias("email"),
        )
    )


def pseudonymize(df: DataFrame, keys: KeyRing) -> DataFrame:
    """Return one row per sale, with all PII columns replaced by a deterministic HMAC token."""
    header_cols = ["sale_date", "sale_store_code", "current_state"]
    token = keys.pseudonym(F.col("customer"), *TOKEN_KEY).alias("customer_token")
    sales_df = latest_sales(
        df, *header_cols, amount=True, buyers=build_buyer_resolver(Decryptor(keys))
    )
    masked_df = materialize(sales_df.select(*SALE_KEY, *header_cols, "amount", token))
    token_counts_df = masked_df.groupBy("customer_token").agg(
        F.count("*").alias("token_sales")
    )
    return salted_lookup_join(masked_df, token_counts_df, ["customer_token"]).select(
        *masked_df.columns, fill_null("token_sales", 0).alias("token_sales")
    )


def match_returns(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Match each returned product to the customer's most recent prior purchase of it, if any.

    Purchases and returns are sorted together per customer and product, so even a skewed key such
    as the walk-in customer placeholder costs a sort rather than a many-to-many join.
    """
    transaction_type = F.col("transaction_type")
    is_return = F.col("is_return")
    is_matchable_purchase = (
        (transaction_type == PURCHASE)
        & F.isnotnull("customer")
        & F.isnotnull("sale_date")
    )
    candidates_df = (
        active_sales(
            df, "transaction_type", "sale_date", buyers=build_buyer_resolver(decryptor)
        )
        .withColumn("is_return", transaction_type == RETURN)
        .where(is_return | is_matchable_purchase)
    )
    partition_cols = ["view_name", "customer", "sku_code"]
    order_cols = ["sale_date", "is_return", "internal_code"]
    purchase = F.when(~is_return, F.struct("internal_code", "sale_date"))
    returned_at = F.col("sale_date")
    purchased_at = F.col("purchase.sale_date")
    return (
        OrderedSlices.by(
            get_sale_products(candidates_df, df).select(*partition_cols, *order_cols),
            partition_cols,
            order_cols,
        )
        .with_preceding(latest={"purchase": purchase})
        .rows.where(is_return)
        .select(
            "view_name",
            F.col("internal_code").alias("return_code"),
            "sku_code",
            returned_at.alias("returned_at"),
            F.col("purchase.internal_code").alias("purchase_code"),
            purchased_at.alias("purchased_at"),
            F.datediff(returned_at.cast("date"), purchased_at.cast("date")).alias(
                "days_between"
            ),
        )
    )


def identity_clusters(
    df: DataFrame, decryptor: Decryptor, max_sharers: int = 10
) -> DataFrame:
    """Cluster customers linked by a shared email or phone number, directly or transitively.

    A contact shared by more than ``max_sharers`` customers is treated as a placeholder, such as a
    store's own phone number, and creates no links.
    """
    customers_df = _decrypt_customers(df, decryptor, SALE_KEY, CONTACT_FIELDS).where(
        F.isnotnull("customer")
    )
    contacts_df = materialize(
        customers_df.unpivot(
            "customer", list(CONTACT_FIELDS), "kind", "contact"
        ).distinct()
    )
    contact_key = ["kind", "contact"]
    non_null_contacts_df = contacts_df.where(F.isnotnull("contact"))
    shared_contacts_df = (
        non_null_contacts_df.groupBy(*contact_key)
        .agg(F.min("customer").alias("target"), F.count("*").alias("sharers"))
        .where(F.col("sharers").between(2, max_sharers))
    )
    edges_df = lookup_join(
        non_null_contacts_df, shared_contacts_df, contact_key, "inner"
    ).withColumnRenamed("customer", "source")
    clusters_df = connected_components(edges_df).withColumnRenamed("node", "customer")
    return (
        contacts_df.select("customer")
        .distinct()
        .join(clusters_df, "customer", "left")
        .select(
            "customer",
            F.coalesce("component", "customer").alias("cluster_id"),
            fill_null("component_size", 1).alias("cluster_size"),
        )
    )


def weekly_sketches(
    df: DataFrame, decryptor: Decryptor, precision: int = 14
) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of customers per view and week.

    Sketches contain no identity documents. The default precision uses 8 KB per sketch and has a
    relative error of about 0.8 percent.
    """
    with_week_df = df.where(F.isnotnull("sale_date")).withColumn(
        "sale_week", week_start(F.col("sale_date")).cast("string")
    )
    return (
        _decrypt_customers(with_week_df, decryptor, [*SALE_KEY, "sale_week"])
        .where(F.isnotnull("customer"))
        .groupBy("view_name", "sale_week")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_agg("customer", precision).alias("sketch"),
        )
    )


def distinct_customer_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers from stored sketches per view and week, with all totals."""
    return (
        sketches_df.cube("view_name", "sale_week")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select(
            or_all("view_name"), or_all("sale_week"), "row_count", "customer_estimate"
        )
    )


def _decrypt_customers(
    df: DataFrame,
    decryptor: Decryptor,
    group_cols: Sequence[str],
    contact_fields: Sequence[str] = (),
) -> DataFrame:
    """Return decrypted customers and row counts by ``group_cols``, which must include the sale key.

    The lines of a load usually share the same ciphertext, and decryption is much more expensive
    than grouping, so rows are grouped first to decrypt each ciphertext once.
    """
    resolver = build_buyer_resolver(decryptor, *contact_fields)
    return resolver.reveal(
        df.groupBy(*group_cols, *resolver.columns).agg(F.count("*").alias("row_count"))
    )
