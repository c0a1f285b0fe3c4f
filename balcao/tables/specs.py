"""Specifications of the bronze, silver and gold tables published by a refresh."""

from balcao.functions.labels import UNLISTED, UNLISTED_PRODUCT
from balcao.sources.exports import EXPORTS, Source
from balcao.storage.spec import TableSpec, month_partition_expr
from balcao.tables.glossary import AMOUNT, BAND_LIMITS, FLAG, QUOTE_LIMIT, TEXT, columns

# Lineage columns identifying the feed record that last wrote a row. Null for rows from a full export.
FEED_METADATA_COLUMNS = ("record_id", "received_at")


def _bronze(source: Source) -> TableSpec:
    column_specs = {
        field.name: (field.dataType, f"{field.name} as exported.")
        for field in source.schema
    }
    name = f"bronze_{source.name.removeprefix('raw_')}"
    return TableSpec(
        name, f"The export {source.name}, unchanged.", columns(**column_specs)
    )


BRONZE = {source: _bronze(source) for source in EXPORTS}

SILVER_PRODUCTS = TableSpec(
    "silver_products",
    "The clean catalog: one row per product.",
    columns(
        "product_id",
        "product_name",
        "category",
        "brand",
        "current_price",
        "created_at",
        "price_band",
        *FEED_METADATA_COLUMNS,
    ),
    key=("product_id",),
    bookkeeping=FEED_METADATA_COLUMNS,
)
SILVER_CUSTOMERS = TableSpec(
    "silver_customers",
    "The clean customer register: one row per customer.",
    columns(
        "customer_id",
        "original_name",
        "customer_name",
        "state",
        "state_name",
        "region",
        "country",
        "registered_at",
        *FEED_METADATA_COLUMNS,
    ),
    key=("customer_id",),
    bookkeeping=FEED_METADATA_COLUMNS,
)
SILVER_QUOTES = TableSpec(
    "silver_competitor_prices",
    "Each competitor's latest quote per product.",
    columns(
        "product_id",
        "competitor",
        "competitor_price",
        "collected_at",
        suspicious_price=(
            FLAG,
            "Whether the quote is implausibly far below our list price.",
            QUOTE_LIMIT,
        ),
    ),
    key=("product_id", "competitor"),
)
SILVER_SALES = TableSpec(
    "silver_sales",
    "The clean sales: one row per sale. Doubtful sales are flagged and kept, because their revenue is real.",
    columns(
        "sale_id",
        "sold_at",
        "sale_date",
        "hour",
        "weekday_num",
        "weekday",
        "customer_id",
        "product_id",
        "channel",
        "quantity",
        "unit_price",
        "suspicious_price",
        "revenue",
        "product_listed",
        "sold_before_listing",
        "sold_after_listing",
        *FEED_METADATA_COLUMNS,
    ),
    key=("sale_id",),
    partition_by="sale_date",
    cluster_by=("sold_at",),
    bookkeeping=FEED_METADATA_COLUMNS,
)
SILVER = (SILVER_PRODUCTS, SILVER_CUSTOMERS, SILVER_QUOTES, SILVER_SALES)

_PLACEHOLDER_COLUMNS = {
    "product_name": (
        TEXT,
        f"Product name, or '{UNLISTED_PRODUCT}' if the catalog has none.",
    ),
    "category": (
        TEXT,
        f"Product category, or '{UNLISTED_PRODUCT}' if the catalog has none.",
    ),
    "brand": (TEXT, f"Product brand, or '{UNLISTED}' if the catalog has none."),
    "price_band": (
        TEXT,
        f"Band of the list price: PREMIUM, MEDIO, BASICO, or else '{UNLISTED}'.",
        BAND_LIMITS,
    ),
}

GOLD_CUSTOMER_SEGMENTS = TableSpec(
    "gold_customer_segments",
    "Every registered customer, buyer or not, with revenue, segment and rank.",
    columns(
        "customer_id",
        "customer_name",
        "state",
        "state_name",
        "region",
        "sale_count",
        "revenue",
        "avg_ticket",
        "first_purchase",
        "last_purchase",
        "segment",
        "revenue_rank",
        avg_ticket=(AMOUNT, "Revenue per sale; 0 for a customer without sales."),
    ),
    key=("customer_id",),
    cluster_by=("segment", "region"),
)
GOLD_SALES_DETAIL = TableSpec(
    "gold_sales_detail",
    "One row per sale with its calendar, product and customer attributes. Those of an unregistered buyer are null.",
    columns(
        "sale_id",
        "sold_at",
        "sale_date",
        "weekday",
        "weekday_num",
        "hour",
        "channel",
        "product_id",
        "product_name",
        "category",
        "brand",
        "price_band",
        "customer_id",
        "customer_name",
        "state",
        "region",
        "segment",
        "quantity",
        "unit_price",
        "revenue",
        "product_listed",
        "sold_before_listing",
        **_PLACEHOLDER_COLUMNS,
    ),
    key=("sale_id",),
    partition_by="sale_date",
    cluster_by=("product_id",),
)
GOLD_DAILY_SALES = TableSpec(
    "gold_daily_sales",
    "Sales totals per day and channel. Days without sales have no row.",
    columns(
        "sale_date",
        "channel",
        "sale_count",
        "units",
        "revenue",
        "avg_ticket",
        "suspicious_revenue",
    ),
    key=("sale_date", "channel"),
    partition_by="sale_date",
    tiny_partitions=True,
    cluster_by=("channel",),
)
GOLD_HOURLY_SALES = TableSpec(
    "gold_hourly_sales",
    "Sales totals and different buyers per day, hour and channel.",
    columns(
        "sale_date",
        "weekday",
        "weekday_num",
        "hour",
        "channel",
        "sale_count",
        "units",
        "revenue",
        "unique_customers",
    ),
    key=("sale_date", "hour", "channel"),
    partition_by=month_partition_expr("sale_date"),
)
GOLD_CUSTOMER_SALES = TableSpec(
    "gold_customer_sales",
    "Purchase totals and location of every registered customer, buyer or not.",
    columns(
        "customer_id",
        "customer_name",
        "state",
        "region",
        "sale_count",
        "units",
        "revenue",
        "avg_ticket",
        "first_purchase",
        "last_purchase",
    ),
    key=("customer_id",),
    cluster_by=("region", "state"),
)
GOLD_CATALOG_SALES = TableSpec(
    "gold_catalog_sales",
    "Sales of every catalog product, sold or not. Sales of products outside the catalog are left out.",
    columns(
        "product_id",
        "product_name",
        "category",
        "brand",
        "sale_count",
        "units",
        "revenue",
        "avg_price",
        "avg_ticket",
    ),
    key=("product_id",),
    cluster_by=("category", "brand"),
)
GOLD_PRODUCT_RANKING = TableSpec(
    "gold_product_ranking",
    "Every sold product, listed or not, ranked by revenue overall and within its category.",
    columns(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price_band",
        "product_listed",
        "sale_count",
        "units",
        "revenue",
        "avg_ticket",
        "revenue_rank",
        "category_rank",
        **_PLACEHOLDER_COLUMNS,
    ),
    key=("product_id",),
)
GOLD_PRICE_POSITION = TableSpec(
    "gold_price_position",
    "Our price against the competitors' latest quotes, for every catalog product that has one.",
    columns(
        "product_id",
        "product_name",
        "category",
        "brand",
        "our_price",
        "competitor_avg",
        "competitor_min",
        "competitor_max",
        "competitor_count",
        "gap_vs_avg_pct",
        "gap_vs_min_pct",
        "price_class",
        "has_suspicious_quote",
        "revenue",
        "units",
    ),
    key=("product_id",),
)
GOLD = (
    GOLD_CUSTOMER_SEGMENTS,
    GOLD_SALES_DETAIL,
    GOLD_DAILY_SALES,
    GOLD_HOURLY_SALES,
    GOLD_CUSTOMER_SALES,
    GOLD_CATALOG_SALES,
    GOLD_PRODUCT_RANKING,
    GOLD_PRICE_POSITION,
)
