"""Transformations that build the gold marts from the silver tables.

Sales are aggregated by key before being joined to a dimension. Spark partially aggregates before the shuffle, so a
high-volume customer or product causes no skew, and the join is one-to-one. Only the sales detail joins individual
sales. For storage, that join is grouped by date range. For reports, which read few columns, each dimension is joined
in turn with hot keys salted. Hot keys are detected from ``like`` when it is provided.
"""

from pyspark.sql import DataFrame

from balcao.functions import labels, money
from balcao.functions.calendar import weekday_name
from balcao.functions.expressions import named, quoted, with_columns
from balcao.functions.measures import measures
from balcao.operators.dedupe import count_row_occurrences
from balcao.operators.joins import (
    KeyFilter,
    colocated_lookups,
    null_safe_join,
    salted_lookup,
)
from balcao.operators.ordered import rank_by
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.tables import silver

BUYER_COLUMNS = ("customer_id", "customer_name", "state", "region", "segment")

_PLACEHOLDER_EXPRS = {
    **{
        name: f"coalesce({name}, {quoted(labels.UNLISTED_PRODUCT)})"
        for name in ("product_name", "category")
    },
    **{
        name: f"coalesce({name}, {quoted(labels.UNLISTED)})"
        for name in ("brand", "price_band")
    },
}
_ADDITIVE_MEASURES = ("sale_count", "units", "revenue")


def sales_by_customer(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer, including unregistered customers."""
    return sales.groupBy("customer_id").agg(
        *measures(*_ADDITIVE_MEASURES, "avg_ticket", "first_purchase", "last_purchase")
    )


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product, including unlisted products."""
    return sales.groupBy("product_id").agg(
        *measures(*_ADDITIVE_MEASURES, "avg_ticket", "avg_price")
    )


def with_totals(dimension: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left join sales totals to a dimension. Rows without sales get 0 for additive measures and null for the rest."""
    return with_columns(
        dimension.join(totals, key, "left"),
        **{name: f"coalesce({name}, 0)" for name in _ADDITIVE_MEASURES},
    )


def with_product(
    sales: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the product's name, category, brand, price band and listing time. Null strings are filled with placeholders."""
    attributes = products.selectExpr("product_id", "created_at", *_PLACEHOLDER_EXPRS)
    return with_columns(
        salted_lookup(sales, attributes, "product_id", "sale_id", like=like),
        **_PLACEHOLDER_EXPRS,
    )


def with_customer(
    sales: DataFrame, segments: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the customer's name, state, region and segment. All are null for unregistered customers."""
    return salted_lookup(
        sales, segments.selectExpr(*BUYER_COLUMNS), "customer_id", "sale_id", like=like
    )


def detail_by_day(
    sales: DataFrame, products: DataFrame, segments: DataFrame
) -> DataFrame:
    """Enrich sales with listing flags and the ``with_product`` and ``with_customer`` columns, colocated by date."""
    flag_exprs = {
        name: name if name in sales.columns else sql
        for name, sql in silver.LISTING_FLAGS.items()
    }
    # A wider date range would replicate each customer row to fewer tasks, but split each day into more files.
    joined = colocated_lookups(
        sales,
        group="unix_date(date(sold_at)) DIV 14",
        spread="customer_id",
        row_id="sale_id",
        product_id=products.selectExpr("product_id", "created_at", *_PLACEHOLDER_EXPRS),
        customer_id=segments.selectExpr(*BUYER_COLUMNS),
    )
    # Recompute revenue and date parts after the join to keep them out of the shuffle.
    return with_columns(
        silver.add_derived_sales_columns(joined), **_PLACEHOLDER_EXPRS, **flag_exprs
    )


def relabel_sales_detail(
    detail: DataFrame, products: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Relabel and split the stored sales detail for these products and customers, without a shuffle.

    Return the rows whose current segment and price band were resolved, then the few rows that still need a join.
    Both keep the stored labels as ``former_segment`` and ``former_price_band``.
    """
    relabelled = detail.withColumnsRenamed(
        {"segment": "former_segment", "price_band": "former_price_band"}
    )
    relabelled = KeyFilter.tell_labels(relabelled, segments, "customer_id", "segment")
    relabelled = KeyFilter.tell_labels(relabelled, products, "product_id", "price_band")
    relabelled = with_columns(
        relabelled,
        segment="if(former_segment IS NULL, NULL, segment)",
        price_band=f"if(former_price_band = {quoted(labels.UNLISTED)}, former_price_band, price_band)",
    )
    is_resolved = (
        "price_band IS NOT NULL AND (segment IS NOT NULL OR former_segment IS NULL)"
    )
    return relabelled.filter(is_resolved), relabelled.filter(
        f"NOT ({is_resolved})"
    ).drop(*_PLACEHOLDER_EXPRS, *BUYER_COLUMNS[1:])


def customer_segments(
    customer_sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign customer segments. Customers without sales are kept as activation targets, with an ``avg_ticket`` of 0."""
    return with_columns(
        customer_sales,
        avg_ticket="coalesce(avg_ticket, 0)",
        segment=labels.customer_segment("revenue", policy),
    )


def rank_customers(segments: DataFrame) -> DataFrame:
    """Add each customer's ``revenue_rank``."""
    return rank_by(segments, "revenue", "customer_id", "revenue_rank")


def sold_products(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add catalog attributes to product totals. Unlisted products are kept under their own id, so no revenue is lost."""
    enriched = product_totals.drop("avg_price").join(
        products.drop("current_price"), "product_id", "left"
    )
    return with_columns(
        enriched, **_PLACEHOLDER_EXPRS, product_listed="created_at IS NOT NULL"
    ).drop("created_at")


def with_price_band(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Refresh each sold product's price band from the current catalog."""
    joined = sold.drop("price_band").join(
        products.select("product_id", "price_band"), "product_id", "left"
    )
    return with_columns(joined, price_band=_PLACEHOLDER_EXPRS["price_band"])


def rank_products(sold: DataFrame) -> DataFrame:
    """Add each product's overall ``revenue_rank`` and its ``category_rank``."""
    ranked = rank_by(sold, "revenue", "product_id", "revenue_rank")
    return rank_by(
        ranked, "revenue", "product_id", "category_rank", within=["category"]
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day and channel, and report the revenue from outlier prices."""
    return sales.groupBy("sale_date", "channel").agg(
        *measures(*_ADDITIVE_MEASURES, "avg_ticket", "suspicious_revenue")
    )


def hourly_sales(sales: DataFrame, stored: bool = False) -> DataFrame:
    """Compute totals and exact distinct customers by day, hour and channel. Set ``stored`` if sales are cheap to rescan."""
    key = ["sale_date", "hour", "channel"]
    # Count customers separately: a single aggregation would shuffle partial sums for every customer.
    purchases = sales.select(*key, "customer_id")
    distinct_customers = (
        count_row_occurrences(purchases) if stored else purchases.distinct()
    )
    customer_counts = distinct_customers.groupBy(*key).agg(
        *named(unique_customers="count(customer_id)")
    )
    totals = null_safe_join(
        sales.groupBy(*key).agg(*measures(*_ADDITIVE_MEASURES)),
        customer_counts,
        key,
        "inner",
    )
    return with_columns(
        totals, weekday=weekday_name("sale_date"), weekday_num="dayofweek(sale_date)"
    )


def compute_price_position(
    products: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each quoted catalog product with its latest ``quotes``. Gaps and class use the mean rounded to cents."""
    competitor_stats = quotes.groupBy("product_id").agg(
        *named(
            competitor_avg=money.mean_price("competitor_price"),
            competitor_min="min(competitor_price)",
            competitor_max="max(competitor_price)",
            competitor_count="int(count(*))",
            last_collected_at="max(collected_at)",
        )
    )
    return with_columns(
        products.withColumnRenamed("current_price", "our_price").join(
            competitor_stats, "product_id"
        ),
        gap_vs_avg_pct=money.percent_gap("our_price", "competitor_avg"),
        gap_vs_min_pct=money.percent_gap("our_price", "competitor_min"),
        price_class=labels.price_class(
            "our_price", "competitor_min", "competitor_avg", "competitor_max"
        ),
        has_suspicious_quote=labels.is_low_quote("competitor_min", "our_price", policy),
    )
