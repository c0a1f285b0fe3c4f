"""Analytics queries over a folder of exports or a published namespace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.analytics import (
    baskets,
    competitors,
    customers,
    estimates,
    outliers,
    products,
    revenue,
)
from balcao.operators.frequent import frequent_values
from balcao.plans.views import open_tables
from balcao.policy import EXPORT_DATE
from balcao.sources.exports import RAW_QUOTES, RAW_SALES
from balcao.storage.namespace import Namespace


def segment_threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue thresholds for a 20/50/30 customer split and compare with current segment sizes."""
    return customers.calibrate_thresholds(open_tables(spark, folder).segments)


def rfm_scores(
    spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores per buyer for campaign targeting."""
    tables = open_tables(spark, folder)
    return customers.rfm_scores(
        customers.build_buyer_profiles(tables.sales, tables.customers, as_of)
    )


def customers_to_activate(
    spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """List lapsed and never-active customers for outreach, with each lapsed customer's top category."""
    tables = open_tables(spark, folder)
    return customers.find_inactive_customers(
        tables.product_sales, tables.customers, as_of
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(open_tables(spark, folder).sales)


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days between purchases per repeat buyer to help identify overdue customers."""
    return customers.repurchase_intervals(open_tables(spark, folder).sales)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC (Pareto) classes to products: A for the top 80% of revenue, B the next 15%, C the rest."""
    return products.assign_abc_classes(open_tables(spark, folder).sales_by_product)


def category_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute week-over-week revenue growth per category, using rolling totals to remove weekday seasonality."""
    return products.compute_category_trend(open_tables(spark, folder).product_sales)


def multi_price_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of products sold at more than one price."""
    return products.summarize_multi_price_products(open_tables(spark, folder).sales)


def price_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's mean online and in-store selling prices."""
    return products.compare_channel_prices(open_tables(spark, folder).sales)


def product_price_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely decimal point errors: prices that differ from the product median by a factor of five or more."""
    return products.find_price_typos(
        open_tables(spark, folder).for_many_passes().flagged_sales
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity of demand per category as the slope of a log-log regression."""
    tables = open_tables(spark, folder)
    return products.price_elasticity(
        tables.sales, tables.products, like=tables.sale_keys
    )


def iterated_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a robust price outlier threshold per category using iterative sigma clipping."""
    tables = open_tables(spark, folder)
    return outliers.compute_iterative_outliers(
        tables.product_sales, tables.policy.outlier_sigmas
    )


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find cross-sell candidates: product pairs repeatedly bought together, with their lift."""
    return baskets.basket_pairs(open_tables(spark, folder).sales)


def product_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find bundle candidates: groups of products linked directly or transitively by co-purchases."""
    return baskets.affinity_groups(open_tables(spark, folder).sales)


def competitor_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each competitor quote with its validity interval and percentage price change."""
    return competitors.build_price_history(
        competitors.get_quote_events(open_tables(spark, folder).raw(RAW_QUOTES))
    )


def sale_price_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sale's price with the lowest competitor price at the time of sale."""
    tables = open_tables(spark, folder)
    return competitors.compare_sales_to_market(
        tables.sales, competitors.get_quote_events(tables.raw(RAW_QUOTES))
    )


def competitor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize catalog coverage and price undercutting per competitor and category."""
    tables = open_tables(spark, folder)
    return competitors.build_scorecard(tables.quotes, tables.products, tables.policy)


def stale_price_classes(
    spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Find products whose price class depends on quotes over 30 days old, to prioritize quote refreshes."""
    tables = open_tables(spark, folder)
    return competitors.stale_price_classes(tables.quotes, tables.products, as_of)


def revenue_bridge(
    spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Decompose each category's 30-day revenue change into volume, price, and gained and lost product effects."""
    tables = open_tables(spark, folder)
    return revenue.revenue_bridge(tables.sales, tables.products, as_of)


def discount_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue lost to markdowns from list price, per category and channel."""
    tables = open_tables(spark, folder)
    return revenue.discount_leakage(
        tables.sales, tables.products, like=tables.sale_keys
    )


def checkout_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize checkout count, line items and value per day and channel."""
    return revenue.checkout_summary(open_tables(spark, folder).sales)


def approx_unique_customers(
    spark: SparkSession, folder: str, target: Namespace | None = None
) -> DataFrame:
    """Store daily sketches in ``target`` and estimate distinct buyers per period without rescanning sales."""
    sketches = estimates.build_buyer_sketches(open_tables(spark, folder).sales)
    return estimates.estimate_unique_buyers(
        (target or Namespace.scratch(spark)).store(estimates.BUYER_SKETCHES, sketches)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate selling price percentiles, from the 1st to the 99th, per category and channel."""
    return estimates.estimate_price_quantiles(open_tables(spark, folder).product_sales)


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hot product keys that could cause data skew, in a single pass over the raw export."""
    return frequent_values(
        open_tables(spark, folder).raw(RAW_SALES), "product_id", resolution=10_000
    )
