"""Queries that run all or part of the refresh from an export folder into a scratch namespace and read it back."""

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.expressions import case_when, quoted
from balcao.plans.refresh import Refresh, build_scratch_namespace
from balcao.plans.summary import build_outcome_report, summarise_tables
from balcao.plans.views import ExportViews
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.tables import silver, specs


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each export unchanged into bronze for downstream steps and audits, and return the row counts."""
    namespace = Namespace.scratch(spark)
    Refresh(namespace, folder).run(specs.BRONZE.values())
    source = case_when(
        "table_name",
        {spec.name: quoted(export.name) for export, spec in specs.BRONZE.items()},
    )
    return summarise_tables(namespace, specs.BRONZE.values()).selectExpr(
        f"{source} AS source", "table_name", "row_count"
    )


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension, with unique ids, normalised names, exact prices and price bands."""
    return _build_silver_table(spark, folder, specs.SILVER_PRODUCTS)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated customers with normalised names, plus state and region for geographic reports."""
    return _build_silver_table(spark, folder, specs.SILVER_CUSTOMERS)


def silver_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current quote per competitor and product, flagging implausibly low prices."""
    return _build_silver_table(spark, folder, specs.SILVER_QUOTES)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revenue source of truth: unique, valid sales with date parts. Suspect rows are kept and flagged."""
    return _build_silver_table(spark, folder, specs.SILVER_SALES)


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales that failed validation, with the reasons, so they can be fixed in the source system."""
    sales = silver.SALES
    rejected = sales.fail_rules.failing(
        sales.candidates(sales.source.read(spark, folder))
    )
    return (
        Namespace.scratch(spark)
        .store(sales.quarantine(), rejected)
        .drop(sales.evidence)
    )


def gold_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers with their spend, segment and revenue rank, for prioritising service."""
    return _build_gold_table(spark, folder, specs.GOLD_CUSTOMER_SEGMENTS)


def gold_sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise sales with product and customer attributes so that dashboards can filter without joins."""
    table = Namespace.scratch(spark).table(specs.GOLD_SALES_DETAIL)
    table.replace(ExportViews(spark, folder).detail_by_day, gathered=True)
    return table.read()


def gold_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day and channel, including the contribution of outlier prices."""
    return _build_gold_table(spark, folder, specs.GOLD_DAILY_SALES)


def gold_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day, hour and channel, with exact distinct buyer counts."""
    return _build_gold_table(spark, folder, specs.GOLD_HOURLY_SALES)


def gold_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's total spend, first and last purchase dates, and location."""
    return _build_gold_table(spark, folder, specs.GOLD_CUSTOMER_SALES)


def gold_catalog_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals for every catalog product, including products with no sales."""
    return _build_gold_table(spark, folder, specs.GOLD_CATALOG_SALES)


def gold_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold products, overall and within each category."""
    return _build_gold_table(spark, folder, specs.GOLD_PRODUCT_RANKING)


def gold_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compare list prices with the range and mean of current competitor quotes."""
    return _build_gold_table(spark, folder, specs.GOLD_PRICE_POSITION)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all three layers, then report the row count and revenue of each of the twelve tables."""
    return summarise_tables(_create_refreshed_namespace(spark, folder)).drop(
        "built_in_run"
    )


def strict_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a normal refresh and then a strict one, to show which tables are blocked and that they keep their rows."""
    namespace = _create_refreshed_namespace(spark, folder)
    outcomes = Refresh(namespace, folder, strict=True).run()
    row_counts = summarise_tables(namespace).select("table_name", "row_count")
    return build_outcome_report(spark, outcomes).join(row_counts, "table_name")


def resumed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after five tables, resume it, and report which run wrote each table."""
    namespace = Namespace.scratch(spark)
    Refresh(namespace, folder).run([*specs.SILVER, specs.GOLD_CUSTOMER_SEGMENTS])
    Refresh(namespace, folder, resume=True).run()
    return summarise_tables(namespace)


def _create_refreshed_namespace(spark: SparkSession, folder: str) -> Namespace:
    namespace = Namespace.scratch(spark)
    Refresh(namespace, folder).run()
    return namespace


def _build_silver_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return build_scratch_namespace(spark, folder, spec).read(spec)


def _build_gold_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return Namespace.scratch(spark).store(spec, ExportViews(spark, folder).table(spec))
