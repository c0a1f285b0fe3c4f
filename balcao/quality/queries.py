"""Data quality queries over a folder of exports or a published namespace."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from balcao.functions import money
from balcao.functions.expressions import union_all, with_columns
from balcao.plans.views import ExportViews, open_tables
from balcao.quality import audits, drift, profiling
from balcao.sources.exports import (
    EXPORTS,
    NEXT_EXPORT_PREFIX,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_QUOTES,
    RAW_SALES,
)
from balcao.storage.namespace import Namespace
from balcao.tables import silver, specs

CATEGORICAL_COLUMNS = {
    RAW_SALES: ["channel"],
    RAW_PRODUCTS: ["category"],
    RAW_CUSTOMERS: ["state", "country"],
    RAW_QUOTES: ["competitor"],
}


def fail_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each validation rule in the exports, without publishing anything."""
    tables = open_tables(spark, folder)
    return union_all(
        entity.fail_rules.report(
            entity.candidates(tables.raw(entity.source)), entity.table.name
        )
        for entity in silver.ENTITIES
    )


def warn_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the violation count and rate of each warning rule on the silver sales and quotes."""
    tables = open_tables(spark, folder)
    report = union_all(
        entity.warn_rules.report(tables.table(entity.table), entity.table.name)
        for entity in (silver.SALES, silver.QUOTES)
    )
    return with_columns(
        report, violation_rate=money.safe_ratio("violations", "checked_rows")
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in each export, distinguishing exact duplicates from conflicting records."""
    tables = open_tables(spark, folder)
    return union_all(
        audits.count_duplicate_keys(tables.raw(source), source.key, source.name)
        for source in EXPORTS
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the revenue missing from each mart, to explain why dashboard totals may differ."""
    tables = open_tables(spark, folder).for_many_passes()
    return audits.reconcile_revenue(
        tables.sales, {spec.name: tables.unranked(spec) for spec in specs.GOLD}
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """List orphaned foreign keys for follow-up, with their likely cause and the affected revenue."""
    tables = open_tables(spark, folder)
    sold_ids = audits.aggregate_id_usage(tables.sales, "product_id", "sale_product")
    quoted_ids = audits.aggregate_id_usage(tables.quotes, "product_id", "quote_product")
    buyer_ids = audits.aggregate_id_usage(tables.sales, "customer_id", "sale_customer")
    return audits.find_orphan_ids(
        sold_ids.union(quoted_ids),
        tables.products,
        tables.raw(RAW_PRODUCTS),
        "product_id",
    ).union(
        audits.find_orphan_ids(
            buyer_ids, tables.customers, tables.raw(RAW_CUSTOMERS), "customer_id"
        )
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw exports for null, empty and padded values."""
    tables = open_tables(spark, folder)
    return union_all(
        profiling.compute_column_profile(tables.raw(source), source.name)
        for source in EXPORTS
    )


def profile_sales_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid raw sales by type of problem."""
    return profiling.count_invalid_sales(open_tables(spark, folder).raw(RAW_SALES))


def profile_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and the outlier threshold for raw unit prices."""
    tables = open_tables(spark, folder)
    return profiling.compute_price_profile(
        tables.raw(RAW_SALES), "unit_price", tables.policy
    )


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each value of the categorical columns to reveal new channels and inconsistent spellings."""
    tables = open_tables(spark, folder)
    return union_all(
        profiling.value_counts(tables.raw(source), columns)
        for source, columns in CATEGORICAL_COLUMNS.items()
    )


def load_drift_report(
    spark: SparkSession,
    folder: str,
    max_rate_change: Decimal = drift.MAX_RATE_CHANGE,
    max_relative_change: Decimal = drift.MAX_RELATIVE_CHANGE,
) -> DataFrame:
    """Check the next exports for drift, such as missing or duplicated days and spikes in rule violation rates."""
    namespace = Namespace.scratch(spark)
    drift.record_load(namespace, "previous", ExportViews(spark, folder))
    drift.record_load(
        namespace, "current", ExportViews(spark, folder, prefix=NEXT_EXPORT_PREFIX)
    )
    return drift.build_drift_report(namespace, max_rate_change, max_relative_change)
