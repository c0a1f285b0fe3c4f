"""Audits that explain row count and revenue differences between the exports and the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.expressions import named, quoted, union_all
from balcao.functions.text import normalize_id
from balcao.quality.checks import TOLERANCE


def count_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> DataFrame:
    """Count a table's duplicate keys and how many of them have conflicting values in the non-key columns."""
    value_struct = (
        f"struct({', '.join(name for name in df.columns if name not in key_columns)})"
    )
    per_key = (
        df.selectExpr("*", f"xxhash64({', '.join(key_columns)}) AS _sort_prefix")
        .groupBy("_sort_prefix", *key_columns)
        .agg(
            *named(
                copies="count(*)",
                conflicting=f"min({value_struct}) != max({value_struct})",
            )
        )
    )
    return per_key.select(
        *named(
            table_name=quoted(table_name),
            row_count="coalesce(sum(copies), 0)",
            key_count="count(*)",
            repeated_keys="count_if(copies > 1)",
            conflicting_keys="count_if(conflicting)",
            surplus_rows="coalesce(sum(copies - 1), 0)",
        )
    )


def reconcile_revenue(sales: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each mart's total revenue with that of the clean sales and report the difference."""
    totals = union_all(
        mart_df.select(
            *named(table_name=quoted(name), mart_revenue=money.total("revenue"))
        )
        for name, mart_df in marts.items()
    )
    return totals.withColumn(
        "sales_revenue", sales.selectExpr(money.total("revenue")).scalar()
    ).selectExpr(
        "*",
        f"{money.to_amount('sales_revenue - mart_revenue')} AS difference",
        f"abs(difference) <= {TOLERANCE} AS matches",
    )


def find_orphan_ids(
    usage_df: DataFrame, clean_df: DataFrame, raw_df: DataFrame, key: str
) -> DataFrame:
    """Return the ids in ``usage_df`` (``relation``, ``missing_id``, totals) that have no match in ``clean_df``.

    ``cause`` is 'rejected' if the id exists in the raw export, 'misspelled' if it differs from a clean id only by case
    or padding, and 'unknown' otherwise.
    """
    raw_ids = raw_df.selectExpr(
        f"{key} AS missing_id", "'rejected' AS in_export"
    ).distinct()
    normalized_ids = clean_df.selectExpr(
        f"{normalize_id(key)} AS loose_id", "'misspelled' AS in_clean"
    ).distinct()
    return (
        usage_df.join(
            clean_df.selectExpr(f"{key} AS missing_id"), "missing_id", "left_anti"
        )
        .join(raw_ids, "missing_id", "left")
        .selectExpr("*", f"{normalize_id('missing_id')} AS loose_id")
        .join(normalized_ids, "loose_id", "left")
        .selectExpr(
            *usage_df.columns, "coalesce(in_export, in_clean, 'unknown') AS cause"
        )
    )


def aggregate_id_usage(df: DataFrame, key: str, relation: str) -> DataFrame:
    """Aggregate row count and revenue per id in the ``key`` column. Revenue is null if ``df`` has no revenue column."""
    revenue = (
        money.total("revenue") if "revenue" in df.columns else money.to_amount("NULL")
    )
    return (
        df.groupBy(key)
        .agg(*named(row_count="count(*)", revenue=revenue))
        .selectExpr(
            f"{quoted(relation)} AS relation",
            f"{key} AS missing_id",
            "row_count",
            "revenue",
        )
    )
