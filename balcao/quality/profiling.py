"""Profiling of raw data before any cleaning. All rows are counted, including duplicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from balcao.functions import labels, money
from balcao.functions.calendar import day
from balcao.functions.expressions import named, explode_rows, quoted, quoted_list
from balcao.policy import DEFAULT_POLICY, EXPORT_DATE, Policy
from balcao.quality.checks import repeated_keys

EARLIEST_PLAUSIBLE_SALE = date(2020, 1, 1)
# Values this large or larger are data errors rather than prices, e.g. a barcode in the wrong field.
UNUSABLE_PRICE = 100_000_000


def compute_column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Count nulls, empty strings and strings with leading or trailing spaces per column in a single pass."""
    entries = []
    for field in df.schema:
        column = f"`{field.name}`"
        is_string = field.dataType == StringType()
        entries.append(
            {
                "column_name": quoted(field.name),
                "row_count": "count(*)",
                "null_count": f"count(*) - count({column})",
                "empty_count": f"count_if({column} = '')" if is_string else "0L",
                "padded_count": (
                    f"count_if({column} LIKE ' %' OR {column} LIKE '% ')"
                    if is_string
                    else "0L"
                ),
            }
        )
    return df.selectExpr(explode_rows(entries)).selectExpr(
        f"{quoted(table_name)} AS table_name", "*"
    )


def count_invalid_sales(
    raw_sales: DataFrame,
    as_of: date = EXPORT_DATE,
    min_date: date = EARLIEST_PLAUSIBLE_SALE,
) -> DataFrame:
    """Count duplicate ids, non-positive amounts, out-of-range dates and unknown channels. Nulls are not flagged."""
    duplicate_count_df = repeated_keys(
        raw_sales.filter("sale_id IS NOT NULL"), ["sale_id"]
    )
    checks = {
        "quantity_not_positive": "quantity <= 0",
        "price_not_positive": "unit_price <= 0",
        "future_date": f"date(sold_at) > {day(as_of)}",
        "too_old": f"date(sold_at) < {day(min_date)}",
        "invalid_channel": f"channel NOT IN ({quoted_list(labels.CHANNEL_LABELS)})",
    }
    counts = raw_sales.agg(
        *named(
            row_count="count(*)",
            **{name: f"count_if({sql})" for name, sql in checks.items()},
        )
    )
    unpivot_expr = explode_rows(
        {"problem": quoted(name), "problem_count": name}
        for name in ("duplicate_id", *checks)
    )
    return counts.withColumn("duplicate_id", duplicate_count_df.scalar()).selectExpr(
        unpivot_expr, "row_count"
    )


def compute_price_profile(
    df: DataFrame, column: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize a raw price column in one row: mean, standard deviation, range, outlier threshold and outlier count."""
    prices = df.selectExpr(
        f"if(abs({column}) < {UNUSABLE_PRICE}, {column}, NULL) AS price"
    )
    # Floating-point error can put the mean of identical prices just below them, which would flag them all as outliers.
    mean = "greatest(avg(price), min(price))"
    summary = prices.selectExpr(f"""struct(
            count(price) AS price_count,
            count(*) - count(price) AS unusable_count,
            {mean} AS mean_price,
            stddev_samp(price) AS stddev_price,
            min(price) AS min_price,
            max(price) AS max_price,
            {mean} + {policy.outlier_sigmas} * stddev_samp(price) AS outlier_limit
        )""").scalar()
    return (
        prices.withColumn("summary", summary)
        .selectExpr("count_if(price > summary.outlier_limit) AS outlier_count")
        .withColumn("summary", summary)
        .selectExpr("summary.*", "outlier_count")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of each distinct value in the given string columns, including null."""
    unpivoted_df = df.selectExpr(
        explode_rows({"column_name": quoted(name), "value": name} for name in columns)
    )
    return (
        unpivoted_df.groupBy("column_name", "value")
        .agg(*named(row_count="count(*)"))
        .withColumn("total", df.selectExpr("count(*)").scalar())
        .selectExpr(
            "column_name",
            "value",
            "row_count",
            f"{money.safe_ratio('row_count', 'total')} AS share",
        )
    )
