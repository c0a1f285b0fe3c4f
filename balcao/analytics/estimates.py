"""Approximate aggregations that use mergeable sketches where an exact result would require a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balcao.functions.expressions import named, explode_rows, quoted
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import BYTES, columns

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_PRECISION = 14
# A percentile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000
PERCENTILES = (1, 25, 50, 75, 95, 99)

PERIOD_STARTS = {
    "day": "sale_date",
    "week": "trunc(sale_date, 'week')",
    "month": "trunc(sale_date, 'month')",
    "all": "date(NULL)",
}

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    "A compact summary of each day's buyers per channel, from which distinct buyers of any period can be estimated.",
    columns(
        "sale_date",
        "channel",
        "sale_count",
        buyers=(BYTES, "HyperLogLog sketch of the hashed customer ids."),
    ),
    key=("sale_date", "channel"),
)


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch per day and channel. Ids are hashed first because the sketch ignores empty strings."""
    sketch_expr = f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_PRECISION})"
    return sales.groupBy("sale_date", "channel").agg(
        *named(sale_count="count(*)", buyers=sketch_expr)
    )


def estimate_unique_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per day, week, month and overall, by channel and across channels."""
    rollup_expr = explode_rows(
        {"grain": quoted(grain), "period_start": start, "channel": channel}
        for grain, start in PERIOD_STARTS.items()
        for channel in ("channel", "'all'")
    )
    return (
        sketches.selectExpr(rollup_expr, "sale_count", "buyers")
        .groupBy("grain", "period_start", "channel")
        .agg(
            *named(
                sale_count="sum(sale_count)",
                unique_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def estimate_price_quantiles(
    product_sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate selling price percentiles per category and channel. Results are observed prices, not interpolated."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx(unit_price, array({fractions}), {QUANTILE_ACCURACY})"
    )
    unpivot_expr = explode_rows(
        {
            "percentile": str(percentile),
            "sale_count": "sales",
            "unit_price": f"prices[{index}]",
        }
        for index, percentile in enumerate(percentiles)
    )
    summaries = product_sales.groupBy("category", "channel").agg(
        *named(sales="count(*)", prices=quantiles_expr)
    )
    return summaries.selectExpr("category", "channel", unpivot_expr)
