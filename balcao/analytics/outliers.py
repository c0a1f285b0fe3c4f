"""Iterative sigma clipping: apply the three-sigma rule per category until no more sales are removed.

Removing sales above a threshold always leaves a prefix of the sorted prices. Sales are therefore read once and
aggregated into price levels, each storing the outlier threshold for all sales up to that price. Iteration then scans
the levels in descending order, moving from each level to the highest one within its threshold, without another pass
over the sales.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.expressions import named, union_all
from balcao.functions.measures import measures
from balcao.operators.joins import lookup
from balcao.operators.ordered import (
    group_total,
    with_window_columns,
    row_number,
    running_total,
)
from balcao.policy import DEFAULT_POLICY
from balcao.storage.scratch import checkpoint_eagerly

# Maximum number of price levels per category that a task scans at a time.
PRICE_LEVELS_PER_CHUNK = 50_000

_OUTLIER_SCAN_SQL = """
    aggregate(
        sort_array(collect_list(rung), false),
        first(walk),
        (at, rung) -> if(
            at.settled OR rung.price > at.outlier_limit,
            at,
            named_struct(
                'settled', rung.stable,
                'removals', at.removals + if(rung.stable, 0, 1),
                'outlier_limit', rung.outlier_limit,
                'sales_within', rung.sales_within,
                'sales_above', rung.sales_above,
                'revenue_above', rung.revenue_above
            )
        )
    )
"""
_INITIAL_STATE_SQL = f"""
    named_struct(
        'settled', false,
        'removals', 0,
        'outlier_limit', double('infinity'),
        'sales_within', 0L,
        'sales_above', 0L,
        'revenue_above', {money.to_amount("0")}
    )
"""


def compute_iterative_outliers(
    product_sales: DataFrame,
    sigmas: Decimal = DEFAULT_POLICY.outlier_sigmas,
    stretch: int = PRICE_LEVELS_PER_CHUNK,
) -> DataFrame:
    """Return each category's converged outlier threshold, clipping round count, and removed sales and revenue."""
    price_levels = checkpoint_eagerly(
        _build_price_levels(product_sales, sigmas, stretch)
    )
    current_chunk = price_levels.filter("stretch = 0").selectExpr(
        "category", "rung", f"{_INITIAL_STATE_SQL} AS walk"
    )
    converged = []
    while True:
        scan_states = checkpoint_eagerly(
            current_chunk.groupBy("category").agg(*named(walk=_OUTLIER_SCAN_SQL))
        )
        converged.append(scan_states.filter("walk.settled"))
        unconverged = scan_states.filter("NOT walk.settled")
        if unconverged.isEmpty():
            break
        remaining = lookup(price_levels, unconverged, "category", "inner").filter(
            "rung.price <= walk.outlier_limit"
        )
        next_chunk_ids = remaining.groupBy("category").agg(
            *named(stretch="min(stretch)")
        )
        current_chunk = remaining.join(next_chunk_ids, ["category", "stretch"])
    return union_all(converged).selectExpr(
        "category",
        "walk.sales_within + walk.sales_above AS sale_count",
        "walk.removals AS rounds",
        "walk.outlier_limit",
        "walk.sales_above AS outlier_count",
        "walk.revenue_above AS outlier_revenue",
    )


def _build_price_levels(
    product_sales: DataFrame, sigmas: Decimal, stretch: int
) -> DataFrame:
    """Build one row per category and price, in chunks of ``stretch`` levels numbered from the highest price."""
    price_totals = (
        product_sales.groupBy("category", "unit_price")
        .agg(*measures("sale_count", "revenue"))
        .selectExpr("*", "cast(unit_price * 100 AS decimal(10,0)) AS cents")
    )
    running_totals = with_window_columns(
        price_totals,
        within=["category"],
        order_by=["unit_price"],
        slice_by=money.amount_bucket("unit_price"),
        place=row_number(),
        n=running_total("sale_count"),
        cent_sum=running_total("cents * sale_count"),
        square_sum=running_total("cents * cents * sale_count"),
        revenue_within=running_total("revenue"),
        all_places=group_total("1L"),
        all_sales=group_total("sale_count"),
        all_revenue=group_total("revenue"),
    )
    # Center the squares on the integer part of the mean, in exact decimals, to avoid catastrophic cancellation.
    centered_square_sum = "square_sum - (cent_sum DIV n) * (cent_sum + cent_sum % n)"
    variance = (
        f"try_divide(double({centered_square_sum}) - pow(cent_sum % n, 2) / n, n - 1)"
    )
    mean = "cent_sum DIV n + double(cent_sum % n) / n"
    return running_totals.selectExpr(
        "*", f"({mean} + {sigmas} * sqrt({variance})) / 100 AS outlier_limit"
    ).selectExpr(
        "category",
        f"(all_places - place) DIV {stretch} AS stretch",
        f"""struct(
            double(unit_price) AS price,
            (unit_price > outlier_limit) IS NOT TRUE AS stable,
            outlier_limit,
            n AS sales_within,
            all_sales - n AS sales_above,
            {money.to_amount("all_revenue - revenue_within")} AS revenue_above
        ) AS rung""",
    )
