"""Sales performance and pricing analytics for products and categories."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from balcao.analytics.revenue import filter_near_list_price
from balcao.functions import labels, money
from balcao.functions.expressions import named
from balcao.functions.measures import measures
from balcao.operators.joins import salted_lookup
from balcao.operators.ordered import (
    group_total,
    with_window_columns,
    row_number,
    running_total,
)
from balcao.operators.quantiles import exact_quantiles
from balcao.storage.scratch import materialise


def assign_abc_classes(
    sales_by_product: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Classify each product as A, B or C by the cumulative revenue share of the products ranked above it."""
    ranked = with_window_columns(
        sales_by_product.selectExpr("product_id", "revenue"),
        order_by=["-revenue", "product_id"],
        revenue_rank=row_number(),
        so_far=running_total("revenue"),
        overall=group_total("revenue"),
    )
    preceding = money.to_amount("so_far - revenue")
    total = money.to_amount("overall")
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "revenue_rank",
        f"{money.to_amount('so_far')} AS cumulative_revenue",
        f"CASE WHEN {preceding} < {a_share} * {total} THEN 'A' WHEN {preceding} < {b_share} * {total} THEN 'B'"
        " ELSE 'C' END AS abc_class",
    )


def compute_category_trend(product_sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with rolling totals for the last and preceding seven calendar days."""
    window_prefix = "PARTITION BY category ORDER BY unix_date(sale_date) RANGE BETWEEN"
    return (
        product_sales.groupBy("category", "sale_date")
        .agg(*measures("revenue"))
        .select(
            "*",
            *named(
                revenue_7d=money.to_amount(
                    f"sum(revenue) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW)"
                ),
                previous_7d=money.to_amount(
                    f"coalesce(sum(revenue) OVER ({window_prefix} 13 PRECEDING AND 7 PRECEDING), 0)"
                ),
            ),
        )
        .selectExpr(
            "*", f"{money.safe_ratio('revenue_7d', 'previous_7d')} AS growth_ratio"
        )
    )


def summarize_multi_price_products(sales: DataFrame) -> DataFrame:
    """Return a single-row summary of products sold at more than one price."""
    price_counts = sales.groupBy("product_id").agg(
        *named(prices="count(DISTINCT unit_price)")
    )
    return price_counts.agg(
        *named(
            sold_products="count(*)",
            multi_price_products="count_if(prices > 1)",
            multi_price_share=money.safe_ratio("count_if(prices > 1)", "count(*)"),
            most_prices="max(prices)",
        )
    )


def compare_channel_prices(sales: DataFrame) -> DataFrame:
    """Compare each product's mean online and in-store prices. A positive spread means the store price is higher."""
    online_price, store_price = (
        f"if(channel = '{channel}', unit_price, NULL)"
        for channel in (labels.ONLINE, labels.STORE)
    )
    return (
        sales.groupBy("product_id")
        .agg(
            *named(
                online_sales=f"count({online_price})",
                store_sales=f"count({store_price})",
                online_price=money.mean_price(online_price),
                store_price=money.mean_price(store_price),
            )
        )
        .selectExpr("*", f"{money.to_amount('store_price - online_price')} AS spread")
    )


def find_price_typos(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Find sales priced at least ``factor`` times above or below their product's exact lower median."""
    medians = (
        exact_quantiles(sales, "unit_price", [Fraction(1, 2)], within=["product_id"])
        .filter(f"row_count >= {min_sales}")
        .selectExpr("product_id", "quantiles[0] AS median_price")
    )
    return (
        salted_lookup(sales, materialise(medians), "product_id", "sale_id", "inner")
        .filter(
            f"unit_price >= {factor} * median_price OR {factor} * unit_price <= median_price"
        )
        .selectExpr(
            "sale_id",
            "product_id",
            "unit_price",
            "median_price",
            "if(unit_price > median_price, 'high', 'low') AS direction",
            "suspicious_price",
        )
    )


def price_elasticity(
    sales: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(unit price / list price) for each category.

    The ratio is computed from integer cents so that equal ratios produce identical doubles and a category with no
    price variation gets a null elasticity.
    """
    price_ratio = f"{money.to_cents('unit_price')} / {money.to_cents('current_price')}"
    return (
        filter_near_list_price(sales, products.filter("category IS NOT NULL"), like)
        .selectExpr("category", f"ln({price_ratio}) AS x", "ln(quantity) AS y")
        .groupBy("category")
        .agg(
            *named(
                sale_count="count(*)",
                elasticity="CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END",
                mean_x="avg(x)",
                mean_y="avg(y)",
            )
        )
        .selectExpr(
            "category",
            "sale_count",
            "elasticity",
            "mean_y - elasticity * mean_x AS intercept",
        )
    )
