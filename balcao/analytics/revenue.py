"""Revenue drivers: price-volume decomposition, markdowns and checkout size."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from balcao.functions import labels, money
from balcao.functions.calendar import is_in_period
from balcao.functions.expressions import named, quoted
from balcao.functions.measures import measures
from balcao.operators.joins import salted_lookup
from balcao.policy import EXPORT_DATE


def revenue_bridge(
    sales: DataFrame, products: DataFrame, as_of: date = EXPORT_DATE, days: int = 30
) -> DataFrame:
    """Decompose each category's revenue change from the prior period to the ``days`` days ending on ``as_of``.

    For products sold in both periods, the volume effect is the change in units at the previous mean price, and the
    price effect is the remainder. Products sold in only one period count as gained or lost. The four effects sum to
    the total change.
    """
    start = as_of - timedelta(days - 1)
    periods = {
        "previous": (start - timedelta(days), start - timedelta(1)),
        "current": (start, as_of),
    }
    agg_exprs = {}
    for name, period in periods.items():
        agg_exprs[f"{name}_revenue"] = money.total(
            "revenue", where=is_in_period("sale_date", period)
        )
        agg_exprs[f"{name}_units"] = (
            f"sum(quantity) FILTER (WHERE {is_in_period('sale_date', period)})"
        )
    revenue_at_previous_price = money.scale_amount(
        "previous_revenue", "current_units", "previous_units"
    )
    return (
        sales.filter(is_in_period("sale_date", (periods["previous"][0], as_of)))
        .groupBy("product_id")
        .agg(*named(**agg_exprs))
        .selectExpr("*", f"{revenue_at_previous_price} AS at_old_price")
        .join(products, "product_id", "left")
        .groupBy(
            *named(category=f"coalesce(category, {quoted(labels.UNLISTED_PRODUCT)})")
        )
        .agg(
            *named(
                previous_revenue=money.total("previous_revenue"),
                volume_effect=money.total("at_old_price - previous_revenue"),
                price_effect=money.total("current_revenue - at_old_price"),
                gained_products_effect=money.total(
                    "current_revenue", where="previous_units IS NULL"
                ),
                lost_products_effect=money.total(
                    "-previous_revenue", where="current_units IS NULL"
                ),
                current_revenue=money.total("current_revenue"),
            )
        )
    )


def filter_near_list_price(
    sales: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return sales priced between half and twice the list price, joined with the product's list price and category.

    Prices outside that range are treated as data entry errors. If given, ``like`` is used to detect hot product keys.
    """
    list_prices = products.selectExpr("product_id", "category", "current_price")
    enriched_sales = salted_lookup(
        sales, list_prices, "product_id", "sale_id", "inner", like
    )
    return enriched_sales.filter(
        "2 * unit_price >= current_price AND unit_price <= 2 * current_price"
    )


def discount_leakage(
    sales: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute sales value at list price, total markdowns and total markups per category and channel."""
    return (
        filter_near_list_price(sales, products, like)
        .selectExpr("*", f"{money.to_amount('quantity * current_price')} AS at_list")
        .groupBy("category", "channel")
        .agg(
            *named(
                sale_count="count(*)",
                discounted_sales="count_if(revenue < at_list)",
                list_value=money.total("at_list"),
                markdowns=money.total("greatest(at_list - revenue, 0)"),
                markups=money.total("greatest(revenue - at_list, 0)"),
                price_realisation=money.safe_ratio("sum(revenue)", "sum(at_list)"),
            )
        )
    )


def checkout_summary(sales: DataFrame) -> DataFrame:
    """Summarize checkout count and size per day and channel.

    The average ticket in the data marts is computed per sale line, so it understates checkout value.
    """
    return (
        sales.groupBy("customer_id", "sold_at", "channel")
        .agg(*measures("sale_count", "revenue"))
        .groupBy(*named(sale_date="date(sold_at)"), "channel")
        .agg(
            *named(
                checkouts="count(*)",
                multi_line_checkouts="count_if(sale_count > 1)",
                lines_per_checkout="avg(sale_count)",
                revenue=money.total("revenue"),
                avg_checkout=money.per("sum(revenue)", "count(*)"),
            )
        )
    )
