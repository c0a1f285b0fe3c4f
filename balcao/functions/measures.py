"""Named sales aggregates, valid at any grain because ratios are computed from totals rather than averaged."""

from pyspark.sql import Column

from balcao.functions import money
from balcao.functions.expressions import named

SALES_MEASURES = {
    "sale_count": "count(*)",
    "units": "coalesce(sum(quantity), 0)",
    "revenue": money.total("revenue"),
    "avg_ticket": money.per("sum(revenue)", "count(*)"),
    "avg_price": money.mean_price("unit_price"),
    "unique_customers": "count(DISTINCT customer_id)",
    "suspicious_sales": "count_if(suspicious_price)",
    "suspicious_revenue": money.total("if(suspicious_price, revenue, NULL)"),
    "first_purchase": "min(sale_date)",
    "last_purchase": "max(sale_date)",
}


def measures(*names: str) -> list[Column]:
    """Return the requested sales measures as aliased columns for ``agg``."""
    return named(**{name: SALES_MEASURES[name] for name in names})
