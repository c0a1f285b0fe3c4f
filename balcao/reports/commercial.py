"""Sales reports by product, time, channel and region."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from balcao.functions import labels, money
from balcao.functions.calendar import weekday_name
from balcao.functions.expressions import create_literal_df, named, explode_rows, quoted
from balcao.functions.measures import measures
from balcao.operators.dedupe import keep_first
from balcao.operators.ordered import top_n
from balcao.reports.filters import NO_FILTERS, Filters, totals_by_selection
from balcao.reports.widgets import ALL, Widget, build_dashboard

WIDGETS = (
    Widget("revenue", "revenue"),
    Widget("sale_count", "sale_count"),
    Widget("units", "units"),
    Widget("avg_ticket", f"try_divide({money.to_amount('revenue')}, sale_count)"),
    Widget(
        "revenue_by_day_channel",
        "revenue",
        label="string(sale_date)",
        series=labels.channel_label("channel"),
    ),
    Widget("revenue_by_channel", "revenue", label=labels.channel_label("channel")),
    Widget("revenue_by_hour", "revenue", label="lpad(string(hour), 2, '0')"),
    Widget("revenue_by_category", "revenue", label="category"),
)
CUBE_DIMENSIONS = ("channel", "region", "category", "segment")

_SALE_TERMS = {"revenue": "revenue", "sale_count": "1L", "units": "quantity"}
_ROLLUP_AGGREGATES = {
    "sale_count": "sum(sale_count)",
    "units": "sum(units)",
    "revenue": money.total("revenue"),
}


def aggregate_sales(
    detail_df: DataFrame,
    dimensions: Sequence[str],
    *measure_names: str,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Filter the sales and aggregate the named measures by ``dimensions``."""
    return (
        detail_df.filter(filters.condition())
        .groupBy(*dimensions)
        .agg(*measures(*measure_names))
    )


def commercial_dashboard(
    detail_df: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the sales KPIs and revenue by day, channel, hour and category, filtered by period and channel."""
    dimensions = ["sale_date", "channel", "hour", "category"]
    return build_dashboard(
        detail_df.filter(filters.condition()), dimensions, WIDGETS, **_SALE_TERMS
    )


def executive_kpis(
    detail_df: DataFrame, selections: Mapping[str, Filters]
) -> DataFrame:
    """The headline counters for each selection of period, channel, region, category, brand and segment."""
    online_flag = f"if(channel = '{labels.ONLINE}', 1L, 0L)"
    return totals_by_selection(
        detail_df, selections, **_SALE_TERMS, online_sale_count=online_flag
    ).selectExpr(
        "selection",
        f"{money.to_amount('revenue')} AS revenue",
        "sale_count",
        "units",
        f"{money.per('revenue', 'sale_count')} AS avg_ticket",
        "online_sale_count",
    )


def revenue_by_weekday(daily_df: DataFrame) -> DataFrame:
    """Compute the average daily revenue for each weekday. Dates without sales are excluded, not counted as zero."""
    daily_totals = daily_df.groupBy("sale_date").agg(*named(revenue="sum(revenue)"))
    return daily_totals.groupBy(
        *named(weekday_num="dayofweek(sale_date)", weekday=weekday_name("sale_date"))
    ).agg(
        *named(
            day_count="count(*)",
            avg_revenue=money.safe_ratio("sum(revenue)", "count(*)"),
        )
    )


def top_products(sold_products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    columns = [
        "product_id",
        "product_name",
        "category",
        "revenue",
        "units",
        "sale_count",
    ]
    return top_n(
        sold_products.selectExpr(*columns),
        limit,
        "revenue",
        "product_id",
        "revenue_rank",
    )


def best_sellers(sold_products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by units sold."""
    columns = [
        "product_id",
        "product_name",
        "category",
        "units",
        "sale_count",
        "revenue",
    ]
    return top_n(
        sold_products.selectExpr(*columns), limit, "units", "product_id", "units_rank"
    )


def ticket_by_channel(daily_df: DataFrame) -> DataFrame:
    """Aggregate sales by channel and derive the average ticket from those totals."""
    return (
        daily_df.groupBy(
            "channel", *named(channel_label=labels.channel_label("channel"))
        )
        .agg(*named(**_ROLLUP_AGGREGATES))
        .selectExpr("*", f"{money.per('revenue', 'sale_count')} AS avg_ticket")
    )


def peak_hour_by_channel(hourly_df: DataFrame) -> DataFrame:
    """Return each channel's highest-revenue hour and its share of channel revenue. Ties go to the earliest hour."""
    hourly_totals = (
        hourly_df.groupBy("channel", "hour")
        .agg(*named(sale_count="sum(sale_count)", revenue=money.total("revenue")))
        .selectExpr(
            "*",
            f"{money.safe_ratio('revenue', 'sum(revenue) OVER (PARTITION BY channel)')} AS revenue_share",
        )
    )
    return keep_first(hourly_totals, ["channel"], ["revenue DESC", "hour"])


def suspicious_revenue_by_day(sales: DataFrame) -> DataFrame:
    """Compute daily revenue and the portion that comes from sales with outlier prices."""
    return (
        sales.groupBy("sale_date")
        .agg(*measures("revenue", "suspicious_sales", "suspicious_revenue"))
        .selectExpr(
            "*",
            f"{money.safe_ratio('suspicious_revenue', 'revenue')} AS suspicious_share",
        )
    )


def revenue_by_region_category(detail_df: DataFrame) -> DataFrame:
    """Compute each category's revenue, share and rank within each region. Unregistered buyers have a null region."""
    return aggregate_sales(
        detail_df, ["region", "category"], "sale_count", "revenue"
    ).selectExpr(
        "*",
        f"{money.safe_ratio('revenue', 'sum(revenue) OVER (PARTITION BY region)')} AS share_of_region",
        "bigint(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, category)) AS rank_in_region",
    )


def catalog_overview(
    catalog_sales: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Summarize catalog size, units and revenue overall, by category and by brand, filtered by category and brand."""
    subtotals = (
        catalog_sales.filter(filters.condition())
        .groupBy("category", "brand")
        .agg(
            *named(
                products="count(*)",
                sold="count_if(sale_count > 0)",
                units="sum(units)",
                revenue="sum(revenue)",
            )
        )
    )
    grain_labels = {ALL: quoted(ALL), "category": "category", "brand": "brand"}
    grains_expr = explode_rows(
        {"grain": quoted(grain), "label": label}
        for grain, label in grain_labels.items()
    )
    overall_df = create_literal_df(
        catalog_sales.sparkSession, [(ALL, ALL)], "grain string, label string"
    )
    return (
        subtotals.selectExpr(grains_expr, "*")
        .unionByName(overall_df, allowMissingColumns=True)
        .groupBy("grain", "label")
        .agg(
            *named(
                product_count="coalesce(sum(products), 0)",
                sold_product_count="coalesce(sum(sold), 0)",
                category_count="count(DISTINCT category)",
                units="coalesce(sum(units), 0)",
                revenue=money.total("revenue"),
            )
        )
    )


def metric_cube(detail_df: DataFrame) -> DataFrame:
    """The sales measures at all 16 combinations of channel, region, category and segment.

    A plain cube with a distinct count would copy every sale 16 times. But a customer has one region and one segment,
    so buyers add up across those two. Only channel and category are rolled up per customer, after the sales have been
    totalled; region and segment are rolled up from the handful of rows that remain.
    """
    customer_sales = aggregate_sales(
        detail_df, ["customer_id", *CUBE_DIMENSIONS], *_ROLLUP_AGGREGATES
    )
    per_customer = _roll_up(
        customer_sales,
        "channel",
        "category",
        keeping=["customer_id", "region", "segment"],
        sums=_ROLLUP_AGGREGATES,
    )
    group_keys = ["channel", "category", "by_channel", "by_category"]
    subtotals = per_customer.groupBy(*group_keys, "region", "segment").agg(
        *named(**_ROLLUP_AGGREGATES, buyers="count(*)")
    )
    cube_df = _roll_up(
        subtotals,
        "region",
        "segment",
        keeping=group_keys,
        sums={**_ROLLUP_AGGREGATES, "buyers": "sum(buyers)"},
    )
    grain_exprs = ", ".join(
        f"if(by_{name}, '{name}', NULL)" for name in CUBE_DIMENSIONS
    )
    return cube_df.selectExpr(
        f"coalesce(nullif(concat_ws(',', {grain_exprs}), ''), '{ALL}') AS grain",
        *CUBE_DIMENSIONS,
        *_ROLLUP_AGGREGATES,
        f"{money.per('revenue', 'sale_count')} AS avg_ticket",
        "buyers AS unique_customers",
    )


def _roll_up(
    df: DataFrame,
    first_dim: str,
    second_dim: str,
    keeping: list[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Cube two dimensions within each ``keeping`` group. ``by_<dimension>`` separates data nulls from subtotal nulls."""
    subsets = ([], [first_dim], [second_dim], [first_dim, second_dim])
    grouping_flags = {
        f"by_{name}": f"grouping({name}) = 0" for name in (first_dim, second_dim)
    }
    grouped = df.groupingSets(
        [keeping + subset for subset in subsets], *keeping, first_dim, second_dim
    )
    return grouped.agg(*named(**sums, **grouping_flags))
