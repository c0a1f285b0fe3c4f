"""Reports comparing our prices with competitors', built on the price position table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from balcao.functions import labels, money
from balcao.functions.expressions import case_when
from balcao.operators.ordered import rank_by, top_n
from balcao.reports.filters import NO_FILTERS, Filters, totals_by_selection
from balcao.reports.widgets import RANK_BY_VALUE_DESC, Widget, build_dashboard

IS_MOST_EXPENSIVE = f"price_class = '{labels.MOST_EXPENSIVE}'"
# Suspicious quotes must be verified before they drive pricing decisions.
IS_CONFIRMED_MOST_EXPENSIVE = f"{IS_MOST_EXPENSIVE} AND NOT has_suspicious_quote"

_KPI_TERMS = {
    "products_monitored": "1L",
    "confirmed_dearest": f"if({IS_CONFIRMED_MOST_EXPENSIVE}, 1L, 0L)",
    "revenue": "revenue",
    "suspicious_products": "if(has_suspicious_quote, 1L, 0L)",
}

WIDGETS = (
    *(Widget(name, name) for name in _KPI_TERMS),
    Widget("products_by_price_class", "products_monitored", label="price_class"),
    Widget("revenue_by_price_class", "revenue", label="price_class"),
    Widget(
        "price_gap_by_category",
        f"try_divide({money.to_amount('gaps')}, products_monitored)",
        label="category",
    ),
)


def pricing_dashboard(
    position_df: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the pricing KPIs, price class breakdowns and average gap by category, filtered by category and class."""
    filtered_df = position_df.filter(filters.condition())
    dashboard_df = build_dashboard(
        filtered_df,
        ["price_class", "category"],
        WIDGETS,
        **_KPI_TERMS,
        gaps="gap_vs_avg_pct",
    )
    sort_order = case_when(
        "widget",
        dict.fromkeys(
            ["revenue_by_price_class", "price_gap_by_category"], RANK_BY_VALUE_DESC
        ),
    )
    return dashboard_df.selectExpr(
        "widget", "label", "value", f"{sort_order} AS sort_order"
    )


def pricing_kpis(
    position_df: DataFrame, selections: Mapping[str, Filters]
) -> DataFrame:
    """Compute the pricing KPIs for each selection of categories and price classes."""
    return totals_by_selection(position_df, selections, **_KPI_TERMS).selectExpr(
        "selection",
        "products_monitored",
        "confirmed_dearest",
        f"{money.to_amount('revenue')} AS revenue",
        "suspicious_products",
    )


def top_overpriced(position_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-revenue products priced above every competitor, including those with suspicious quotes."""
    overpriced_df = position_df.filter(IS_MOST_EXPENSIVE).selectExpr(
        "product_id",
        "product_name",
        "category",
        "brand",
        "our_price",
        "competitor_avg",
        "competitor_max",
        "gap_vs_avg_pct",
        "revenue",
        "units",
    )
    return top_n(overpriced_df, limit, "revenue", "product_id", "revenue_rank")


def repricing_candidates(position_df: DataFrame) -> DataFrame:
    """Rank confirmed overpriced products per category by the revenue impact of matching the competitor average."""
    candidates = position_df.filter(IS_CONFIRMED_MOST_EXPENSIVE).selectExpr(
        "product_id",
        "product_name",
        "category",
        "our_price",
        "competitor_avg AS target_price",
        f"cast(our_price - competitor_avg AS {money.PRICE}) AS price_cut",
        "units",
        f"{money.to_amount('price_cut * units')} AS revenue_at_stake",
    )
    return rank_by(
        candidates,
        "revenue_at_stake",
        "product_id",
        "rank_in_category",
        within=["category"],
    )
