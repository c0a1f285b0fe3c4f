"""Customer reports, mostly built on the customer segments table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from balcao.functions import labels, money
from balcao.functions.expressions import case_when, named, quoted_list, with_columns
from balcao.functions.measures import measures
from balcao.operators.ordered import group_total, with_window_columns, row_number, top_n
from balcao.reports.filters import NO_FILTERS, Filters, totals_by_selection
from balcao.reports.widgets import ALL, RANK_BY_VALUE_DESC, Widget, build_dashboard
from balcao.sources.states import build_states_lookup

IS_VIP = f"segment = '{labels.VIP}'"
_VIP_SHARE = (
    f"try_divide({money.to_amount('vip_revenue')}, {money.to_amount('all_revenue')})"
)

WIDGETS = (
    Widget("customer_count", "customer_count"),
    Widget("vip_count", "vip_count"),
    Widget("avg_ticket", f"try_divide({money.to_amount('tickets')}, customer_count)"),
    Widget("vip_revenue_share", f"if(customer_count > 0, {_VIP_SHARE}, NULL)"),
    Widget("customers_by_segment", "customer_count", label="segment"),
    Widget("revenue_by_segment", "revenue", label="segment"),
    Widget("revenue_by_region", "revenue", label="region"),
)

_TERMS = {
    "customer_count": "1L",
    "vip_count": f"if({IS_VIP}, 1L, 0L)",
    "tickets": "avg_ticket",
    "revenue": "revenue",
    "vip_revenue": f"if({IS_VIP}, revenue, 0)",
}


def company_vip_share(segments: DataFrame) -> Column:
    """Return the VIP share of total customer revenue as a scalar subquery, which is null if there is no revenue."""
    return segments.selectExpr(
        f"try_divide({money.total('revenue', IS_VIP)}, {money.total('revenue')})"
    ).scalar()


def customer_dashboard(segments: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Build the customer KPIs and the segment and region breakdowns, filtered by segment and region.

    The VIP revenue share is always company-wide, and is null if no customers match the filters.
    """
    segment_order = f"int(array_position(array({quoted_list(labels.SEGMENTS)}), label))"
    sort_orders = {
        "customers_by_segment": segment_order,
        "revenue_by_segment": segment_order,
        "revenue_by_region": RANK_BY_VALUE_DESC,
    }
    # Customers excluded by the filters contribute only to the two sums used for the company-wide VIP share.
    metric_exprs = {
        name: f"if({filters.condition()}, {expr}, NULL)"
        for name, expr in _TERMS.items()
    }
    metric_exprs |= {"vip_revenue": _TERMS["vip_revenue"], "all_revenue": "revenue"}
    dashboard_df = build_dashboard(
        segments, ["segment", "region"], WIDGETS, **metric_exprs
    ).filter(f"label = '{ALL}' OR customer_count > 0")
    return dashboard_df.selectExpr(
        "widget",
        "label",
        "value",
        f"coalesce({case_when('widget', sort_orders)}, 1) AS sort_order",
    )


def customer_kpis(segments: DataFrame, selections: Mapping[str, Filters]) -> DataFrame:
    """Compute the customer KPIs for each selection. The VIP revenue share is company-wide and ignores the filters."""
    totals = totals_by_selection(segments, selections, **_TERMS)
    return totals.withColumn("share", company_vip_share(segments)).selectExpr(
        "selection",
        "customer_count",
        "vip_count",
        f"{money.safe_ratio('tickets', 'customer_count')} AS avg_ticket",
        "if(customer_count > 0, double(share), NULL) AS vip_revenue_share",
    )


def top_customers(segments: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top customers by revenue."""
    columns = [
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "sale_count",
        "revenue",
        "avg_ticket",
    ]
    return top_n(
        segments.selectExpr(*columns), limit, "revenue", "customer_id", "revenue_rank"
    )


def vip_ranking(segments: DataFrame) -> DataFrame:
    """Rank all VIPs by revenue, adding each one's share of VIP revenue and the VIP average ticket for comparison."""
    columns = [
        "customer_id",
        "customer_name",
        "region",
        "sale_count",
        "revenue",
        "avg_ticket",
    ]
    ranked_df = with_window_columns(
        segments.filter(IS_VIP).selectExpr(*columns),
        order_by=["-revenue", "customer_id"],
        vip_rank=row_number(),
        vips=group_total("1L"),
        vip_revenue=group_total("revenue"),
        vip_tickets=group_total("avg_ticket"),
    )
    return ranked_df.selectExpr(
        *columns,
        "vip_rank",
        f"{money.safe_ratio('revenue', 'vip_revenue')} AS share_of_vip_revenue",
        f"{money.safe_ratio('vip_tickets', 'vips')} AS vip_avg_ticket",
    )


def preferred_channel(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate sales by segment and channel, and flag each segment's highest-revenue channel. Ties go to online."""
    per_customer = sales.groupBy("customer_id", "channel").agg(
        *measures("sale_count", "revenue")
    )
    window_spec = (
        f"PARTITION BY segment ORDER BY revenue DESC, channel != '{labels.ONLINE}'"
    )
    return (
        per_customer.join(segments.selectExpr("customer_id", "segment"), "customer_id")
        .groupBy("segment", "channel")
        .agg(
            *named(
                sale_count="sum(sale_count)",
                unique_customers="count(*)",
                revenue=money.total("revenue"),
            )
        )
        .selectExpr(
            "*",
            f"{money.safe_ratio('revenue', 'sum(revenue) OVER (PARTITION BY segment)')} AS revenue_share",
            f"row_number() OVER ({window_spec}) = 1 AS preferred",
        )
    )


def state_coverage(segments: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, VIPs and revenue for all 27 states, including those without customers."""
    metrics = {
        "customer_count": "count(*)",
        "buyer_count": "count_if(sale_count > 0)",
        "vip_count": f"count_if({IS_VIP})",
        "revenue": money.total("revenue"),
    }
    state_totals = build_states_lookup(segments.sparkSession).join(
        segments.groupBy("state").agg(*named(**metrics)), "state", "left"
    )
    return with_columns(
        state_totals, **{name: f"coalesce({name}, 0)" for name in metrics}
    )
