"""Customer behavior over time. Window functions run on daily or monthly aggregates, never on raw sales."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from balcao.functions import labels, money
from balcao.functions.calendar import day
from balcao.functions.expressions import named, explode_rows, quoted
from balcao.functions.measures import measures
from balcao.operators.quantiles import exact_quantiles
from balcao.policy import EXPORT_DATE
from balcao.storage.scratch import checkpoint_eagerly

# Metric expression for each score. Recency is negated so that higher is always better.
RFM_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "sale_count",
    "m_score": "revenue",
}


def calibrate_thresholds(
    segments: DataFrame,
    vip_share: Fraction = Fraction(2, 10),
    top_tier_share: Fraction = Fraction(5, 10),
) -> DataFrame:
    """Compute exact revenue thresholds for the target customer shares and summarize the resulting segments.

    Customers tied on revenue share a segment, so it can exceed its target share. ``current_count`` is the segment's
    size before recalibration.
    """
    customers = checkpoint_eagerly(
        segments.selectExpr("segment", "revenue", "-revenue AS descending")
    )
    cutoffs = exact_quantiles(
        customers, "descending", [vip_share, vip_share + top_tier_share]
    )
    proposed_tiers = customers.withColumn(
        "cuts", cutoffs.selectExpr("quantiles").scalar()
    ).selectExpr("*", "size(filter(cuts, cut -> descending > cut)) AS tier")
    summary_expr = explode_rows(
        {
            "segment": quoted(segment),
            "min_revenue": money.to_amount(
                "0" if segment == labels.REGULAR else f"-max(cuts[{tier}])"
            ),
            "customer_count": f"count_if(tier = {tier})",
            "revenue": money.total(f"if(tier = {tier}, revenue, NULL)"),
            "current_count": f"count_if(segment = {quoted(segment)})",
            "everyone": "count(*)",
        }
        for tier, segment in enumerate(labels.SEGMENTS)
    )
    return (
        proposed_tiers.selectExpr(summary_expr).filter("everyone > 0").drop("everyone")
    )


def build_buyer_profiles(
    sales: DataFrame, customers: DataFrame, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and revenue for registered customers with a purchase on or before ``as_of``."""
    return (
        sales.filter(f"sale_date <= {day(as_of)}")
        .groupBy("customer_id")
        .agg(
            *named(recency_days=f"datediff({day(as_of)}, max(sale_date))"),
            *measures("sale_count", "revenue"),
        )
        .join(customers, "customer_id", "left_semi")
    )


def rfm_scores(profiles: DataFrame, levels: int = 5) -> DataFrame:
    """Score buyers from 1 to ``levels`` on each RFM metric, based on the share of buyers ranked strictly lower.

    With five levels, a value exceeds the k-th quintile if and only if at least k/5 of buyers rank lower, so a few
    exact quantile cutoffs replace three global rankings.
    """
    profiles = checkpoint_eagerly(profiles)
    metrics = profiles.selectExpr(
        explode_rows(
            {"score": quoted(name), "value": money.to_amount(expr)}
            for name, expr in RFM_EXPRESSIONS.items()
        )
    )
    cutoffs = exact_quantiles(
        metrics,
        "value",
        [Fraction(level, levels) for level in range(1, levels)],
        within=["score"],
    )
    cutoffs_by_score = cutoffs.selectExpr(
        "map_from_entries(collect_list(struct(score, quantiles)))"
    ).scalar()
    score_exprs = [
        f"1 + size(filter(cuts['{name}'], cut -> {expr} > cut)) AS {name}"
        for name, expr in RFM_EXPRESSIONS.items()
    ]
    return profiles.withColumn("cuts", cutoffs_by_score).selectExpr(
        *profiles.columns, *score_exprs
    )


def find_inactive_customers(
    product_sales: DataFrame,
    customers: DataFrame,
    as_of: date = EXPORT_DATE,
    max_idle_days: int = 60,
) -> DataFrame:
    """Find customers who never bought or last bought over ``max_idle_days`` ago, with their top category by revenue."""
    purchase_history = (
        product_sales.filter(f"sale_date <= {day(as_of)}")
        .groupBy("customer_id", "category")
        .agg(*measures("revenue", "last_purchase"))
        .groupBy("customer_id")
        .agg(
            *named(
                last_purchase="max(last_purchase)",
                idle_days=f"datediff({day(as_of)}, max(last_purchase))",
                revenue=money.total("revenue"),
                top_category="min(struct(-revenue, category)).category",
            )
        )
    )
    return (
        customers.join(purchase_history, "customer_id", "left")
        .filter(f"idle_days IS NULL OR idle_days > {max_idle_days}")
        .selectExpr(
            "customer_id",
            "customer_name",
            "region",
            "if(idle_days IS NULL, 'never_bought', 'lapsed') AS reason",
            "last_purchase",
            "idle_days",
            "coalesce(revenue, 0) AS revenue",
            "top_category",
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    return (
        sales.groupBy("customer_id", *named(month="trunc(sale_date, 'month')"))
        .agg(*measures("revenue"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            *named(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(*named(active_customers="count(*)"), *measures("revenue"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarize the number of days between consecutive purchase dates for each repeat buyer."""
    previous_date = "lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date)"
    return (
        sales.selectExpr("customer_id", "sale_date")
        .distinct()
        .selectExpr("*", f"datediff(sale_date, {previous_date}) AS gap")
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named(
                purchase_days="count(*) + 1",
                mean_gap_days="avg(gap)",
                median_gap_days="median(gap)",
                longest_gap_days="max(gap)",
                last_gap_days="max_by(gap, sale_date)",
            )
        )
    )
