"""Queries that train, persist and apply each model, evaluating it on held-out data.

Each query reads an export folder or a published namespace and writes to ``target`` (a scratch namespace by default).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.analytics.customers import build_buyer_profiles
from balcao.functions.calendar import day
from balcao.functions.expressions import create_literal_df
from balcao.models import categories, churn, clusters, forecast, recommendations
from balcao.models.evaluation import report_quality
from balcao.plans.views import open_tables
from balcao.policy import EXPORT_DATE
from balcao.session import run_concurrently
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly


def customer_clusters(
    spark: SparkSession,
    folder: str,
    target: Namespace | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Group buyers into five clusters for comparison with the rule-based segments."""
    tables = open_tables(spark, folder)
    target = target or Namespace.scratch(spark)
    profiles = checkpoint_eagerly(
        build_buyer_profiles(tables.sales, tables.customers, as_of)
    )
    return clusters.assign_clusters(
        profiles, target.store(clusters.CLUSTER_MODEL, clusters.fit_clusters(profiles))
    )


def churn_scores(
    spark: SparkSession,
    folder: str,
    target: Namespace | None = None,
    as_of: date = date(2025, 11, 30),
) -> DataFrame:
    """Return each buyer's probability of no purchases in the six weeks after ``as_of``, with the actual outcome."""
    tables = open_tables(spark, folder)
    target = target or Namespace.scratch(spark)
    snapshots = checkpoint_eagerly(
        churn.build_snapshots(tables.sales, [as_of - churn.HORIZON, as_of])
    )
    model = target.store(
        churn.CHURN_MODEL, churn.fit_churn(snapshots.filter(f"cutoff < {day(as_of)}"))
    )
    scored = churn.score_churn(snapshots.filter(f"cutoff = {day(as_of)}"), model)
    report_quality(target, "churn", churn.evaluate_churn(scored))
    return scored.selectExpr(
        "customer_id",
        "recency_days",
        "sale_count",
        "revenue",
        "churn_probability",
        "churned",
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    target: Namespace | None = None,
    as_of: date = date(2025, 12, 12),
) -> DataFrame:
    """Recommend the top ten products for each buyer, based on purchases up to ``as_of``."""
    tables, target = open_tables(
        spark, folder
    ).for_many_passes(), target or Namespace.scratch(spark)
    purchases = checkpoint_eagerly(
        recommendations.get_purchased_products(
            tables.sales.filter(f"sale_date <= {day(as_of)}"), tables.products
        )
    )
    model = target.store(
        recommendations.RECOMMENDATION_MODEL,
        recommendations.fit_popularity_model(purchases),
    )
    holdout_sales = tables.sales.filter(f"sale_date > {day(as_of)}")
    recommended, baseline_hits = run_concurrently(
        spark,
        lambda: target.store(
            recommendations.RECOMMENDATIONS, recommendations.recommend(purchases, model)
        ),
        lambda: recommendations.count_hits(
            recommendations.recommend(purchases, model, by_category=False),
            holdout_sales,
        ),
    )
    hits = [(recommendations.count_hits(recommended, holdout_sales), baseline_hits)]
    report_quality(
        target,
        "recommendation",
        create_literal_df(spark, hits, "hits bigint, baseline_hits bigint"),
    )
    return recommended


def demand_forecast(
    spark: SparkSession,
    folder: str,
    target: Namespace | None = None,
    as_of: date = date(2025, 12, 28),
) -> DataFrame:
    """Forecast units per category for the two weeks after ``as_of``, with a moving-average baseline and actuals."""
    tables = open_tables(spark, folder)
    target = target or Namespace.scratch(spark)
    daily_units = checkpoint_eagerly(
        forecast.aggregate_daily_units(tables.product_sales)
    )
    backtest = forecast.with_actuals(
        target.store(forecast.FORECASTS, forecast.forecast_units(daily_units, as_of)),
        daily_units,
    )
    report_quality(target, "forecast", forecast.evaluate_forecast(backtest))
    return backtest


def category_suggestions(
    spark: SparkSession,
    folder: str,
    target: Namespace | None = None,
    as_of: date = date(2025, 6, 30),
) -> DataFrame:
    """Predict a category for products that are uncategorized or were created after ``as_of``."""
    tables = open_tables(spark, folder)
    target = target or Namespace.scratch(spark)
    products = tables.reusable(tables.products)
    is_training_row = f"(category IS NOT NULL AND date(created_at) <= {day(as_of)})"
    model = target.store(
        categories.CATEGORY_MODEL,
        categories.fit_categories(products.filter(is_training_row)),
    )
    suggestions = checkpoint_eagerly(
        categories.suggest_categories(
            products.filter(f"{is_training_row} IS NOT TRUE"), model
        )
    )
    report_quality(target, "category", categories.evaluate_suggestions(suggestions))
    return suggestions
