"""Daily unit forecasts per category: the category's level times a day-of-week seasonality shared by all categories.

Both are recency-weighted medians over the full history, so outliers such as Black Friday, Christmas and occasional
bulk orders do not distort the forecast as they would a moving average.
"""

from datetime import date

from pyspark.sql import DataFrame

from balcao.functions.calendar import day
from balcao.functions.expressions import named
from balcao.functions.measures import measures
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import REAL, columns

HALF_LIFE_DAYS = 56
BASELINE_DAYS = 28

FORECASTS = TableSpec(
    "demand_forecast",
    "Forecast units per category and day.",
    columns(
        "category",
        "sale_date",
        predicted_units=(REAL, "The forecast."),
        baseline_units=(
            REAL,
            f"The category's mean daily units over the last {BASELINE_DAYS} days, to compare with.",
        ),
    ),
    key=("category", "sale_date"),
)


def aggregate_daily_units(product_sales: DataFrame) -> DataFrame:
    """Sum units by category and date. Dates without sales are omitted."""
    return product_sales.groupBy("category", "sale_date").agg(*measures("units"))


def forecast_units(
    daily_units: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``horizon_days`` days past ``cutoff`` from all sales up to it, for each category with sales by then.

    Weights decay exponentially, halving every ``half_life`` days. Days with no sales in any category are excluded.
    """
    training = daily_units.filter(f"sale_date <= {day(cutoff)}")
    weight_expr = f"greatest(1L, bigint(1e9 * pow(0.5, datediff({day(cutoff)}, sale_date) / {half_life})))"
    history = (
        training.groupBy("category")
        .agg(*named(first_sale="min(sale_date)"))
        .withColumn(
            "trading_days", training.selectExpr("collect_set(sale_date)").scalar()
        )
        .selectExpr("category", "first_sale", "explode(trading_days) AS sale_date")
        .filter("sale_date >= first_sale")
        .join(training, ["category", "sale_date"], "left")
        .selectExpr("category", "sale_date", "coalesce(units, 0) AS units")
    )
    weekday_medians = (
        training.groupBy("sale_date")
        .agg(*named(units="sum(units)"))
        .groupBy(*named(weekday="dayofweek(sale_date)"))
        .agg(*named(typical=f"percentile(units, 0.5, {weight_expr})"))
        .selectExpr("map_from_entries(collect_list(struct(weekday, typical)))")
        .scalar()
    )
    median_expr = "try_element_at(typical_totals, dayofweek(sale_date))"
    in_baseline_window = f"sale_date > {day(cutoff)} - {BASELINE_DAYS}"
    return (
        history.withColumn("typical_totals", weekday_medians)
        .groupBy("category")
        .agg(
            *named(
                share=f"percentile(try_divide(units, {median_expr}), 0.5, {weight_expr})",
                baseline_units=f"sum(if({in_baseline_window}, units, 0)) / {BASELINE_DAYS}",
            )
        )
        .withColumn("typical_totals", weekday_medians)
        .selectExpr(
            "*",
            f"explode(sequence({day(cutoff)} + 1, {day(cutoff)} + {horizon_days})) AS sale_date",
        )
        .selectExpr(
            "category",
            "sale_date",
            f"coalesce(share * {median_expr}, 0) AS predicted_units",
            "baseline_units",
        )
    )


def with_actuals(forecasts: DataFrame, daily_units: DataFrame) -> DataFrame:
    """Add ``actual_units`` to each forecast row, defaulting to 0 for days without sales."""
    joined = forecasts.join(daily_units, ["category", "sale_date"], "left")
    return joined.selectExpr(*forecasts.columns, "coalesce(units, 0) AS actual_units")


def evaluate_forecast(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return forecasts_with_actuals.selectExpr(
        "sum(abs(predicted_units - actual_units)) AS absolute_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_absolute_error",
    )
