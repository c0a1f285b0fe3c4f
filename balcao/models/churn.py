"""Customer churn prediction using logistic regression on purchase recency and frequency.

The model is trained on customer snapshots taken one horizon before the cutoff, so their labels are known by the cutoff.
"""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from balcao.functions import money
from balcao.functions.calendar import day
from balcao.functions.expressions import create_literal_df, named
from balcao.functions.measures import measures
from balcao.session import run_concurrently
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import REAL, TEXT, columns

HORIZON = timedelta(weeks=6)

# Expected number of purchase days since the customer's last purchase, given their historical purchase rate.
_MISSED_PURCHASES_EXPR = "recency_days * purchase_days / (active_days + 14)"
FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "ln(purchase_days)",
    "recent_frequency": "log1p(recent_days)",
    "missed_purchases": f"log1p({_MISSED_PURCHASES_EXPR})",
}
INTERCEPT = "intercept"

CHURN_MODEL = TableSpec(
    "churn_model",
    "The weights of the logistic regression that predicts churn.",
    columns(
        feature=(TEXT, "Name of the feature, or 'intercept'."),
        weight=(REAL, "Its weight in the log odds."),
    ),
    key=("feature",),
)


def build_snapshots(
    sales: DataFrame, cutoffs: list[date], horizon: timedelta = HORIZON
) -> DataFrame:
    """Build a point-in-time snapshot of each customer at each ``cutoff``.

    The ``churned`` label means no purchases in the following horizon. No other column uses data after the cutoff.
    """
    cutoff_filter = "FILTER (WHERE age >= 0)"
    return (
        sales.groupBy("customer_id", "sale_date")
        .agg(*measures("sale_count", "revenue"))
        .selectExpr("*", f"explode(array({', '.join(map(day, cutoffs))})) AS cutoff")
        .selectExpr("*", "datediff(cutoff, sale_date) AS age")
        .groupBy("cutoff", "customer_id")
        .agg(
            *named(
                recency_days=f"min(age) {cutoff_filter}",
                sale_count=f"sum(sale_count) {cutoff_filter}",
                revenue=money.total("revenue", "age >= 0"),
                purchase_days=f"count(*) {cutoff_filter}",
                active_days=f"max(age) - min(age) {cutoff_filter}",
                recent_days=f"count_if(age >= 0 AND age < {horizon.days})",
                churned=f"count_if(age < 0 AND age >= -{horizon.days}) = 0",
            )
        )
        .filter("purchase_days > 0")
    )


def fit_churn(snapshots: DataFrame) -> DataFrame:
    """Train on labeled snapshots, falling back to the smoothed churn rate if only one class is present."""
    num_churned, num_retained = snapshots.selectExpr(
        "count_if(churned)", "count_if(NOT churned)"
    ).first()
    weights = {INTERCEPT: math.log((num_churned + 1) / (num_retained + 1))}
    if num_churned and num_retained:
        feature_vector = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
        training = snapshots.select(
            feature_vector.alias("features"), *named(label="double(churned)")
        )
        model = LogisticRegression(
            regParam=1 / (num_churned + num_retained), maxIter=50, tol=1e-4
        ).fit(training)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.tolist(), strict=True)),
        }
    return create_literal_df(
        snapshots.sparkSession, weights.items(), CHURN_MODEL.schema
    )


def score_churn(snapshots: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to snapshots."""
    terms = {INTERCEPT: "1", **FEATURES}
    log_odds = " + ".join(
        f"({weight!r}D) * {terms[feature]}"
        for feature, weight in sorted(model.collect())
    )
    return snapshots.selectExpr(
        "*", f"1 / (1 + exp(-({log_odds}))) AS churn_probability"
    )


def evaluate_churn(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC with a recency-only baseline, and mean squared error with a constant churn rate baseline."""

    def compute_auc(score_col: str) -> float:
        scores_and_labels = predictions.selectExpr(
            f"double({score_col}) AS rawPrediction", "double(churned) AS label"
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)

    model_auc, recency_auc = run_concurrently(
        predictions.sparkSession,
        lambda: compute_auc("churn_probability"),
        lambda: compute_auc("recency_days"),
    )
    has_both_classes = expr("min(churned) != max(churned)")
    return predictions.select(
        when(has_both_classes, model_auc).alias("auc"),
        when(has_both_classes, recency_auc).alias("recency_auc"),
        *named(
            squared_error="avg(pow(churn_probability - int(churned), 2))",
            constant_squared_error="var_pop(int(churned))",
        ),
    )
