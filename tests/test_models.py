"""Tests for model quality against holdout baselines, data leakage past the cutoff, and sparse or empty inputs."""

import random
from collections import Counter
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest

from balcao.models import forecast, queries, recommendations
from balcao.models.evaluation import quality_table_spec
from balcao.session import run_concurrently
from balcao.sources.exports import RAW_PRODUCTS, RAW_SALES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    customer,
    collect_as_dict,
    product,
    read_records,
    collect_sorted_rows,
    sale,
    write_exports,
)

MODELS = [
    queries.customer_clusters,
    queries.churn_scores,
    queries.product_recommendations,
    queries.demand_forecast,
    queries.category_suggestions,
]


def figures(namespace, model):
    return collect_as_dict(namespace.read(quality_table_spec(model)), "metric", "value")


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_recommendations_match_brute_force_top_mixture_scores(spark):
    rng = random.Random(2)
    purchases = {
        (f"c{buyer}", int(80 * rng.random() ** 2))
        for buyer in range(30)
        for _ in range(12)
    }
    item_counts = Counter(item for _, item in purchases)
    category_counts = Counter(item % 8 for _, item in purchases)
    purchases_df = spark.createDataFrame(
        [(buyer, str(item), str(item % 8)) for buyer, item in purchases]
    )
    purchases_df = purchases_df.toDF("customer_id", "product_id", "category")
    recommended = collect_sorted_rows(
        recommendations.recommend(
            purchases_df, recommendations.fit_popularity_model(purchases_df)
        ),
        "customer_id",
        "score",
    )

    for buyer in {buyer for buyer, _ in purchases}:
        affinity = Counter(
            item % 8 for customer_id, item in purchases if customer_id == buyer
        )
        global_weight = (
            recommendations.GLOBAL_PRIOR_STRENGTH
            + recommendations.GLOBAL_MIXTURE_WEIGHT * affinity.total()
        )
        expected_scores = [
            count
            * (
                global_weight / len(purchases)
                + affinity[item % 8] / category_counts[item % 8]
            )
            / (global_weight + affinity.total())
            for item, count in item_counts.items()
            if (buyer, item) not in purchases
        ]
        assert sorted(
            score for customer_id, score in recommended if customer_id == buyer
        ) == pytest.approx(sorted(expected_scores)[-10:])


def test_forecast_uses_full_history_with_decaying_weights(spark):
    daily_df = spark.range(365).selectExpr(
        "'A' AS category", "DATE '2025-12-28' - int(id) AS sale_date", "id"
    )
    daily_df = daily_df.selectExpr(
        "category", "sale_date", "if(id < 100, 10L, 50L) AS units"
    )
    for half_life, expected in [(56, 10), (1000, 50)]:
        forecast_df = forecast.forecast_units(
            daily_df, date(2025, 12, 28), half_life=half_life
        )
        assert set(collect_sorted_rows(forecast_df, "predicted_units")) == {(expected,)}


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(spark):
    walk_in_df = spark.range(9000).selectExpr(
        "'walk-in' AS customer_id", "string(id) AS product_id", "'A' AS category"
    )
    purchases_df = walk_in_df.union(
        spark.sql("VALUES ('other', 'x', NULL), ('other', 'y', 'B')")
    )
    recommended_df = recommendations.recommend(
        purchases_df, recommendations.fit_popularity_model(purchases_df)
    )
    assert collect_sorted_rows(
        recommended_df.filter("customer_id = 'walk-in'"), "product_id"
    ) == [("x",), ("y",)]


@pytest.mark.parametrize("sample", ["medium_sample", "large_sample"])
def test_category_accuracy_meets_first_word_baseline_within_tolerance(
    spark, namespace, request, sample
):
    folder = request.getfixturevalue(sample)
    result = queries.category_suggestions(spark, folder, namespace)
    baseline = connect_duckdb(folder, "silver_products").sql("""
        WITH named AS (
            SELECT *, lower(split_part(product_name, ' ', 1)) AS word,
                   coalesce(category IS NOT NULL AND created_at < '2025-07-01', false) AS learned
            FROM silver_products
        ), votes AS (
            SELECT word, category AS guess FROM named WHERE learned GROUP BY word, category
            QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, category) = 1
        )
        SELECT count(*), avg(coalesce(guess = category, false)::INT) FILTER (category IS NOT NULL)
        FROM named LEFT JOIN votes USING (word) WHERE NOT learned
        """)
    [(product_count, baseline_accuracy)] = baseline.fetchall()
    assert (
        result.filter(
            "confidence BETWEEN 0 AND 1 AND suggested_category IS NOT NULL"
        ).count()
        == product_count
    )
    assert figures(namespace, "category")["accuracy"] >= baseline_accuracy - 0.02


@pytest.mark.parametrize(
    ("model", "first_unseen", "outcome"),
    [
        (queries.churn_scores, datetime(2025, 12, 1), "churned"),
        (queries.product_recommendations, datetime(2025, 12, 13), ""),
        (queries.demand_forecast, datetime(2025, 12, 29), "actual_units"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, small_sample, tmp_path, model, first_unseen, outcome
):
    sales = {
        row["sale_id"]: row
        for row in read_records(small_sample, RAW_SALES)
        if row["sold_at"]
    }.values()
    pre_cutoff_sales = [row for row in sales if row["sold_at"] < first_unseen]
    products = read_records(small_sample, RAW_PRODUCTS)
    full_data_predictions, pre_cutoff_predictions = (
        collect_sorted_rows(
            model(
                spark,
                write_exports(tmp_path / name, raw_sales=rows, raw_products=products),
            ).drop(outcome)
        )
        for name, rows in (("all", sales), ("earlier", pre_cutoff_sales))
    )
    assert_same_rows(full_data_predictions, pre_cutoff_predictions)


def test_category_suggestion_is_null_without_training_data(spark, tmp_path):
    folder = write_exports(tmp_path, raw_products=[product("p1", created_at=None)])
    assert collect_sorted_rows(queries.category_suggestions(spark, folder)) == [
        ("p1", "Cozinha", None, None)
    ]


@pytest.mark.parametrize(
    ("model", "rows"), list(zip(MODELS, [1, 1, 0, 14, 1], strict=True))
)
def test_models_handle_edge_case_single_sale_and_empty_inputs(
    spark, executed_plans, awkward, empty, tmp_path, model, rows
):
    single_sale_folder = write_exports(
        tmp_path,
        raw_sales=[sale("s", sold_at=datetime(2025, 11, 1))],
        raw_products=[
            product("p1"),
            product(
                "p2", product_name=None, brand=None, category=None, current_price=1.0
            ),
        ],
        raw_customers=[customer("c1")],
    )

    def collect_predictions(folder):
        with executed_plans.all_scalable(spark):
            return collect_sorted_rows(model(spark, folder).drop("category"))

    edge_case_rows, single_sale_rows, empty_input_rows = run_concurrently(
        spark,
        *(
            partial(collect_predictions, folder)
            for folder in (awkward, single_sale_folder, empty)
        ),
    )
    assert edge_case_rows
    assert (len(single_sale_rows), empty_input_rows) == (rows, [])
    assert all(
        value is not None and value == value
        for row in edge_case_rows + single_sale_rows
        for value in row
    )
