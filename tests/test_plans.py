"""Tests that physical plans scale to large, skewed inputs."""

import re
from datetime import date

import pytest

from balcao.functions.expressions import named
from balcao.operators.dedupe import get_rows_to_upsert
from balcao.operators.joins import lookup, salted_lookup, with_keys_in
from balcao.operators.ordered import rank_by
from balcao.plans.queries import gold_customer_segments
from balcao.plans.views import ExportViews
from balcao.reports import queries as reports
from balcao.reports.filters import Filters
from balcao.storage.spec import TableSpec
from balcao.tables import gold
from balcao.tables.glossary import columns
from tests.support import get_final_plan, collect_sorted_rows, settings

# Lower Spark's size thresholds so that small test inputs are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_max_task_share(df):
    """Return the fraction of rows in the largest task. Reading ``id`` stops column pruning from shrinking the rows."""
    by_task = df.selectExpr("spark_partition_id() AS task", "id").groupBy("task")
    sizes = [
        size
        for _, size, _ in collect_sorted_rows(
            by_task.agg(*named(size="count(*)", last="max(id)"))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 12).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS k", "xxhash64(id) AS id"
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, hot_facts):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup(hot_facts, hot_facts.groupBy("k").count(), "k")
        assert "skew=true" in get_final_plan(joined_df.groupBy("k").max("id", "count"))
        assert get_max_task_share(joined_df.filter("count > 0")) < 0.15


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_salting_distributes_hot_key_without_aqe(spark, hot_facts, hot_key):
    fact_df = hot_facts.selectExpr(f"if(k = '0', {hot_key}, k) AS k", "id")
    dimension_df = spark.range(1000).selectExpr("string(id) AS k", "id AS v")
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_lookup(fact_df, dimension_df, "k", "id")
        assert get_max_task_share(joined_df) < 0.15
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.join(dimension_df, "k", "left")
        )


def test_small_dimension_is_broadcast_without_salting(spark, hot_facts):
    plan = get_final_plan(
        salted_lookup(
            hot_facts, spark.range(9).selectExpr("string(id) AS k"), "k", "id", "inner"
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_rank_by_distributes_tied_rows_across_tasks(spark, hot_facts):
    with settings(spark, LARGE_SCALE_CONF):
        ranked_df = rank_by(hot_facts.selectExpr("*", "0 AS v"), "v", "id", "n")
        assert get_max_task_share(ranked_df.filter("n > 0")) < 0.15
        assert "SinglePartition" not in get_final_plan(ranked_df)


def test_duplicates_are_dropped_before_shuffle(spark, small_sample):
    plan = get_final_plan(ExportViews(spark, small_sample).products)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_upsert_deduplicates_before_its_only_shuffle(spark, hot_facts):
    plan = get_final_plan(
        get_rows_to_upsert(hot_facts.filter("k = '1'"), hot_facts, ["k"], ["id"])
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_outlier_threshold_reuses_sales_exchange(spark, small_sample):
    daily_df = ExportViews(spark, small_sample).daily_sales
    daily_df.collect()
    assert "ReusedExchange" in daily_df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_pushes_down_filters_and_prunes_columns(spark, published):
    filters = Filters((date(2025, 12, 1), date(2025, 12, 31)), channel="ecommerce")
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            reports.commercial_dashboard(spark, published.location, filters)
        )
    assert re.search(
        r"PartitionFilters: .*>= 2025-12-01.*PushedFilters: .*EqualTo\(channel,ecommerce\)",
        plan,
    )
    assert "customer_name" not in plan


@pytest.mark.parametrize(("keys", "broadcast"), [(5, True), (20_000, False)])
def test_key_filter_avoids_shuffle_when_actual_key_set_is_small(
    spark, namespace, keys, broadcast
):
    table = namespace.table(
        TableSpec("ids", "Sale ids.", columns("sale_id"), key=("sale_id",))
    )
    table.replace(spark.range(50_000).selectExpr("string(id) AS sale_id"))
    overestimated_keys_df = (
        table.read().join(table.read(), "sale_id").filter(f"int(sale_id) < {keys}")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        matched_df = with_keys_in(table.read(), overestimated_keys_df, ["sale_id"])
        assert (
            "Exchange hashpartitioning" not in get_final_plan(matched_df)
        ) == broadcast
        assert matched_df.count() == keys


def test_plan_check_detects_unpartitioned_window_upstream_of_stored_table(
    spark, executed_plans, awkward, monkeypatch
):
    rank_expr = "row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank"
    monkeypatch.setattr(gold, "rank_by", lambda df, *_: df.selectExpr("*", rank_expr))
    with pytest.raises(
        AssertionError, match="unscalable.*Window"
    ), executed_plans.all_scalable(spark):
        gold_customer_segments(spark, awkward)
