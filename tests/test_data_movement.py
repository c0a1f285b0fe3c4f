"""Large-table code paths minimize shuffled rows and columns, and match the results of small-table paths."""

from datetime import datetime
from decimal import Decimal

import pytest
from balcao.incremental.restatement import (
    LABEL_COLUMNS,
    count_label_transitions,
    restate,
)
from balcao.models import recommendations
from balcao.operators import dedupe, joins
from balcao.plans import queries
from balcao.plans.marts import MartWriter
from balcao.plans.refresh import Refresh, RefreshStatus
from balcao.plans.views import open_tables
from balcao.policy import Policy
from balcao.reports.queries import question_benchmark
from balcao.sources.exports import RAW_PRODUCTS, RAW_QUOTES, RAW_SALES, SALES_FEED
from balcao.storage.spec import TableSpec
from balcao.streaming import promotions, quotes
from balcao.tables import silver, specs
from balcao.tables.glossary import columns
from tests.support import (
    customer,
    make_feed_record,
    get_final_plan,
    make_df,
    collect_as_dict,
    product,
    quote,
    collect_sorted_rows,
    sale,
    settings,
    write_exports,
)
from tests.test_streaming import write_landing_file

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": 1}
PAIRS = TableSpec(
    "pairs",
    "Quoted products.",
    columns("product_id", "competitor", "brand", "category"),
    ("product_id", "competitor"),
)


def get_shuffle_stats(df):
    """Execute ``df`` and return the column names and row count of each shuffle in its plan."""

    def iter_shuffles(node):
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for child_index in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(child_index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        return list(iter_shuffles(execution.executedPlan()))


def count_shuffled_rows(df, *column_names):
    return sum(
        count
        for shuffled_columns, count in get_shuffle_stats(df)
        if shuffled_columns.issuperset(column_names)
    )


@pytest.fixture
def changed_pairs(spark):
    unchanged = [(f"p{i}", "a", "x", "y") for i in range(200)]
    before = [
        *unchanged,
        ("p1", None, "x", None),
        (None, "p1", "x", "y"),
        (None, None, "x", "y"),
    ]
    after = [
        *unchanged,
        ("p1", None, None, "x"),
        (None, "p1", "x", "y"),
        ("new", None, None, None),
    ]
    return [spark.createDataFrame(rows, PAIRS.schema) for rows in (before, after)]


def test_colocated_lookups_shuffle_facts_once_and_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3000)
    facts_df = spark.range(30_000).selectExpr(
        "id", "nullif(id DIV 27000, 1) AS day", "if(id % 2 = 0, 0, id) AS a"
    )
    facts_df = facts_df.selectExpr("*", "nullif(id % 50, 7) AS b")
    lookup_a_df, lookup_b_df = (
        spark.range(40).selectExpr(f"id AS {key}", f"-id AS of_{key}") for key in "ab"
    )
    with settings(spark, NO_BROADCAST):
        joined_df = joins.colocated_lookups(
            facts_df, "day", "a", "id", a=lookup_a_df, b=lookup_b_df
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left"),
            *joined_df.columns,
        )
        assert count_shuffled_rows(joined_df, "id") == 30_000
        task_counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(collect_as_dict(task_counts_df, "task", "count").values()) < 4000


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame most recently written to each table, after layout, keyed by table spec."""
    latest_writes = {}
    original_lay_out = TableSpec.lay_out

    def capture_write(spec, *args):
        latest_writes[spec] = original_lay_out(spec, *args)
        return latest_writes[spec]

    monkeypatch.setattr(TableSpec, "lay_out", capture_write)
    return latest_writes


def assert_sales_shuffled_once_and_pruned(detail_df):
    [shuffled_columns] = [
        column_names
        for column_names, _ in get_shuffle_stats(detail_df)
        if "sale_id" in column_names
    ]
    assert not shuffled_columns & {
        "product_name",
        "customer_name",
        "weekday",
        "revenue",
    }


def test_restatement_does_not_shuffle_wide_sales_detail(published_copy, written):
    restate(published_copy, Policy(vip_from=Decimal(50000)))
    assert_sales_shuffled_once_and_pruned(written[specs.GOLD_SALES_DETAIL])


def test_failed_validation_does_not_copy_full_export_to_scratch(
    spark, namespace, tmp_path, monkeypatch
):
    sales = [sale(f"s{i}", quantity=i) for i in range(300)]
    folder = write_exports(
        tmp_path / "exports", raw_sales=[*sales, sale("s5", quantity=-1)]
    )
    scratch_paths = [str(tmp_path / "scratch" / str(i)) for i in range(9)]
    monkeypatch.setattr(
        "balcao.storage.scratch.scratch_folder", lambda _spark: scratch_paths.pop()
    )
    with settings(spark, NO_BROADCAST):
        result = Refresh(namespace, folder, strict=True).run([specs.SILVER_SALES])[
            specs.SILVER_SALES
        ]
    assert (result.status, result.violating_rows) == (RefreshStatus.FAILED, 2)
    scratch_df = spark.read.schema(RAW_SALES.schema).parquet(
        str(tmp_path / "scratch" / "*" / "rows")
    )
    assert collect_sorted_rows(scratch_df, "sale_id", "quantity") == [("s5", -1)]


def run_and_count_state_rows(job, landing_path):
    running_job = job.start(str(landing_path))
    running_job.wait()
    return sum(
        state.numRowsTotal
        for query in running_job.queries
        for state in query.lastProgress.stateOperators
    )


def test_flash_quote_sales_keep_smallest_duplicate_without_per_sale_state(
    spark, namespace, tmp_path
):
    tables = open_tables(
        spark, write_exports(tmp_path / "exports", raw_products=[product("p1")])
    )
    job = quotes.FlashQuoteSales(namespace, tables)
    noon = datetime(2025, 12, 1, 12)
    write_landing_file(tmp_path, RAW_QUOTES, [quote("p1", "a", 10.0)])
    # Deduplication keeps the smallest record even if it is invalid, which retracts an earlier
    # valid sale and suppresses a larger valid duplicate that arrives later.
    for quantities, expected_units in [
        ({"s1": 5, "s2": 20, "s3": 0}, 25),
        ({"s1": 3, "s2": -1, "s3": 7, "s4": 100}, 103),
    ]:
        write_landing_file(
            tmp_path,
            RAW_SALES,
            [
                sale(sale_id, sold_at=noon, quantity=quantity)
                for sale_id, quantity in quantities.items()
            ],
        )
        assert run_and_count_state_rows(job, tmp_path) == 0
        assert collect_sorted_rows(job.result(), "units_after") == [(expected_units,)]


@pytest.fixture
def one_sale(tmp_path):
    return write_exports(
        tmp_path / "exports",
        raw_sales=[sale("s1")],
        raw_products=[product("p1")],
        raw_customers=[customer("c1")],
    )


def test_resumed_refresh_does_not_shuffle_wide_sales_detail(
    namespace, one_sale, written
):
    Refresh(namespace, one_sale).run([specs.GOLD_CUSTOMER_SEGMENTS])
    Refresh(namespace, one_sale, resume=True).run([specs.GOLD_SALES_DETAIL])
    assert_sales_shuffled_once_and_pruned(written[specs.GOLD_SALES_DETAIL])


def test_question_benchmark_builds_marts_without_shuffling_wide_sales_detail(
    spark, one_sale, written
):
    question_benchmark(spark, one_sale)
    assert_sales_shuffled_once_and_pruned(written[specs.GOLD_SALES_DETAIL])


def test_vip_promotions_state_contains_only_feed_sales(spark, namespace, tmp_path):
    sales = [sale(f"s{i}") for i in range(100)]
    tables = open_tables(
        spark,
        write_exports(
            tmp_path / "exports", raw_sales=sales, raw_customers=[customer("c1")]
        ),
    )
    job = promotions.VipPromotions(namespace, tables)
    today = datetime(2026, 1, 12)
    write_landing_file(
        tmp_path,
        SALES_FEED,
        [
            make_feed_record(1, today, sale("s1", quantity=9000)),
            make_feed_record(2, today, sale("new", quantity=2100)),
        ],
    )
    assert run_and_count_state_rows(job, tmp_path) == 2
    assert collect_sorted_rows(job.result(), "sale_id", "revenue_at_promotion") == [
        ("new", 22000)
    ]


def test_recommendation_candidates_are_pruned_before_shuffle(spark, monkeypatch):
    purchases = [
        (f"c{buyer}", str(item), str(item % 8))
        for item in range(160)
        for buyer in range(160 - item)
    ]
    purchases_df = spark.createDataFrame(
        purchases, "customer_id string, product_id string, category string"
    )
    purchased_items = (*range(8), 8, 16, 24, 32)
    model = recommendations.fit_popularity_model(purchases_df)
    history_df = purchases_df.filter(
        f"customer_id = 'c0' AND product_id IN {purchased_items}"
    )
    recommendations_df = recommendations.recommend(history_df, model)
    global_weight = (
        recommendations.GLOBAL_PRIOR_STRENGTH
        + recommendations.GLOBAL_MIXTURE_WEIGHT * len(purchased_items)
    ) / len(purchases)
    category_weights = [
        sum(item % 8 == category for item in purchased_items)
        / sum(range(160 - category, 0, -8))
        for category in range(8)
    ]
    ranked_items = sorted(
        set(range(160)) - set(purchased_items),
        key=lambda item: (item - 160) * (global_weight + category_weights[item % 8]),
    )
    assert collect_as_dict(recommendations_df, "slot", "int(product_id)") == dict(
        enumerate(ranked_items[:10], 1)
    )
    assert count_shuffled_rows(recommendations_df, "customer_id", "product_id") < 60

    monkeypatch.setattr(recommendations, "_FRONT_PLACES", 18)
    assert collect_sorted_rows(
        recommendations.recommend(history_df, model)
    ) == collect_sorted_rows(recommendations_df)


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(2**20, 600), (1, 10_000)], ids=["roomy", "overfull"]
)
def test_semi_and_anti_joins_on_large_key_sets_are_exact_with_bounded_shuffle(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("string(nullif(id, 0)) AS sale_id", "id")
    with settings(spark, NO_BROADCAST):
        for filter_by_keys, expected_predicate in [
            (joins.with_keys_in, "id < 500"),
            (joins.without_keys_in, "id >= 500"),
        ]:
            filtered_df = filter_by_keys(df, df.filter("id < 500"), ["sale_id"])
            assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
                df.filter(expected_predicate)
            )
            assert count_shuffled_rows(filtered_df, "id") <= most_shuffled


def get_max_task_rows(df):
    task_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(collect_as_dict(task_counts_df, "task", "count").values())


def test_duplicate_key_count_bounds_task_size_and_preaggregates_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(dedupe, "KeyFilter", lambda hashes: hashes)
    ids_df = spark.range(50_000).selectExpr(
        "CASE WHEN id < 20000 THEN id DIV 2 WHEN id < 25000 THEN id END AS sale_id"
    )
    duplicates_df = dedupe.build_duplicate_key_filter(ids_df, ["sale_id"])
    assert sorted(collect_sorted_rows(duplicates_df, "count")) == [(2,)] * 10_000 + [
        (25_000,)
    ]
    assert get_max_task_rows(duplicates_df) < 300
    assert count_shuffled_rows(duplicates_df, "hash") < 26_000


def test_resumed_refresh_uses_hash_joins_to_sort_sales_detail_only_once(
    spark, namespace, one_sale, written
):
    Refresh(namespace, one_sale).run([specs.GOLD_CUSTOMER_SEGMENTS])
    with settings(spark, NO_BROADCAST):
        Refresh(namespace, one_sale, resume=True).run([specs.GOLD_SALES_DETAIL])
        plan_lines = get_final_plan(written[specs.GOLD_SALES_DETAIL]).splitlines()
    assert [
        "ShuffledHashJoin" in line
        for line in plan_lines
        if "Join" in line and "_other__task" in line
    ] == [True, True]


def test_skewed_date_is_sorted_in_tasks_of_bounded_size(
    namespace, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    sales = [
        sale(f"s{i}", sold_at=datetime(2025, 12, 1, 12, *divmod(i, 60)))
        for i in range(2000)
    ]
    Refresh(
        namespace, write_exports(tmp_path / "exports", raw_sales=sales), strict=True
    ).run([specs.SILVER_SALES])
    assert namespace.read(specs.SILVER_SALES).count() == 2000
    assert get_max_task_rows(written[specs.SILVER_SALES]) < 300


def test_listing_check_shuffles_only_the_misdated_sale(spark):
    records = [
        sale("early", sold_at=datetime(1970, 1, 1)),
        *(sale(f"s{i}") for i in range(500)),
    ]
    sales_df = make_df(spark, RAW_SALES, records)
    products_df = make_df(spark, RAW_PRODUCTS, [product("p1")])
    with settings(spark, NO_BROADCAST):
        flagged_df = silver.flag_stored_listing(sales_df, products_df)
        assert collect_sorted_rows(
            flagged_df.filter("sold_before_listing"), "sale_id"
        ) == [("early",)]
        assert flagged_df.filter("product_listed AND sold_after_listing").count() == 500
        assert count_shuffled_rows(flagged_df, "sale_id") == 1


def test_large_hourly_sales_are_repartitioned_before_distinct_customer_count(
    spark, namespace, tmp_path, monkeypatch
):
    sales = [sale(f"s{i}", customer_id=f"c{i % 200}") for i in range(600)]
    Refresh(namespace, write_exports(tmp_path / "exports", raw_sales=sales)).run(
        [specs.SILVER_SALES]
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    hourly_df = MartWriter(namespace, Policy()).table(specs.GOLD_HOURLY_SALES)
    assert collect_sorted_rows(hourly_df, "sale_count", "unique_customers") == [
        (600, 200)
    ]
    assert any(
        "customer_id" in line and "REPARTITION_BY_NUM" in line
        for line in get_final_plan(hourly_df).splitlines()
    )
