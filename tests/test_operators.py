"""Tests for the generic operators against brute-force results, using groups that span multiple partitions."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from balcao.functions.expressions import create_literal_df
from balcao.operators import ordered
from balcao.operators.components import connected_components
from balcao.operators.dedupe import get_rows_to_upsert, keep_first
from balcao.operators.frequent import frequent_values
from balcao.operators.joins import lookup, with_keys_in
from balcao.operators.pairs import Baskets, generate_candidate_pairs
from balcao.operators.quantiles import exact_quantiles
from tests.support import sort_rows, collect_as_dict, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(seed, count=300):
    """Generate (group, id, time, value) rows with one hot group key and duplicate times and values."""
    rng = random.Random(seed)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (rng.choice(groups), n, rng.randrange(12), rng.choice([None, None, 0, 1, 5]))
        for n in range(count)
    ]


@pytest.fixture
def skewed(spark):
    return create_literal_df(
        spark, generate_skewed_rows(1), "g string, id int, t int, v int"
    )


@pytest.mark.parametrize("slice_by", [None, "t DIV 3"])
@pytest.mark.parametrize("within", [[], ["g"]])
def test_sliced_windows_match_native_window_functions(skewed, within, slice_by):
    sliced_df = ordered.with_window_columns(
        skewed,
        within=within,
        order_by=["t", "id"],
        slice_by=slice_by,
        place=ordered.row_number(),
        so_far=ordered.running_total("v"),
        overall=ordered.group_total("v"),
        known=ordered.forward_fill("if(id % 97 = 0, id, NULL)"),
        before=ordered.lag("v"),
        after=ordered.lead("v"),
    )
    partition_clause = "PARTITION BY g" if within else ""
    window = f"OVER ({partition_clause} ORDER BY t, id)"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() {window}",
        f"coalesce(sum(v) {window}, 0)",
        f"sum(v) OVER ({partition_clause})",
        f"last(if(id % 97 = 0, id, NULL), true) {window}",
        f"lag(v) {window}",
        f"lead(v) {window}",
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(expected_df)


def test_top_n_matches_first_rows_of_full_ranking(skewed):
    sorted_rows = sorted(generate_skewed_rows(1), key=lambda row: (-row[2], row[1]))
    ranks = {row[1]: rank for rank, row in enumerate(sorted_rows, start=1)}
    assert (
        collect_as_dict(ordered.rank_by(skewed, "t", "id", "place"), "id", "place")
        == ranks
    )
    assert collect_as_dict(
        ordered.top_n(skewed, 5, "t", "id", "place"), "id", "place"
    ) == dict(list(ranks.items())[:5])


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark, skewed):
    states = [
        ("hot", 2, "early"),
        ("hot", 9, None),
        ("hot", 10, "late"),
        ("a", 0, "only"),
        ("unused", 1, "x"),
    ]
    history_df = create_literal_df(spark, states, "g string, since int, s string")
    joined_df = ordered.as_of_join(skewed, history_df, ["g"], "t", "since")
    expected = {
        n: max(
            (state[1:] for state in states if state[0] == g and state[1] <= t),
            default=(0, None),
        )[1]
        for g, n, t, _ in generate_skewed_rows(1)
    }
    assert collect_sorted_rows(joined_df, "id", "s") == sort_rows(expected.items())


def test_sum_prior_events_excludes_events_at_cutoff_time(spark, skewed):
    cutoffs = [(g, at) for g in ("hot", "a", "none") for at in (0, 5, 99)]
    totals_df = ordered.sum_prior_events(
        create_literal_df(spark, cutoffs, "g string, at int"),
        skewed,
        ["g"],
        "at",
        "t",
        total="v",
    )
    expected = [
        (
            g,
            at,
            sum(
                row[3] or 0
                for row in generate_skewed_rows(1)
                if row[0] == g and row[2] < at
            ),
        )
        for g, at in cutoffs
    ]
    assert collect_sorted_rows(totals_df) == sort_rows(expected)


def test_quantiles_are_exact_order_statistics(spark):
    rng = random.Random(2)
    values = {
        "wide": [rng.randrange(-3000, 9000) for _ in range(101)],
        "tied": [7] * 9 + [8],
        None: [4],
    }
    df = create_literal_df(
        spark, [(g, v) for g, group in values.items() for v in group], "g string, v int"
    )
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    expected = {
        g: [sorted(group)[math.ceil(len(group) * p) - 1] for p in probabilities]
        for g, group in values.items()
    }
    assert (
        collect_as_dict(
            exact_quantiles(df, "v", probabilities, ["g"]), "g", "quantiles"
        )
        == expected
    )


def test_keep_first_treats_null_as_a_key(skewed):
    expected = {g: n for g, n, *_ in generate_skewed_rows(1)}
    assert (
        collect_as_dict(keep_first(skewed, ["g"], ["id DESC"]), "g", "id") == expected
    )


def test_upsert_selects_only_new_or_higher_priority_rows(spark):
    existing_df = create_literal_df(
        spark,
        [("beaten", 5), ("holds", 5), ("tied", 5), ("idle", 5), (None, 5)],
        "k string, v int",
    )
    incoming = [
        ("beaten", 4),
        ("beaten", 3),
        ("holds", 6),
        ("tied", 5),
        ("new", 9),
        (None, 1),
    ]
    changes_df = get_rows_to_upsert(
        existing_df, create_literal_df(spark, incoming, "k string, v int"), ["k"], ["v"]
    )
    assert collect_sorted_rows(changes_df, "k", "v", "previous.v") == sort_rows(
        [("beaten", 3, 5), ("new", 9, None), (None, 1, 5)]
    )


def test_null_keys_match_in_key_filters_but_not_in_lookups(spark):
    left = create_literal_df(spark, [("a",), (None,), ("b",)], "k string")
    right = create_literal_df(spark, [("a", 1), (None, 2)], "k string, v int")
    assert collect_as_dict(lookup(left, right, "k"), "k", "v") == {
        "a": 1,
        None: None,
        "b": None,
    }
    assert collect_sorted_rows(with_keys_in(left, right, ["k"])) == [("a",), (None,)]


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_repeated_pairs_match_brute_force(spark, block_size):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), rng.choice([1, 2, 3, 3, 6, 6])) for _ in range(60)]
    baskets += [range(30), range(20, 45), range(43, 50), [48, 49, 50, 51]]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    items_df = create_literal_df(spark, basket_items, "basket int, item int")
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert collect_sorted_rows(
        Baskets(items_df, block_size).repeated_pairs()
    ) == sort_rows(expected)


def test_full_catalog_basket_is_counted_without_generating_all_pairs(spark):
    full_basket_df = spark.range(100_000).selectExpr("0 AS basket", "id AS item")
    small_baskets_df = create_literal_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket int, item bigint"
    )
    assert collect_sorted_rows(
        Baskets(full_basket_df.union(small_baskets_df)).repeated_pairs()
    ) == [(5, 6, 3), (5, 7, 2), (6, 7, 2)]


def test_large_baskets_generate_no_extra_candidate_pairs(spark):
    hub_basket_df = spark.range(1000).selectExpr(
        "-1L AS basket", "id AS item", "1000 AS size", "2 AS degree"
    )
    shared_items_df = spark.range(1000).selectExpr("id % 20", "id", "1050", "2")
    items_df = hub_basket_df.union(shared_items_df).union(
        spark.range(1000, 21_000).selectExpr("id % 20", "id", "1050", "1")
    )
    assert generate_candidate_pairs(items_df).count() == 24_500
    assert (
        Baskets(items_df.select("basket", "item"))
        .repeated_pairs()
        .filter("shared = 2")
        .count()
        == 24_500
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
    ]
    members = {}
    for node, component in collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


@pytest.mark.parametrize("arrange", [sorted, list])
def test_frequent_values_error_bounds_hold_for_any_input_order(spark, arrange):
    rng = random.Random(5)
    values = arrange(str(int(rng.paretovariate(0.4))) for _ in range(6000))
    df = create_literal_df(spark, [(value,) for value in [*values, None]], "v string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        frequent_df = frequent_values(df, "v", resolution=40)
    estimates = collect_as_dict(frequent_df, "v", "estimated_rows")
    counts = Counter(values)
    max_error = len(values) / 40
    assert collect_sorted_rows(frequent_df.select("total_rows").distinct()) == [
        (len(values),)
    ]
    assert {
        value for value, count in counts.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        counts[v] >= max_error and 0 <= counts[v] - estimate <= max_error
        for v, estimate in estimates.items()
    )
