"""Approximate results stay within their error bounds, and multi-pass analyses match brute-force references."""

import random
import statistics
from decimal import Decimal

import pytest

from balcao.analytics import queries
from balcao.analytics.competitors import build_market_timeline
from balcao.analytics.outliers import compute_iterative_outliers
from balcao.functions.expressions import create_literal_df
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_frequent_product_estimates_are_within_error_bound(spark, folder):
    counts_query = connect_duckdb(folder).sql(
        "SELECT product_id, count(*) FROM raw_sales WHERE product_id IS NOT NULL GROUP BY 1"
    )
    exact_counts = dict(counts_query.fetchall())
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(queries.approx_frequent_products(spark, folder))
    assert {
        product for product, count in exact_counts.items() if 5000 * count >= total
    } <= {row[0] for row in actual}
    for product, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[product])
            <= total / 10_000
            <= exact_counts[product]
        )


def reference_sigma_clipping(prices):
    remaining, iterations = prices, 0
    while len(remaining) > 1:
        threshold = statistics.mean(remaining) + 3 * statistics.stdev(remaining)
        if max(remaining) <= threshold:
            return (
                iterations,
                float(threshold),
                len(prices) - len(remaining),
                sum(prices) - sum(remaining),
            )
        remaining, iterations = [
            price for price in remaining if price <= threshold
        ], iterations + 1
    return 0, None, 0, 0


@pytest.mark.parametrize("stretch", [5, 1000])
def test_iterative_outliers_match_reference_sigma_clipping(spark, stretch):
    prices_by_category = {
        "nested": [Decimal(n % 7 + 1) for n in range(60)]
        + [Decimal(3**n) for n in range(3, 17)],
        "equal": [Decimal("99999999.99")] * 40,
        "narrow": [Decimal("99999999.00")] * 40 + [Decimal("99999999.01")],
        "single": [Decimal(5)],
    }
    rows = [
        (category, price, price)
        for category, prices in prices_by_category.items()
        for price in prices
    ]
    sales_df = create_literal_df(
        spark, rows, "category string, unit_price decimal(10,2), revenue decimal(18,2)"
    )
    expected = [
        (category, len(prices), *reference_sigma_clipping(prices))
        for category, prices in prices_by_category.items()
    ]
    assert expected[0][2] > 10
    assert_same_rows(
        collect_sorted_rows(compute_iterative_outliers(sales_df, stretch=stretch)),
        expected,
    )


@pytest.mark.parametrize("fan_in", [3, 100])
def test_market_timeline_is_exact_for_any_number_of_competitors(spark, fan_in):
    rng = random.Random(1)
    quotes = {
        (
            rng.choice("ppq"),
            f"rival{rng.randrange(20)}",
            rng.randrange(30),
        ): rng.randrange(9)
        for _ in range(150)
    }
    schema = (
        "product_id string, competitor string, collected_at int, competitor_price int"
    )
    quotes_df = create_literal_df(
        spark, [(*key, price) for key, price in quotes.items()], schema
    )

    expected = set()
    for product, _, as_of in quotes:
        latest_prices = {
            competitor: price
            for (quoted_product, competitor, ts), price in sorted(quotes.items())
            if quoted_product == product and ts <= as_of
        }
        expected.add(
            (
                product,
                as_of,
                len(latest_prices),
                *min(
                    (price, competitor) for competitor, price in latest_prices.items()
                ),
            )
        )
    assert_same_rows(
        collect_sorted_rows(build_market_timeline(quotes_df, fan_in)), expected
    )
