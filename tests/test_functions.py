"""Boundary tests for the business logic expressions."""

from datetime import datetime
from decimal import Decimal

import pytest

from balcao.functions import labels, money
from balcao.functions.calendar import to_zoned_timestamp, parse_utc_time, weekday_name
from balcao.functions.expressions import create_literal_df, quoted
from balcao.functions.text import normalize_name
from balcao.policy import DEFAULT_POLICY, Policy
from tests.support import collect_as_dict


def evaluate(spark, expression, data_type, inputs):
    """Evaluate ``expression`` with the inputs in column ``x`` and return a dict of input to result."""
    values = [
        Decimal(value) if data_type.startswith("decimal") else value for value in inputs
    ]
    results = collect_as_dict(
        create_literal_df(spark, enumerate(values), f"n int, x {data_type}"),
        "n",
        expression,
    )
    return {value: results[n] for n, value in enumerate(inputs)}


def test_to_price_rounds_shortest_decimal_representation_half_up(spark):
    expected = {
        1.005: "1.01",
        2.675: "2.68",
        0.004: "0.00",
        -1.005: "-1.01",
        99999999.99: "99999999.99",
    }
    expected |= dict.fromkeys([99999999.995, float("nan"), float("inf"), None])
    assert (
        evaluate(spark, f"string({money.to_price('x')})", "double", expected)
        == expected
    )


def test_mean_price_avoids_double_rounding(spark):
    prices = spark.range(20_001).selectExpr(
        "cast(if(id < 10000, 1.01, 1.00) AS decimal(10,2)) AS price"
    )
    assert prices.selectExpr(money.mean_price("price")).first()[0] == Decimal("1.00")


def test_percent_gap_rounds_half_away_from_zero(spark):
    expected = {"200.01": "0.01", "199.99": "-0.01", "220.00": "10.00"}
    assert (
        evaluate(
            spark, f"string({money.percent_gap('x', '200.00')})", money.PRICE, expected
        )
        == expected
    )


def test_timestamp_strings_are_parsed_as_utc(spark):
    expected = {
        "2025-12-01 08:30:00": datetime(2025, 12, 1, 8, 30),
        "2025-12-01T08:30:00Z": datetime(2025, 12, 1, 8, 30),
        "2025-12-01T08:30Z": datetime(2025, 12, 1, 8, 30),
        "2025-12-31T22:30:00-03:00": datetime(2026, 1, 1, 1, 30),
        "2025-12-01T08:30:00+0530": datetime(2025, 12, 1, 3),
        "2025-12-01T08:30:00-00:30": datetime(2025, 12, 1, 9),
        "2025-12-01T08:30:00-03": datetime(2025, 12, 1, 11, 30),
        " 2025-12-01 08:30:00.250\n": datetime(2025, 12, 1, 8, 30, 0, 250000),
        "2025-12-01": datetime(2025, 12, 1),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2025",
            "2025-12",
            "2025-11-31",
            "18/12/2025",
            "now",
            "2025-12-01 25:00:00",
        ]
    )
    assert evaluate(spark, parse_utc_time("x"), "string", expected) == expected


def test_to_zoned_timestamp_ignores_session_time_zone_dst(spark):
    expected = {
        datetime(2018, 11, 4, 0, 30): 1541291400,
        datetime(2018, 11, 4, 1, 30): 1541295000,
    }
    assert (
        evaluate(
            spark, f"unix_seconds({to_zoned_timestamp('x')})", "timestamp_ntz", expected
        )
        == expected
    )


def test_week_starts_on_sunday(spark):
    expected = {
        datetime(2025, 12, 14, 23, 59, 59): "Domingo",
        datetime(2025, 12, 13): "Sábado",
    }
    assert evaluate(spark, weekday_name("x"), "timestamp_ntz", expected) == expected


def test_normalize_name_strips_one_honorific_and_capitalizes(spark):
    # The names are made up for the test.
    expected = {
        "Dra. ítala DA lum-zedo": "Ítala Da Lum-zedo",
        "Srta.\t ana": "Ana",
        "sr. rui": "Sr. Rui",
        "Sr. Dr. rui": "Dr. Rui",
        "Dr.rui": "Dr.rui",
        " Sr. rui  só ": " Sr. Rui  Só ",
        "": "",
        None: None,
    }
    assert evaluate(spark, normalize_name("x"), "string", expected) == expected


def test_price_band_lower_bounds_are_exclusive(spark):
    expected = {
        "500.00": "BASICO",
        "500.01": "MEDIO",
        "1000.00": "MEDIO",
        "1000.01": "PREMIUM",
    }
    assert (
        evaluate(spark, labels.price_band("x", DEFAULT_POLICY), money.PRICE, expected)
        == expected
    )


def test_customer_segment_thresholds_are_inclusive(spark):
    expected = {
        "16999.99": "REGULAR",
        "17000": "TOP_TIER",
        "21999.99": "TOP_TIER",
        "22000": "VIP",
    }
    assert (
        evaluate(
            spark, labels.customer_segment("x", DEFAULT_POLICY), money.AMOUNT, expected
        )
        == expected
    )


def test_price_class_uses_strict_comparisons(spark):
    expected = {
        "111": labels.MOST_EXPENSIVE,
        "110": labels.ABOVE_AVERAGE,
        "100": labels.AT_AVERAGE,
        "90": labels.BELOW_AVERAGE,
        "89": labels.CHEAPEST,
    }
    assert (
        evaluate(
            spark, labels.price_class("x", "90", "100", "110"), money.PRICE, expected
        )
        == expected
    )


def test_quote_at_exactly_sixty_percent_is_not_flagged_as_low(spark):
    expected = {"3.08": True, "3.09": False}
    assert (
        evaluate(
            spark,
            labels.is_low_quote("x", "5.15", DEFAULT_POLICY),
            money.PRICE,
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "text", ["d'Ávila", "a\\b", "' OR '1' = '1", "${spark.app.name}", "50%\n_"]
)
def test_quoted_string_round_trips_through_sql(spark, text):
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text


def test_policy_round_trips_and_rejects_inverted_thresholds():
    policy = Policy(vip_from=Decimal("30000.50"))
    assert Policy.from_text(policy.to_text()) == policy
    assert Policy(vip_from=Decimal("22000.00")).to_text() == DEFAULT_POLICY.to_text()
    with pytest.raises(ValueError, match="top_tier_from"):
        Policy(vip_from=Decimal(1))
