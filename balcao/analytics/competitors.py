"""Competitor price history and comparisons with our catalog and sale prices."""

import math
from datetime import date

from pyspark.sql import DataFrame, Observation

from balcao.functions import labels, money
from balcao.functions.calendar import day
from balcao.functions.expressions import named
from balcao.operators.joins import null_safe_join, lookup
from balcao.operators.ordered import as_of_join, lead, with_window_columns, lag
from balcao.policy import DEFAULT_POLICY, EXPORT_DATE, Policy
from balcao.storage.scratch import checkpoint_eagerly
from balcao.tables import gold, silver

QUOTE_EVENT_KEY = ("product_id", "competitor", "collected_at")
MERGE_FAN_IN = 12


def get_quote_events(raw_quotes: DataFrame) -> DataFrame:
    """Return the full history of valid quotes, keeping the lowest price per product, competitor and timestamp."""
    return (
        silver.clean_quotes(silver.parse_quote_timestamps(raw_quotes))
        .dropna(subset=list(QUOTE_EVENT_KEY))
        .filter("competitor_price > 0")
        .groupBy(*QUOTE_EVENT_KEY)
        .agg(*named(competitor_price="min(competitor_price)"))
    )


def build_price_history(quote_events: DataFrame) -> DataFrame:
    """Build the price history per product and competitor, with each quote's end time and percentage change."""
    history = with_window_columns(
        quote_events,
        within=["product_id", "competitor"],
        order_by=["collected_at"],
        valid_to=lead("collected_at"),
        previous_price=lag("competitor_price"),
    )
    return history.selectExpr(
        "*", f"{money.percent_gap('competitor_price', 'previous_price')} AS change_pct"
    )


def build_market_timeline(
    quote_events: DataFrame, fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Compute each product's active quote count and lowest quote as of every quote timestamp.

    Merges the per-competitor timelines. With more than ``fan_in`` competitors, they are merged hierarchically in
    hash buckets of about that size, so the work grows only logarithmically with the number of competitors.
    """
    observation = Observation()
    timelines = checkpoint_eagerly(
        quote_events.observe(
            observation, *named(competitors="approx_count_distinct(competitor)")
        ).selectExpr(
            "product_id",
            "competitor AS party",
            "collected_at AS since",
            "1 AS competitor_count",
            "struct(competitor_price AS market_min, competitor AS cheapest_competitor) AS lowest",
        )
    )
    num_buckets = observation.get["competitors"]
    while (num_buckets := math.ceil(num_buckets / fan_in)) > 1:
        timelines = checkpoint_eagerly(_merge_timelines(timelines, num_buckets))
    return _merge_timelines(timelines, pools=1).selectExpr(
        "product_id", "since", "competitor_count", "lowest.*"
    )


def _merge_timelines(timelines: DataFrame, pools: int) -> DataFrame:
    """Merge each product's timelines into ``pools`` hash buckets, aggregating the members' state as of each event."""
    bucket_expr = f"pmod(xxhash64(party), {pools}) AS pool"
    members = (
        timelines.groupBy("product_id", "party")
        .agg(*named(entered_at="min(since)"))
        .selectExpr("*", bucket_expr)
    )
    events = timelines.selectExpr(
        "product_id", bucket_expr, "since AS moment"
    ).distinct()
    as_of_keys = (
        lookup(events, members, ["product_id", "pool"], "inner")
        .filter("entered_at <= moment")
        .drop("entered_at")
    )
    return (
        as_of_join(as_of_keys, timelines, ["product_id", "party"], "moment", "since")
        .groupBy("product_id", "pool", "moment")
        .agg(
            *named(competitor_count="int(sum(competitor_count))", lowest="min(lowest)")
        )
        .withColumnsRenamed({"pool": "party", "moment": "since"})
    )


def compare_sales_to_market(sales: DataFrame, quote_events: DataFrame) -> DataFrame:
    """Compare each sale with the quotes active at the time of sale. The as-of join excludes later quotes."""
    columns = ["sale_id", "product_id", "sold_at", "unit_price"]
    matched = as_of_join(
        sales.selectExpr(*columns),
        build_market_timeline(quote_events),
        ["product_id"],
        "sold_at",
        "since",
    )
    return matched.selectExpr(
        *columns,
        "coalesce(competitor_count, 0) AS competitor_count",
        "market_min",
        "cheapest_competitor",
        f"{money.percent_gap('unit_price', 'market_min')} AS gap_vs_min_pct",
    )


def build_scorecard(
    quotes: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize catalog coverage and price undercutting per competitor and category, using active quotes."""
    min_prices = quotes.groupBy("product_id").agg(
        *named(lowest="min(competitor_price)")
    )
    enriched_quotes = lookup(
        lookup(quotes, products, "product_id", "inner"), min_prices, "product_id"
    )
    scores = enriched_quotes.groupBy("competitor", "category").agg(
        *named(
            quoted_products="count(*)",
            undercuts="count_if(competitor_price < current_price)",
            lowest_quotes="count_if(competitor_price = lowest)",
            suspicious_quotes=f"count_if({labels.is_low_quote('competitor_price', 'current_price', policy)})",
            price_index=f"avg({money.safe_ratio('competitor_price', 'current_price')})",
        )
    )
    category_sizes = products.groupBy("category").agg(
        *named(catalog_products="count(*)")
    )
    return null_safe_join(scores, category_sizes, ["category"], "inner").selectExpr(
        "competitor",
        "category",
        "quoted_products",
        "quoted_products / catalog_products AS coverage",
        "undercuts",
        "lowest_quotes",
        "suspicious_quotes",
        "price_index",
    )


def stale_price_classes(
    quotes: DataFrame,
    products: DataFrame,
    as_of: date = EXPORT_DATE,
    max_age_days: int = 30,
) -> DataFrame:
    """Find products whose price class depends on active quotes that are undated or older than ``max_age_days``.

    ``fresh_price_class`` is the class computed without those quotes, or null if no quotes remain.
    """
    fresh_quotes = quotes.filter(
        f"datediff({day(as_of)}, date(collected_at)) <= {max_age_days}"
    )
    fresh_positions = gold.compute_price_position(products, fresh_quotes).selectExpr(
        "product_id",
        "price_class AS fresh_price_class",
        "competitor_count AS fresh_quotes",
    )
    return (
        gold.compute_price_position(products, quotes)
        .join(fresh_positions, "product_id", "left")
        .filter("NOT price_class <=> fresh_price_class")
        .selectExpr(
            "product_id",
            "our_price",
            "competitor_count",
            "competitor_count - coalesce(fresh_quotes, 0) AS stale_quotes",
            "price_class",
            "fresh_price_class",
        )
    )
