"""Market basket analysis. A basket is the set of products bought by one customer at the same timestamp."""

from decimal import Decimal

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.calendar import to_zoned_timestamp
from balcao.functions.expressions import named
from balcao.functions.measures import measures
from balcao.operators.components import connected_components
from balcao.operators.joins import lookup
from balcao.operators.pairs import Baskets
from balcao.storage.scratch import checkpoint_eagerly, materialise


def basket_pairs(sales: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift (observed / expected frequency)."""
    baskets = _build_baskets(sales)
    return _count_product_pairs(baskets, _aggregate_product_totals(baskets)).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(shared) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def affinity_groups(
    sales: DataFrame, min_share: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find bundle candidates as connected components of the product co-purchase graph.

    Two products have an edge if they co-occur in at least two baskets and in at least ``min_share`` of each
    product's baskets. The group id is the smallest product id in the component.
    """
    baskets = _build_baskets(sales)
    totals = _aggregate_product_totals(baskets)
    second_highest = (
        totals.orderBy(totals.baskets.desc())
        .limit(2)
        .selectExpr("min(baskets)")
        .scalar()
    )
    ineligible = totals.withColumn("runner_up", second_highest).filter(
        f"baskets < 2 OR {min_share} * baskets > runner_up"
    )
    pairs = _count_product_pairs(baskets, totals, without=ineligible.select("item"))
    edges = pairs.filter(f"shared >= {min_share} * greatest(baskets_a, baskets_b)")
    components = connected_components(edges.selectExpr("item_a AS a", "item_b AS b"))
    members = checkpoint_eagerly(
        components.withColumnRenamed("node", "item").join(totals, "item")
    )
    groups = members.groupBy("component").agg(
        *named(
            group_id="min(item)",
            group_size="count(*)",
            group_revenue=money.total("revenue"),
        )
    )
    return lookup(
        members.selectExpr("item AS product_id", "component"), groups, "component"
    ).drop("component")


def _build_baskets(sales: DataFrame) -> Baskets:
    """Group sales into baskets keyed by timestamp and customer. The timestamp has no spaces, so keys cannot collide."""
    basket_key = f"unix_micros({to_zoned_timestamp('sold_at')}) || ' ' || customer_id"
    return Baskets(
        checkpoint_eagerly(
            sales.groupBy(*named(basket=basket_key, item="product_id")).agg(
                *measures("revenue")
            )
        )
    )


def _aggregate_product_totals(baskets: Baskets) -> DataFrame:
    return materialise(
        baskets.lines.groupBy("item").agg(
            *named(baskets="count(*)"), *measures("revenue")
        )
    )


def _count_product_pairs(
    baskets: Baskets, totals: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    pairs = baskets.repeated_pairs(without)
    for side in "ab":
        pairs = lookup(
            pairs,
            totals.selectExpr(f"item AS item_{side}", f"baskets AS baskets_{side}"),
            f"item_{side}",
        )
    return pairs
