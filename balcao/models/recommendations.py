"""Product recommendations based on category preference and popularity.

The probability of a customer's next purchase is modelled as a mixture over scopes (the ``shelf`` column). The customer
chooses a category they have bought from, or the global scope, then a product by its popularity among all buyers. Only
a scope's top-ranked products can qualify, so the exact top N is found without scoring the full catalog per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from balcao.functions.expressions import named, quoted
from balcao.operators.joins import salted_lookup
from balcao.operators.ordered import group_total, with_window_columns, row_number
from balcao.storage.scratch import materialise
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import COUNT, INT, REAL, TEXT, columns

GLOBAL_SCOPE = "*"
# The global scope's unnormalized weight is this pseudo-count plus a fraction of the customer's purchased products.
GLOBAL_PRIOR_STRENGTH = 2
GLOBAL_MIXTURE_WEIGHT = 0.1
# A heavy buyer's candidate range is split into chunks of this many ranks to distribute it across tasks.
_RANKS_PER_CHUNK = 4096
# Most candidates are highly ranked. Broadcast this many top rows in total across scopes; join the rest separately.
_FRONT_PLACES = 100_000

RECOMMENDATION_MODEL = TableSpec(
    "recommendation_model",
    "Products in order of popularity: on the shelf of the whole shop, and on that of their category.",
    columns(
        "product_id",
        "category",
        shelf=(
            TEXT,
            f"'{GLOBAL_SCOPE}' for the whole shop, or 'category:' and the category.",
        ),
        place=(
            COUNT,
            "The product's place on the shelf by number of different buyers, from 1.",
        ),
        share=(REAL, "The product's share of the shelf's buyers."),
        shop_share=(REAL, "Its share on the shelf of the whole shop."),
    ),
    key=("shelf", "place"),
)
RECOMMENDATIONS = TableSpec(
    "product_recommendations",
    "The products recommended to each buyer.",
    columns(
        "customer_id",
        "slot",
        "product_id",
        slot=(INT, "The recommendation's place in the customer's list, from 1."),
        score=(REAL, "The estimated chance that this is the customer's next product."),
    ),
    key=("customer_id", "slot"),
)

_EXPLODE_SCOPES_EXPR = f"explode(array_compact(array({quoted(GLOBAL_SCOPE)}, 'category:' || category))) AS shelf"
_SCORE_EXPR = "weight * share + shop_weight * shop_share"
_WEIGHT_COLUMNS = ("weight", "shop_weight", "to_beat")


def get_purchased_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct customer-product purchases of catalog products, with each product's category."""
    purchases = sales.selectExpr("customer_id", "product_id").distinct()
    catalog = products.selectExpr("product_id", "category")
    return salted_lookup(
        purchases, catalog, "product_id", "customer_id", "inner", like=sales
    )


def fit_popularity_model(owned: DataFrame) -> DataFrame:
    """Compute each product's popularity rank and share of buyers, globally and within its category."""
    buyer_counts = (
        owned.groupBy("product_id", "category")
        .agg(*named(buyers="count(*)"))
        .selectExpr("*", _EXPLODE_SCOPES_EXPR)
    )
    ranked = with_window_columns(
        buyer_counts,
        within=["shelf"],
        order_by=["-buyers", "product_id"],
        place=row_number(),
        everyone=group_total("buyers"),
    )
    ranked = ranked.withColumn("whole_shop", owned.selectExpr("count(*)").scalar())
    return ranked.selectExpr(
        "*", "buyers / everyone AS share", "buyers / whole_shop AS shop_share"
    )


def compute_customer_preferences(
    owned: DataFrame, by_category: bool = True
) -> DataFrame:
    """Compute the product count (``owned``) and mixture weights for each customer and scope they have bought from.

    ``weight`` is the category weight and ``shop_weight`` is the global weight.
    """
    is_global = f"shelf = {quoted(GLOBAL_SCOPE)}"
    customer_window = "OVER (PARTITION BY customer_id)"
    weights = named(
        weight=f"if({is_global}, 0, pull) / sum(pull) {customer_window}",
        shop_weight=f"sum(if({is_global}, pull, 0)) {customer_window} / sum(pull) {customer_window}",
    )
    return (
        owned.selectExpr("customer_id", _EXPLODE_SCOPES_EXPR)
        .filter("true" if by_category else is_global)
        .groupBy("customer_id", "shelf")
        .agg(*named(owned="count(*)"))
        .selectExpr(
            "*",
            f"if({is_global}, {GLOBAL_PRIOR_STRENGTH} + {GLOBAL_MIXTURE_WEIGHT}D * owned, owned) AS pull",
        )
        .select("customer_id", "shelf", "owned", *weights)
    )


def recommend(
    owned: DataFrame, model: DataFrame, top_k: int = 10, by_category: bool = True
) -> DataFrame:
    """Return up to ``top_k`` highest-scoring products that each customer has not purchased.

    Each scope is searched only to rank ``top_k`` plus the customer's purchase count in it. Both score terms decrease
    down a category's ranking, so any later product is outranked by enough candidates. With ``by_category=False``,
    this returns the global best-seller baseline.
    """
    chunk_size = _RANKS_PER_CHUNK
    rank_key_expr = "shelf || ' ' || place AS spot"
    max_head_rank = _FRONT_PLACES // max(model.filter("place = 1").count(), 1)
    model_head = broadcast(model.filter(f"place <= {max_head_rank}").drop("category"))
    candidate_ranges = compute_customer_preferences(owned, by_category).selectExpr(
        "*", f"owned + {top_k} AS reach"
    )
    chunks = (
        materialise(_with_score_threshold(candidate_ranges, model_head))
        .selectExpr("*", f"explode(sequence(1L, reach, {chunk_size})) AS start")
        .selectExpr(
            "customer_id",
            "shelf",
            *_WEIGHT_COLUMNS,
            "start",
            f"least(start + {chunk_size - 1}, reach) AS stop",
        )
    )

    def explode_ranks(rank_chunks: DataFrame) -> DataFrame:
        return rank_chunks.selectExpr("*", "explode(sequence(start, stop)) AS place")

    head_candidates = explode_ranks(chunks.filter(f"start <= {max_head_rank}")).join(
        model_head, ["shelf", "place"]
    )
    tail_ranks = explode_ranks(
        chunks.filter(f"stop > {max_head_rank}").repartition("customer_id", "start")
    ).filter(f"place > {max_head_rank}")
    model_tail = model.filter(f"place > {max_head_rank}").selectExpr(
        "product_id", "share", "shop_share", rank_key_expr
    )
    tail_candidates = salted_lookup(
        tail_ranks.selectExpr("customer_id", *_WEIGHT_COLUMNS, rank_key_expr),
        model_tail,
        "spot",
        "customer_id",
        "inner",
    )
    return (
        head_candidates.unionByName(tail_candidates, allowMissingColumns=True)
        .filter(f"{_SCORE_EXPR} >= to_beat")
        .selectExpr("customer_id", "product_id", f"{_SCORE_EXPR} AS chance")
        .unionByName(
            owned.selectExpr("customer_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(*named(score="max(chance)", is_owned="bool_or(chance IS NULL)"))
        .filter("NOT is_owned")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS slot",
        )
        .filter(f"slot <= {top_k}")
        .selectExpr(*RECOMMENDATIONS.columns)
    )


def _with_score_threshold(
    candidate_ranges: DataFrame, model_head: DataFrame
) -> DataFrame:
    """Add ``to_beat``, a lower bound on the score of any product recommended to the customer.

    Each range holds enough unpurchased products to fill the list, none scoring below the product at rank ``reach``.
    """
    range_ends = candidate_ranges.join(
        model_head.withColumnRenamed("place", "reach"), ["shelf", "reach"], "left"
    )
    return range_ends.selectExpr(
        *candidate_ranges.columns,
        f"coalesce(max({_SCORE_EXPR}) OVER (PARTITION BY customer_id), 0) AS to_beat",
    )


def count_hits(recommended: DataFrame, later_sales: DataFrame) -> int:
    """Count the recommendations that the customer later purchased."""
    join_key = ["customer_id", "product_id"]
    return recommended.join(
        later_sales.select(*join_key).distinct(), join_key, "left_semi"
    ).count()
