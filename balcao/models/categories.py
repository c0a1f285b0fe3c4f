"""Naive Bayes classifier that suggests a product's category from its name, brand and price.

The model is a table of token weights applied with a join, so vocabulary size is unbounded. Token frequencies are
smoothed towards catalog-wide frequencies, which prevents a category with few products from being predicted for every
product that shares a word with them.
"""

from pyspark.sql import DataFrame

from balcao.functions.expressions import named, quoted
from balcao.operators.joins import salted_lookup
from balcao.storage.scratch import checkpoint_eagerly
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import REAL, TEXT, columns

# Smoothing strength: the weight, in tokens, of the catalog-wide distribution in each category's token frequencies.
SHRINKAGE = 100
# Sentinel token for the model rows that hold category priors.
ANY_PRODUCT = "*"

CATEGORY_MODEL = TableSpec(
    "category_model",
    "Naive Bayes weights for suggesting categories.",
    columns(
        "category",
        token=(
            TEXT,
            f"A word of the name, a brand or a price range; '{ANY_PRODUCT}' stands for any product.",
        ),
        weight=(REAL, "What the token adds to the category's log score."),
        weight_per_token=(REAL, "What it adds for each token that the product has."),
    ),
    key=("category", "token"),
)


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Extract each product's ``tokens``. A name's first word is usually the product type, so it gets an extra token."""
    words_expr = (
        "regexp_extract_all(lower(coalesce(product_name, '')), "
        + quoted(r"[\p{L}\p{M}\p{N}-]+")
        + ", 0)"
    )
    tokens_expr = """array_distinct(array_compact(concat(
        array('kind:' || get(words, 0), 'brand:' || lower(trim(brand)), 'price:' || floor(2 * ln(current_price))),
        transform(words, word -> 'word:' || word)
    )))"""
    return products.selectExpr(
        "product_id", "category", f"{words_expr} AS words", f"{tokens_expr} AS tokens"
    ).drop("words")


def fit_categories(products: DataFrame) -> DataFrame:
    """Train on products labeled with a category and return the model table."""
    tokens = _tokenize_products(products).selectExpr(
        "category", f"explode(array_append(tokens, '{ANY_PRODUCT}')) AS token"
    )
    counts = checkpoint_eagerly(
        tokens.groupBy("category", "token").agg(*named(products="count(*)"))
    )
    is_prior = f"token = '{ANY_PRODUCT}'"
    priors = counts.groupBy("category").agg(
        *named(
            token=quoted(ANY_PRODUCT),
            weight=f"ln(sum(products) FILTER (WHERE {is_prior}))",
            weight_per_token=f"-log1p(sum(products) FILTER (WHERE NOT {is_prior}) / {SHRINKAGE})",
        )
    )
    token_counts = counts.filter(f"NOT {is_prior}")
    token_weights = (
        token_counts.withColumn(
            "all_tokens", token_counts.selectExpr("sum(products)").scalar()
        )
        .selectExpr(
            "*", "sum(products) OVER (PARTITION BY token) / all_tokens AS background"
        )
        .select(
            "category",
            "token",
            *named(
                weight=f"log1p(products / {SHRINKAGE} / background)",
                weight_per_token="0",
            ),
        )
    )
    return priors.unionByName(token_weights)


def suggest_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each product's most likely category with a ``confidence``, regardless of its existing ``category``.

    Only each product's own tokens are joined. Priors are applied as a per-row array with one entry per category.
    """
    tokenized = _tokenize_products(products)
    is_prior = f"token = '{ANY_PRODUCT}'"
    tokens = tokenized.selectExpr("product_id", "explode(tokens) AS token")
    evidence = (
        salted_lookup(
            tokens, model.filter(f"NOT {is_prior}"), "token", "product_id", "inner"
        )
        .groupBy("product_id", "category")
        .agg(*named(weight="sum(weight)"))
        .groupBy("product_id")
        .agg(
            *named(evidence="map_from_entries(collect_list(struct(category, weight)))")
        )
    )
    priors = model.filter(is_prior).selectExpr(
        "sort_array(collect_list(struct(category, weight, weight_per_token)))"
    )
    score_expr = "prior.weight + token_count * prior.weight_per_token + coalesce(evidence[prior.category], 0)"
    return (
        tokenized.selectExpr("product_id", "category", "size(tokens) AS token_count")
        .join(evidence, "product_id", "left")
        .withColumn("priors", priors.scalar())
        .selectExpr(
            "*",
            f"transform(priors, prior -> struct(-({score_expr}) AS cost, prior.category)) AS costs",
        )
        .selectExpr("*", "array_min(costs) AS best")
        .selectExpr(
            "product_id",
            "category",
            "best.category AS suggested_category",
            "try_divide(1, aggregate(costs, 0D, (total, rival) -> total + exp(best.cost - rival.cost))) AS confidence",
        )
    )


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return the number of labeled products and the accuracy of their suggested categories."""
    return suggestions.filter("category IS NOT NULL").selectExpr(
        "count(*) AS tested_products",
        "avg(int(category <=> suggested_category)) AS accuracy",
    )
