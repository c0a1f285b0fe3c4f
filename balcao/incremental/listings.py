"""Repair the listing flags of stored sales after catalog changes."""

from pyspark.sql import DataFrame

from balcao.functions.expressions import with_columns
from balcao.operators.joins import salted_lookup
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import materialise
from balcao.tables import silver, specs


def repair_listing_flags(namespace: Namespace) -> DataFrame:
    """Recompute listing flags for sales of products upserted by the feed, and rewrite the sales whose flags change.

    Returns the repaired sales, with their previous flags in ``was_listed`` and ``was_before_listing``.
    """
    sales_table = namespace.table(specs.SILVER_SALES)
    upserted_products_df = (
        namespace.table(specs.SILVER_PRODUCTS).state().filter("record_id IS NOT NULL")
    )
    listing_times_df = upserted_products_df.selectExpr("product_id", "created_at")
    recomputed_df = with_columns(
        salted_lookup(
            sales_table.state(), listing_times_df, "product_id", "sale_id", "inner"
        ),
        was_listed="product_listed",
        was_before_listing="sold_before_listing",
        **silver.LISTING_FLAGS,
    )
    repaired_df = materialise(
        recomputed_df.filter(
            "product_listed != was_listed OR sold_before_listing != was_before_listing"
        )
    )
    sales_table.rewrite(repaired_df.select("sale_id", "sale_date"), repaired_df)
    return repaired_df
