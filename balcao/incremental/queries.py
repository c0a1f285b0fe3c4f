"""End-to-end incremental jobs: publish tables to a scratch namespace, apply changes and read the results."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from balcao.incremental import listings, price_history, restatement
from balcao.incremental.reload import Reload, read_change_log
from balcao.plans.refresh import PUBLISHED_TABLES, Refresh, build_scratch_namespace
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.sources.exports import NEXT_EXPORT_PREFIX, PRODUCT_FEED, SALES_FEED
from balcao.storage.namespace import Namespace
from balcao.tables import silver, specs

# Business thresholds in effect before the current policy.
PREVIOUS_POLICY = Policy(
    premium_above=Decimal(800),
    medium_above=Decimal(300),
    vip_from=Decimal(10000),
    top_tier_from=Decimal(5000),
    low_quote_ratio=Decimal("0.50"),
)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's list price history, which the catalog does not retain."""
    namespace = build_scratch_namespace(spark, folder, specs.SILVER_PRODUCTS)
    price_history.record_loaded_prices(namespace)
    price_history.extend_price_history(namespace, PRODUCT_FEED.read(spark, folder))
    return namespace.read(price_history.PRICE_HISTORY)


def incremental_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver inserts, updates and deletes from the next full exports, including those missing from the feeds."""
    namespace = Namespace.scratch(spark)
    Refresh(namespace, folder).run()
    Reload(namespace, folder, prefix=NEXT_EXPORT_PREFIX).run()
    return read_change_log(namespace).drop("run", "changed_version")


def business_limits_restatement(
    spark: SparkSession,
    folder: str,
    former: Policy = PREVIOUS_POLICY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count label transitions for customers, products and sales when business thresholds change."""
    namespace = Namespace.scratch(spark)
    Refresh(namespace, folder, former).run()
    snapshots = {spec: namespace.read(spec) for spec in restatement.LABEL_COLUMNS}
    restatement.restate(namespace, policy)
    return restatement.count_label_transitions(namespace, snapshots)
