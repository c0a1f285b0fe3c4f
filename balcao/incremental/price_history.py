"""History of our list prices as a type 2 slowly changing dimension (SCD2).

Every reported price is stored as an event, even if unchanged, because an out-of-order record may turn it into a
change. Each full load adds its changed prices, ordered after all earlier feed records and before all later ones, to
match the catalog. Versions are rebuilt only for products with new events.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame

from balcao.functions import labels
from balcao.functions.expressions import named, with_columns
from balcao.operators.dedupe import keep_first
from balcao.operators.joins import with_keys_in
from balcao.operators.ordered import lead, with_window_columns, row_number, lag
from balcao.plans.views import get_published_policy
from balcao.policy import EXPORT_DATE, Policy
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly
from balcao.storage.spec import TableSpec, hash_partition_expr
from balcao.storage.table import VersionMetadata
from balcao.tables import silver, specs
from balcao.tables.glossary import FLAG, INT, PRICE, TIME, columns

_PRICE_COLUMN_SPEC = (PRICE, "Our list price, in reais.")

PRICE_EVENTS = TableSpec(
    "product_price_events",
    "Every list price reported per product, load and moment. One from an export has no arrival time.",
    columns(
        "product_id",
        "received_at",
        "record_id",
        run=(INT, "The run that loaded the catalog which the price was reported for."),
        price=_PRICE_COLUMN_SPEC,
        valid_from=(
            TIME,
            "When the price took effect: on arrival, but not before its load.",
        ),
    ),
    key=("product_id", "run", "received_at"),
    partition_by=hash_partition_expr("product_id"),
)
PRICE_HISTORY = TableSpec(
    "product_price_history",
    "Each product's list prices as consecutive versions, without gaps or overlaps.",
    columns(
        "product_id",
        "version",
        "price",
        "price_band",
        version=(INT, "Number of the version, from 1 in time order."),
        price=_PRICE_COLUMN_SPEC,
        valid_from=(
            TIME,
            "When the price took effect; null for the price from the first load.",
        ),
        valid_to=(TIME, "When the next price took effect; null for the current one."),
        is_current=(FLAG, "Whether this is the price in force."),
    ),
    key=("product_id", "version"),
    partition_by=hash_partition_expr("product_id"),
)


def record_loaded_prices(namespace: Namespace) -> None:
    """Add the published catalog prices to the history, unless that load is already recorded.

    Prices from the initial load have no start time. Prices from later loads take effect at the export time or,
    if that is unknown, at the time of the latest price event.
    """
    events_table = namespace.table(PRICE_EVENTS)
    history_table = namespace.table(PRICE_HISTORY)
    load_metadata = namespace.table(specs.SILVER_PRODUCTS).require_version().notes
    if history_table.notes().get("run") == load_metadata["run"]:
        return
    prices_df = namespace.read(specs.SILVER_PRODUCTS).selectExpr(
        "product_id",
        "current_price AS price",
        "NULL::timestamp_ntz AS received_at",
        "NULL::bigint AS record_id",
    )
    policy = get_published_policy(namespace)
    metadata = {"run": load_metadata["run"], "since": None, "policy": policy.to_text()}
    band_expr = labels.price_band("price", policy)
    if not history_table.version():
        initial_df = with_columns(
            _with_valid_from(prices_df, metadata),
            version="1",
            price_band=band_expr,
            valid_to="NULL",
            is_current="true",
        )
        events_table.replace(initial_df)
        history_table.replace(initial_df, metadata)
        return
    if PRICE_HISTORY.comments(history_table.policy()) != PRICE_HISTORY.comments(policy):
        history_table.replace(
            with_columns(history_table.read(), price_band=band_expr),
            {**history_table.notes(), "policy": metadata["policy"]},
        )
    taken_at = load_metadata["taken_at"] and datetime.fromisoformat(
        load_metadata["taken_at"]
    )
    candidate_times = [
        taken_at,
        *events_table.read().selectExpr("max(valid_from)").first(),
    ]
    metadata["since"] = max(
        filter(None, candidate_times), default=datetime.combine(EXPORT_DATE, time.max)
    ).isoformat()
    _record_price_events(
        namespace,
        prices_df.join(
            history_table.read().filter("is_current"),
            ["product_id", "price"],
            "left_anti",
        ),
        metadata,
    )


def extend_price_history(namespace: Namespace, feed_df: DataFrame) -> None:
    """Apply product feed records to the stored history."""
    valid_df = silver.PRODUCTS.fail_rules.passing(silver.clean_products(feed_df))
    new_events_df = valid_df.selectExpr(
        "product_id", "received_at", "record_id", "current_price AS price"
    )
    _record_price_events(
        namespace, new_events_df, namespace.table(PRICE_HISTORY).require_version().notes
    )


def build_price_versions(events_df: DataFrame, policy: Policy) -> DataFrame:
    """Build one SCD2 version per price change, valid until the next version starts."""
    window_args = {"within": ["product_id"], "order_by": ["run", "received_at"]}
    changes_df = with_window_columns(
        events_df, **window_args, in_force=lag("price")
    ).filter("NOT price <=> in_force")
    versions_df = with_window_columns(
        changes_df, **window_args, version=row_number(), valid_to=lead("valid_from")
    )
    return with_columns(
        versions_df,
        price_band=labels.price_band("price", policy),
        is_current="valid_to IS NULL",
    )


def _record_price_events(
    namespace: Namespace, new_events_df: DataFrame, metadata: VersionMetadata
) -> None:
    """Upsert events, then rebuild versions from them, so a rerun recovers from a failure between the two writes."""
    events_table = namespace.table(PRICE_EVENTS)
    history_table = namespace.table(PRICE_HISTORY)
    new_events_df = checkpoint_eagerly(_with_valid_from(new_events_df, metadata))
    product_ids_df = new_events_df.select("product_id")
    existing_df = with_keys_in(
        events_table.state(events_table.partitions_of(product_ids_df)),
        product_ids_df,
        ["product_id"],
    )
    merged_df = checkpoint_eagerly(
        keep_first(
            existing_df.unionByName(new_events_df), PRICE_EVENTS.key, ["record_id DESC"]
        )
    )
    events_table.rewrite(product_ids_df, merged_df)
    history_table.rewrite(
        product_ids_df,
        build_price_versions(merged_df, get_published_policy(namespace)),
        metadata,
    )


def _with_valid_from(prices_df: DataFrame, metadata: VersionMetadata) -> DataFrame:
    min_valid_from = (
        f"TIMESTAMP_NTZ '{metadata['since']}'" if metadata["since"] else "NULL"
    )
    return prices_df.select(
        "*",
        *named(
            run=metadata["run"], valid_from=f"greatest(received_at, {min_valid_from})"
        ),
    )
