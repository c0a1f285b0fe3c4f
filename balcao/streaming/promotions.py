"""Streaming job that detects the sale that promotes a customer to VIP."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from balcao.functions import labels, money
from balcao.functions.expressions import named, quoted, with_columns
from balcao.operators.joins import KeyFilter, lookup, salted_lookup
from balcao.operators.ordered import with_window_columns, running_total
from balcao.plans.marts import get_last_processed_version, get_source_versions
from balcao.plans.views import ExportViews
from balcao.sources.exports import SALES_FEED
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly
from balcao.storage.spec import TableSpec, hash_partition_expr
from balcao.streaming.job import (
    ARRIVAL_ORDER,
    StreamJob,
    get_candidate_partitions,
    select_record_per_sale,
)
from balcao.tables import silver
from balcao.tables.glossary import AMOUNT, TEXT, TIME, columns

_BASELINE_COLUMNS = {
    "start_segment": (TEXT, "The customer's segment at the last full load."),
    "start_revenue": (AMOUNT, "The customer's revenue at the last full load."),
}

LOADED_SALES = TableSpec(
    "live_loaded_sales",
    "The sales that the opening totals include.",
    columns("sale_id"),
    key=("sale_id",),
)
NEW_SALES = TableSpec(
    "live_new_sales",
    "The first usable record of each sale that the last full load did not have.",
    columns("sale_id", *ARRIVAL_ORDER, "received_date", "customer_id", "revenue"),
    key=("sale_id",),
    partition_by="received_date",
)
RUNNING_REVENUE = TableSpec(
    "live_customer_revenue",
    "The running revenue of each registered customer who was not a VIP at the last full load.",
    columns(
        "customer_id",
        **_BASELINE_COLUMNS,
        running_revenue=(AMOUNT, "Revenue at the last full load plus new sales since."),
    ),
    key=("customer_id",),
    partition_by=hash_partition_expr("customer_id"),
)
PROMOTIONS = TableSpec(
    "live_vip_promotions",
    "One row per customer whose running revenue has reached the VIP threshold.",
    columns(
        "customer_id",
        **_BASELINE_COLUMNS,
        sale_id=(TEXT, "The sale that reached the threshold."),
        promoted_at=(TIME, "When that sale's record arrived, in UTC."),
        revenue_at_promotion=(AMOUNT, "The running revenue including that sale."),
    ),
    key=("customer_id",),
    partition_by=hash_partition_expr("customer_id"),
)


class VipPromotions(StreamJob):
    """Tracks running revenue, and sorts a customer's sales only in the batch that crosses the VIP threshold.

    A promotion is written once and corrected only if files arrive out of order. The totals are initialised from the
    last full load before the job's first run, as originally loaded, so merging feeds never affects them. That load's
    sale ids are stored in a table, so the streaming state grows only with the feed.
    """

    name = "vip_promotions"
    sources = (SALES_FEED,)

    def __init__(self, namespace: Namespace, loaded: ExportViews) -> None:
        super().__init__(namespace, loaded)
        if not namespace.table(RUNNING_REVENUE).version():
            baseline = loaded.as_loaded().for_many_passes()
            non_vip_customers = baseline.segments.filter(f"segment != '{labels.VIP}'")
            namespace.table(LOADED_SALES).replace(baseline.sales)
            namespace.table(RUNNING_REVENUE).replace(
                with_columns(
                    non_vip_customers,
                    start_segment="segment",
                    start_revenue="revenue",
                    running_revenue="revenue",
                )
            )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        valid_sales = with_columns(
            silver.get_valid_sales(records), received_date="date(received_at)"
        ).select(*NEW_SALES.columns)
        return self.on_update(
            select_record_per_sale(valid_sales, "min", ARRIVAL_ORDER, "received_date"),
            self._store,
        )

    def _not_loaded(self, records: DataFrame) -> DataFrame:
        """Return records of sales missing from the last full load. Scans its ids but shuffles only candidate matches."""
        key = LOADED_SALES.key
        candidate_ids, _ = KeyFilter.of(records, key).split(
            self.namespace.read(LOADED_SALES), key
        )
        return checkpoint_eagerly(lookup(records, candidate_ids, key, "left_anti"))

    def _store(self, batch: DataFrame) -> None:
        """Write a micro-batch. Totals are written last, with their source version, so a failed batch is never partly counted."""
        sales_table, totals_table, promotions_table = map(
            self.namespace.table, (NEW_SALES, RUNNING_REVENUE, PROMOTIONS)
        )
        new_sales = self._not_loaded(batch)
        sales_table.rewrite(
            get_candidate_partitions(new_sales, "received_date"), new_sales
        )
        last_version = get_last_processed_version(
            self.namespace, RUNNING_REVENUE, NEW_SALES
        )
        if not (changed_dates := sales_table.rewritten_since(last_version)):
            return
        changes = sales_table.changes_since(last_version, *NEW_SALES.columns)
        deltas = checkpoint_eagerly(
            changes.groupBy("customer_id").agg(
                *named(delta=money.total("sign * revenue"))
            )
        )
        previous_totals = totals_table.state(totals_table.partitions_of(deltas)).join(
            deltas, "customer_id"
        )
        updated_totals = checkpoint_eagerly(
            with_columns(previous_totals, running_revenue="running_revenue + delta")
        )

        threshold = self.loaded.policy.vip_from
        recent_sales = sales_table.state().filter(
            f"received_date >= try_cast({quoted(min(changed_dates))} AS date)"
        )
        recent_revenue = recent_sales.groupBy("customer_id").agg(
            *named(recently=money.total("revenue"))
        )
        candidates = checkpoint_eagerly(
            updated_totals.filter(
                f"greatest(running_revenue, running_revenue - delta) >= {threshold}"
            )
            .join(recent_revenue, "customer_id", "left")
            .selectExpr(
                "customer_id",
                *_BASELINE_COLUMNS,
                "running_revenue - coalesce(recently, 0) AS revenue_before",
            )
            .filter(f"revenue_before < {threshold}")
        )
        promotions_table.rewrite(
            candidates.select("customer_id"),
            find_threshold_crossings(recent_sales, candidates, threshold),
        )
        totals_table.rewrite(
            updated_totals.select("customer_id"),
            updated_totals,
            get_source_versions(self.namespace, NEW_SALES),
        )

    def result(self) -> DataFrame:
        return self.namespace.table(PROMOTIONS).state()


def find_threshold_crossings(
    sales: DataFrame, customers: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the sale at which each customer's running revenue, starting from ``revenue_before``, reaches ``threshold``."""
    customer_sales = salted_lookup(sales, customers, "customer_id", "sale_id", "inner")
    cumulative = with_window_columns(
        customer_sales,
        within=["customer_id"],
        order_by=ARRIVAL_ORDER,
        added=running_total("revenue"),
    )
    candidates = with_columns(
        cumulative,
        promoted_at="received_at",
        revenue_at_promotion="revenue_before + added",
    )
    return candidates.filter(
        f"revenue_at_promotion >= {threshold} AND revenue_at_promotion - revenue < {threshold}"
    )
