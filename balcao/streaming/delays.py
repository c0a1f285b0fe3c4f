"""Arrival latency monitoring for the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from balcao.functions.expressions import named
from balcao.plans.views import ExportViews
from balcao.sources.exports import SALES_FEED
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec, month_partition_expr
from balcao.streaming.job import StreamJob
from balcao.tables.glossary import COUNT, INT, columns

STATE_STORES = 2

FEED_DELAYS = TableSpec(
    "live_feed_delays",
    "Per hour of arrival, how long after their sale time the sales records came.",
    columns(
        "received_date",
        received_hour=(INT, "UTC hour of arrival, 0 to 23."),
        record_count=(
            COUNT,
            "Records that arrived, whether or not they have a sale time.",
        ),
        early_records=(
            COUNT,
            "Records that arrived before their sale time, a sign of a wrong clock.",
        ),
        slow_records=(COUNT, "Records that took more than an hour."),
        late_records=(
            COUNT,
            "Records that took more than 24 hours, which the live hourly totals set aside.",
        ),
    ),
    key=("received_date", "received_hour"),
    partition_by=month_partition_expr("received_date"),
)


class FeedDelays(StreamJob):
    """Counts delayed records per arrival hour. The state is one row per hour, so no eviction is needed."""

    name = "feed_delays"
    sources = (SALES_FEED,)

    def __init__(
        self,
        namespace: Namespace,
        export_views: ExportViews,
        num_state_stores: int = STATE_STORES,
    ) -> None:
        super().__init__(namespace, export_views)
        self._state_stores = num_state_stores

    def session(self) -> SparkSession:
        """Create a session with few shuffle partitions, since counts are pre-aggregated and the state is small."""
        spark = self.namespace.spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", self._state_stores)
        return spark

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        group_keys = named(
            received_date="date(received_at)", received_hour="hour(received_at)"
        )
        count_exprs = named(
            record_count="count(*)",
            early_records="count_if(received_at < sold_at)",
            slow_records="count_if(received_at > sold_at + INTERVAL 1 HOUR)",
            late_records="count_if(received_at > sold_at + INTERVAL 24 HOURS)",
        )
        return self.on_update(
            sales_df.groupBy(*group_keys).agg(*count_exprs), self._store
        )

    def _store(self, counts_df: DataFrame) -> None:
        self.namespace.table(FEED_DELAYS).rewrite(
            counts_df.select(*FEED_DELAYS.key), counts_df
        )

    def result(self) -> DataFrame:
        return self.namespace.table(FEED_DELAYS).state()
