"""Live sales totals per hour and channel."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from balcao.functions.calendar import create_dates_df
from balcao.sources.exports import SALES_FEED
from balcao.storage.spec import TableSpec, month_partition_expr
from balcao.streaming.job import (
    ARRIVAL_ORDER,
    StreamJob,
    get_candidate_partitions,
    select_record_per_sale,
)
from balcao.tables import gold, silver
from balcao.tables.glossary import columns

# Use each record's own timestamps instead of a watermark, so batch sizes and restarts cannot change the totals.
ON_TIME = "received_at BETWEEN sold_at AND sold_at + INTERVAL 24 HOURS"
HOURLY_KEY = ("sale_date", "hour", "channel")

COUNTED_SALES = TableSpec(
    "live_counted_sales",
    "The first on-time record of each sale, which is the one that the live hourly totals count.",
    columns(
        "sale_id", *ARRIVAL_ORDER, *HOURLY_KEY, "customer_id", "quantity", "revenue"
    ),
    key=("sale_id",),
    partition_by="sale_date",
)
HOURLY_SALES = TableSpec(
    "live_hourly_sales",
    "Live sales totals and different buyers per day, hour and channel.",
    columns(*HOURLY_KEY, "sale_count", "units", "revenue", "unique_customers"),
    key=HOURLY_KEY,
    partition_by=month_partition_expr("sale_date"),
)
LATE_SALES = TableSpec(
    "live_late_sales",
    "Usable sales records that arrived before their sale time, or more than 24 hours after it.",
    columns(*SALES_FEED.schema.names),
    key=("record_id",),
    partition_by="date(received_at)",
)


class HourlySales(StreamJob):
    """Aggregates the first on-time record of each sale, and routes early and late records to a side table."""

    name = "hourly_sales"
    sources = (SALES_FEED,)

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        on_time_df = (
            silver.get_valid_sales(sales_df)
            .filter(ON_TIME)
            .selectExpr(*COUNTED_SALES.columns)
        )
        return self.on_update(
            select_record_per_sale(on_time_df, "min", ARRIVAL_ORDER, "sale_date"),
            self._store,
        )

    def set_aside(self, sales_df: DataFrame) -> dict[TableSpec, DataFrame]:
        return {LATE_SALES: silver.get_valid_sales(sales_df).filter(f"NOT ({ON_TIME})")}

    def _store(self, earliest_df: DataFrame) -> None:
        """Upsert the sales and recompute totals for the affected dates, since distinct counts are not additive."""
        counted_table = self.namespace.table(COUNTED_SALES)
        affected_dates = counted_table.rewrite(
            get_candidate_partitions(earliest_df, "sale_date"), earliest_df
        )
        totals_df = gold.hourly_sales(counted_table.state(affected_dates))
        self.namespace.table(HOURLY_SALES).rewrite(
            create_dates_df(self.namespace.spark, affected_dates), totals_df
        )

    def result(self) -> DataFrame:
        return self.namespace.table(HOURLY_SALES).state()
