"""Streaming ingestion of the sales feed: raw records into bronze, and cleaned records into a live silver table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from balcao.functions.expressions import named
from balcao.plans.views import ExportViews
from balcao.sources.exports import SALES_FEED
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.streaming.job import (
    ARRIVAL_ORDER,
    CatalogJob,
    StreamJob,
    get_candidate_partitions,
    select_record_per_sale,
)
from balcao.tables import silver
from balcao.tables.glossary import columns

LIVE_SALES = TableSpec(
    "live_sales",
    "The latest usable feed record of each sale, cleaned and flagged.",
    columns(
        "sale_id",
        "record_id",
        "sold_at",
        "sale_date",
        "customer_id",
        "product_id",
        "channel",
        "quantity",
        "unit_price",
        "revenue",
        "suspicious_price",
        "product_listed",
        "sold_before_listing",
        "received_at",
    ),
    key=("sale_id",),
    partition_by="sale_date",
    bookkeeping=("received_at",),
)
LIVE_REJECTS = replace(silver.SALES.quarantine(SALES_FEED), name="live_rejected_sales")


class BronzeIngest(StreamJob):
    """Appends every sales record, unchanged, to a bronze table partitioned by arrival date.

    Spark's file sink logs the files of each committed batch, which makes the append exactly-once across restarts.
    """

    name = "bronze_ingest"
    sources = (SALES_FEED,)

    @property
    def location(self) -> str:
        """The path of the bronze table."""
        return f"{self.namespace.location}/bronze_sales_feed"

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        bronze_df = sales_df.selectExpr("*", "date(received_at) AS received_date")
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy("received_date")
            .option("path", self.location)
        )

    def stored(self) -> DataFrame:
        """Read the bronze table."""
        schema = StructType([*SALES_FEED.schema, *columns("received_date")])
        return self.namespace.spark.read.schema(schema).parquet(self.location)

    def result(self) -> DataFrame:
        """Return a summary of the bronze table per arrival date."""
        summary_exprs = named(
            record_count="count(*)",
            min_record_id="min(record_id)",
            max_record_id="max(record_id)",
            without_sale_id="count_if(sale_id IS NULL)",
        )
        return self.stored().groupBy("received_date").agg(*summary_exprs)


class SilverSales(CatalogJob):
    """Upserts each sale's latest valid record, flagged against the last full load's product catalog and price limit."""

    name = "silver_sales"
    sources = (SALES_FEED,)

    def __init__(self, namespace: Namespace, export_views: ExportViews) -> None:
        super().__init__(namespace, export_views)
        self._price_limit = export_views.price_limit()

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        valid_df = silver.SALES.fail_rules.passing(silver.clean_sales(sales_df)).drop(
            "raw_price"
        )
        return self.on_update(
            select_record_per_sale(valid_df, "max", ARRIVAL_ORDER, "date(sold_at)"),
            self._store,
        )

    def set_aside(self, sales_df: DataFrame) -> dict[TableSpec, DataFrame]:
        return {
            LIVE_REJECTS: silver.SALES.fail_rules.failing(silver.clean_sales(sales_df))
        }

    def _store(self, latest_df: DataFrame) -> None:
        flagged_df = silver.build_silver_sales(
            latest_df, self.catalog_for(latest_df), self._price_limit
        )
        self.namespace.table(LIVE_SALES).rewrite(
            get_candidate_partitions(latest_df, "sale_date"), flagged_df
        )

    def result(self) -> DataFrame:
        return self.namespace.table(LIVE_SALES).state().drop("received_at")
