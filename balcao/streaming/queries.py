"""Queries that replay each streaming job over a folder of recorded data, with restarts, into a scratch namespace."""

from pyspark.sql import DataFrame, SparkSession

from balcao.plans.views import ExportViews
from balcao.storage.namespace import Namespace
from balcao.streaming.alerts import QualityAlerts
from balcao.streaming.delays import FeedDelays
from balcao.streaming.hourly import HourlySales
from balcao.streaming.ingest import BronzeIngest, SilverSales
from balcao.streaming.job import StreamJob
from balcao.streaming.promotions import VipPromotions
from balcao.streaming.quotes import FlashQuoteSales, PricePosition
from balcao.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sales feed losslessly and return daily counts for checking completeness."""
    return _run_replay(BronzeIngest, spark, folder, runs=3)


def stream_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid state of each sale in the feed, without waiting for the nightly run."""
    return _run_replay(SilverSales, spark, folder)


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly sales totals, ignoring duplicates and records that arrive too late."""
    return _run_replay(HourlySales, spark, folder)


def stream_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return price classes based on the latest competitor quotes, regardless of arrival order."""
    return _run_replay(PricePosition, spark, folder)


def stream_vip_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale that promoted each customer to VIP, so that they can be welcomed immediately."""
    return _run_replay(VipPromotions, spark, folder)


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with a feed quality alert and the counts that triggered it."""
    return _run_replay(QualityAlerts, spark, folder)


def stream_flash_quote_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return our sales in the 24 hours before and after each competitor flash quote, to measure its impact."""
    return _run_replay(FlashQuoteSales, spark, folder)


def stream_feed_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of sales records that are early, delayed or too late for the live totals."""
    return _run_replay(FeedDelays, spark, folder)


def _run_replay(
    job: type[StreamJob], spark: SparkSession, folder: str, runs: int = 2
) -> DataFrame:
    return replay(
        job(Namespace.scratch(spark), ExportViews(spark, folder)), folder, runs
    )
