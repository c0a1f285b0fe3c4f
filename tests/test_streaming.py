"""Tests that streaming jobs produce the same tables regardless of file order, batch size and crash timing."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from balcao.plans.views import open_tables
from balcao.session import STREAM_SETTINGS
from balcao.sources.exports import SALES_FEED
from balcao.storage.namespace import Namespace
from balcao.streaming import alerts, delays, hourly, ingest, promotions, quotes
from balcao.streaming.replay import split_into_batches
from tests.support import (
    make_arrow_table,
    connect_duckdb,
    make_feed_record,
    product,
    read_records,
    collect_sorted_rows,
    sale,
    settings,
    write_exports,
)

# Pairs of (job class, table whose write is interrupted).
JOBS = [
    (ingest.SilverSales, ingest.LIVE_SALES),
    (hourly.HourlySales, hourly.HOURLY_SALES),
    (alerts.QualityAlerts, alerts.ALERTS),
    (delays.FeedDelays, delays.FEED_DELAYS),
    (promotions.VipPromotions, promotions.PROMOTIONS),
    (quotes.PricePosition, quotes.PRICE_POSITION),
    (quotes.FlashQuoteSales, quotes.FLASH_QUOTE_SALES),
]
SIDE_TABLES = {
    ingest.SilverSales: (
        ingest.LIVE_REJECTS,
        "SELECT record_id FROM sales_feed ANTI JOIN usable_sales_records USING (record_id)",
    ),
    hourly.HourlySales: (
        hourly.LATE_SALES,
        "SELECT record_id FROM usable_sales_records WHERE epoch(received_at - sold_at) NOT BETWEEN 0 AND 86400",
    ),
    alerts.QualityAlerts: (
        alerts.ALERTS,
        "SELECT received_date, 'rejected_alert' FROM stream_quality_alerts WHERE rejected_alert UNION ALL"
        " SELECT received_date, 'unlisted_alert' FROM stream_quality_alerts WHERE unlisted_alert",
    ),
}


def write_landing_file(landing_dir, source, records):
    source_dir = Path(landing_dir) / source.file_name
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(source, records),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def split_into_shuffled_batches(exports_dir, source):
    records = read_records(exports_dir, source)
    random.Random(1).shuffle(records)
    return [records[offset::3] for offset in range(3)]


def test_single_day_batch_rewrites_only_its_partition_with_on_disk_state(
    spark, namespace, empty, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job = hourly.HourlySales(namespace, open_tables(spark, empty))
    with settings(spark, STREAM_SETTINGS):
        for days in ([12, 13, 14], [15]):
            sale_times = [datetime(2026, 1, day, 12) for day in days]
            write_landing_file(
                landing_dir,
                SALES_FEED,
                [
                    make_feed_record(ts.day, ts, sale(str(ts.day), sold_at=ts))
                    for ts in sale_times
                ],
            )
            job.start(landing_dir).wait()
    assert namespace.table(hourly.COUNTED_SALES).rewritten_since(1) == ["2026-01-15"]
    assert collect_sorted_rows(job.result(), "day(sale_date)", "sale_count") == [
        (12, 1),
        (13, 1),
        (14, 1),
        (15, 1),
    ]


def test_bronze_ingest_is_idempotent_when_batch_is_reprocessed(
    spark, namespace, awkward, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job = ingest.BronzeIngest(namespace, open_tables(spark, awkward))
    first_batch, *remaining_batches = split_into_shuffled_batches(awkward, SALES_FEED)
    write_landing_file(landing_dir, SALES_FEED, first_batch)
    job.start(landing_dir).wait()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in (
        tmp_path / "tables" / "_progress" / job.name / "commits"
    ).iterdir():
        commit_file.unlink()
    for records in remaining_batches:
        write_landing_file(landing_dir, SALES_FEED, records)
    job.start(landing_dir, max_files=1).wait()

    row_json_expr = f"to_json(struct({', '.join(SALES_FEED.schema.names)}))"
    assert collect_sorted_rows(job.stored(), row_json_expr) == collect_sorted_rows(
        SALES_FEED.read(spark, awkward), row_json_expr
    )


def test_alert_is_cleared_when_daily_rejection_rate_recovers(
    spark, namespace, tmp_path
):
    tables = open_tables(
        spark, write_exports(tmp_path / "exports", raw_products=[product("p1")])
    )
    landing_dir = str(tmp_path / "landing")
    job = alerts.QualityAlerts(namespace, tables)
    received_at = datetime(2026, 1, 12)
    write_landing_file(
        landing_dir,
        SALES_FEED,
        [make_feed_record(n, received_at, sale(str(n), quantity=n)) for n in range(20)],
    )
    job.start(landing_dir).wait()
    assert collect_sorted_rows(namespace.read(alerts.ALERTS), "rule_name") == [
        ("rejected_alert",)
    ]

    write_landing_file(
        landing_dir, SALES_FEED, [make_feed_record(20, received_at, sale("20"))]
    )
    job.start(landing_dir).wait()
    assert collect_sorted_rows(namespace.read(alerts.ALERTS)) == []


def test_replay_delivers_each_record_once_in_arrival_order(spark, awkward):
    feed_df = SALES_FEED.read(spark, awkward)
    batches = [
        sorted(collect_sorted_rows(batch, "received_at", "record_id"))
        for batch in split_into_batches(feed_df, 3)
    ]
    assert all(batches)
    assert [record for batch in batches for record in batch] == sorted(
        collect_sorted_rows(feed_df, "received_at", "record_id")
    )
