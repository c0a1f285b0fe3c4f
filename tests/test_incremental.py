"""Tests that incremental loads produce the same tables regardless of batching, ordering, replays or interruptions."""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from balcao.incremental.price_history import (
    PRICE_HISTORY,
    extend_price_history,
    record_loaded_prices,
)
from balcao.incremental.restatement import restate
from balcao.plans.refresh import Refresh, ResumeError, build_scratch_namespace
from balcao.plans.views import ExportViews
from balcao.quality import drift
from balcao.sources.exports import NEXT_EXPORT_PREFIX, PRODUCT_FEED
from balcao.tables import specs
from tests.support import (
    connect_duckdb,
    make_feed_record,
    make_df,
    collect_as_dict,
    product,
    collect_sorted_rows,
    sale,
    write_exports,
)

ARRIVAL_TIME = datetime(2026, 1, 12)
DAY = timedelta(days=1)


def test_out_of_order_records_can_add_and_remove_price_versions(spark, tmp_path):
    namespace = build_scratch_namespace(
        spark,
        write_exports(tmp_path, raw_products=[product("p")]),
        specs.SILVER_PRODUCTS,
    )
    record_loaded_prices(namespace)
    for record_id, received_at, price, expected in [
        (3, ARRIVAL_TIME + DAY, 100.0, [(1, 100, True)]),
        (1, ARRIVAL_TIME, 80.0, [(1, 100, False), (2, 80, False), (3, 100, True)]),
        (2, ARRIVAL_TIME, 100.0, [(1, 100, True)]),
    ]:
        record = make_feed_record(
            record_id, received_at, product("p", current_price=price)
        )
        extend_price_history(namespace, make_df(spark, PRODUCT_FEED, [record]))
        assert (
            collect_sorted_rows(
                namespace.read(PRICE_HISTORY), "version", "price", "is_current"
            )
            == expected
        )


def test_price_history_includes_changes_from_second_load(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        raw_products=[product("moves"), product("stays")],
        later_products=[
            product("moves", current_price=150.0),
            product("stays"),
            product("new"),
        ],
    )
    namespace = build_scratch_namespace(spark, folder, specs.SILVER_PRODUCTS)
    record_loaded_prices(namespace)
    Refresh(namespace, folder, prefix=NEXT_EXPORT_PREFIX, taken_at=ARRIVAL_TIME).run(
        [specs.SILVER_PRODUCTS]
    )
    price_update = make_feed_record(
        1, ARRIVAL_TIME + DAY, product("moves", current_price=120.0)
    )
    extend_price_history(namespace, make_df(spark, PRODUCT_FEED, [price_update]))
    assert collect_sorted_rows(namespace.read(PRICE_HISTORY).drop("price_band")) == [
        ("moves", 1, 100, None, ARRIVAL_TIME, False),
        ("moves", 2, 150, ARRIVAL_TIME, ARRIVAL_TIME + DAY, False),
        ("moves", 3, 120, ARRIVAL_TIME + DAY, None, True),
        ("new", 1, 100, ARRIVAL_TIME, None, True),
        ("stays", 1, 100, None, None, True),
    ]


def test_drift_alerts_only_above_threshold_and_record_load_is_idempotent(
    spark, namespace, tmp_path
):
    sales = [sale(str(number)) for number in range(11)]
    folder = write_exports(
        tmp_path / "exports", raw_sales=sales[:10], later_sales=sales
    )
    next_exports = ExportViews(spark, folder, prefix=NEXT_EXPORT_PREFIX)
    for load_name, exports in [
        ("first", ExportViews(spark, folder)),
        ("second", next_exports),
        ("second", next_exports),
    ]:
        drift.record_load(namespace, load_name, exports)
    assert collect_sorted_rows(
        drift.build_drift_report(namespace), "count(*)", "count_if(alert)"
    ) == [(29, 0)]
    alerts_df = drift.build_drift_report(
        namespace, max_relative_change=Decimal("0.09")
    ).filter("alert")
    assert collect_as_dict(alerts_df, "metric", "difference") == {
        "raw_rows": 1,
        "clean_rows": 1,
        "revenue": 10,
        "daily_revenue": 10,
    }
