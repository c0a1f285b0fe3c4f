"""Tests for sources and the silver and gold tables, using inputs small enough to verify by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from balcao.plans.views import ExportViews
from balcao.sources.exports import RAW_SALES, SourceError
from tests.support import (
    NOON,
    make_arrow_table,
    customer,
    collect_as_dict,
    product,
    quote,
    collect_sorted_rows,
    sale,
    write_exports,
)


@pytest.fixture
def shop(spark, tmp_path):
    return lambda **records: ExportViews(spark, write_exports(tmp_path, **records))


def test_read_raises_on_missing_source_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(SourceError, match="cannot read"):
        RAW_SALES.read(spark, str(tmp_path))
    invalid_table = (
        make_arrow_table(RAW_SALES, [sale("s")])
        .drop(["channel", "quantity"])
        .append_column("quantity", [["1"]])
    )
    pq.write_table(invalid_table, tmp_path / RAW_SALES.file_name)
    with pytest.raises(
        SourceError, match="channel is missing; column quantity is string, not bigint"
    ):
        RAW_SALES.read(spark, str(tmp_path))


def test_read_accepts_portuguese_file_and_column_names(spark, tmp_path):
    column_names = [
        "id_venda",
        "data_venda",
        "id_cliente",
        "id_produto",
        "canal_venda",
        "quantidade",
        "preco_unitario",
    ]
    pq.write_table(
        make_arrow_table(RAW_SALES, [sale("s")]).rename_columns(column_names),
        tmp_path / "vendas.parquet",
    )
    assert RAW_SALES.read(spark, str(tmp_path)).toArrow().to_pylist() == [sale("s")]


def test_timezone_aware_timestamps_are_read_in_utc(spark, tmp_path):
    table = make_arrow_table(RAW_SALES, [sale("s")])
    tz_aware_table = table.set_column(
        1, "sold_at", table["sold_at"].cast(pa.timestamp("us", "UTC"))
    )
    pq.write_table(tz_aware_table, tmp_path / RAW_SALES.file_name)
    assert collect_sorted_rows(RAW_SALES.read(spark, str(tmp_path)), "sold_at") == [
        (NOON,)
    ]


def test_deduplication_validates_smallest_duplicate_without_fallback(shop):
    duplicates = [
        sale("kept", unit_price=price) for price in (None, float("nan"), 3.0, 2.0)
    ]
    duplicates += [sale("barred", quantity=0), sale("barred", quantity=1)]
    assert collect_as_dict(
        shop(raw_sales=duplicates).sales, "sale_id", "unit_price"
    ) == {"kept": 2}


def test_revenue_uses_unit_price_rounded_to_cents(shop):
    sales_df = shop(raw_sales=[sale("s", unit_price=1.005, quantity=3)]).sales
    assert collect_sorted_rows(sales_df, "revenue") == [(Decimal("3.03"),)]


def test_revenue_overflow_raises(shop):
    with pytest.raises(ArithmeticException):
        shop(raw_sales=[sale("s", quantity=10**17)]).sales.collect()


@pytest.mark.parametrize(
    ("prices", "flagged"),
    [
        ([10.0] * 10 + [1000.0], 1),
        ([10.0] * 9 + [1000.0], 0),
        ([0.1] * 30, 0),
        ([5.0], 0),
    ],
)
def test_price_outlier_threshold_is_three_standard_deviations(shop, prices, flagged):
    sales_df = shop(
        raw_sales=[sale(str(n), unit_price=price) for n, price in enumerate(prices)]
    ).flagged_sales
    assert (
        sum(flag for (flag,) in collect_sorted_rows(sales_df, "suspicious_price"))
        == flagged
    )


def test_listing_flags_are_never_null(shop):
    after_sale = NOON + timedelta(microseconds=1)
    views = shop(
        raw_products=[
            product(name, created_at=ts)
            for name, ts in {"same": NOON, "later": after_sale, "no": None}.items()
        ],
        raw_sales=[
            sale(name, product_id=name) for name in ("same", "later", "no", "unknown")
        ],
    )
    assert collect_as_dict(
        views.listed_sales,
        "sale_id",
        "array(product_listed, sold_before_listing, sold_after_listing)",
    ) == {
        "same": [True, False, True],
        "later": [True, True, False],
        "no": [False, False, True],
        "unknown": [False, False, True],
    }


def test_latest_quote_supersedes_older_quotes_even_if_invalid(shop):
    quotes = [
        quote("p1", "a", 90.0, "2025-12-01 10:00:00"),
        quote("p1", "a", 95.0, "2025-12-01T08:00:00-03:00"),
        quote("p1", "a", 80.0, "sem data"),
        quote("p1", "b", 90.0, "2025-12-01"),
        quote("p1", "b", 0.0, "2025-12-02"),
    ]
    assert collect_sorted_rows(shop(raw_competitor_prices=quotes).quotes) == [
        ("p1", "a", 95, datetime(2025, 12, 1, 11))
    ]


def test_non_buyer_avg_ticket_is_zero_in_segments_and_null_in_customer_sales(shop):
    views = shop(
        raw_customers=[customer("idle", state="sp"), customer("nowhere", state="XX")]
    )
    assert collect_sorted_rows(
        views.segments, "customer_id", "region", "avg_ticket"
    ) == [("idle", "Sudeste", 0)]
    assert collect_sorted_rows(
        views.customer_sales, "revenue", "avg_ticket", "last_purchase"
    ) == [(0, None, None)]


def test_each_product_mart_applies_its_own_inclusion_criteria(shop):
    views = shop(
        raw_products=[product("unsold", current_price=110.0), product("unquoted")],
        raw_sales=[sale("s", product_id="unlisted")],
        raw_competitor_prices=[
            quote("unsold", "a", 90.0),
            quote("unsold", None, 110.0),
            quote("unlisted", "a", 1.0),
        ],
    )
    assert collect_as_dict(views.catalog_sales, "product_id", "revenue") == {
        "unsold": 0,
        "unquoted": 0,
    }
    assert collect_as_dict(views.sold_products, "product_id", "category") == {
        "unlisted": "Produto não cadastrado"
    }
    assert collect_sorted_rows(
        views.price_position,
        "product_id",
        "competitor_count",
        "gap_vs_avg_pct",
        "gap_vs_min_pct",
    ) == [("unsold", 2, Decimal("10.00"), Decimal("22.22"))]
