"""Tests for queries and question answering against hand-calculated results on a small synthetic dataset.

sale  day             customer  product  channel  units  price  revenue
s1    Sat 2025-11-15  ana       mouse    online       1    100      100
s2    Tue 2025-12-16  ana       mouse    online       4     50      200
s3    Tue 2025-12-16  ana       phone    online       1   1000     1000
s4    Wed 2025-12-24  ana       mouse    store        1    100      100
s5    Sun 2026-01-11  bia       mug      store        5     20      100
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from balcao.cli import QUERIES
from balcao.plans.refresh import PUBLISHED_TABLES, build_scratch_namespace
from balcao.reports.questions import answer_question
from tests.support import (
    assert_same_rows,
    customer,
    make_feed_record,
    product,
    quote,
    collect_sorted_rows,
    sale,
    write_exports,
)

NOVEMBER = date(2025, 11, 1)
JANUARY = date(2026, 1, 1)
ARRIVAL = datetime(2026, 1, 13, 9)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    def make_sale(
        sale_number, date_parts, customer_id, product_id, quantity, price, **overrides
    ):
        fields = {
            "customer_id": customer_id,
            "product_id": product_id,
            "quantity": quantity,
            "unit_price": float(price),
        }
        return sale(
            f"s{sale_number}", sold_at=datetime(*date_parts, 12), **fields, **overrides
        )

    sale_times = [
        datetime(2026, 1, 13, 10),
        datetime(2026, 1, 13, 8),
        datetime(2026, 1, 12, 9),
        datetime(2026, 1, 12, 8),
    ]
    return write_exports(
        tmp_path_factory.mktemp("shop"),
        raw_sales=[
            make_sale(1, (2025, 11, 15), "ana", "mouse", 1, 100),
            make_sale(2, (2025, 12, 16), "ana", "mouse", 4, 50),
            make_sale(3, (2025, 12, 16), "ana", "phone", 1, 1000),
            make_sale(4, (2025, 12, 24), "ana", "mouse", 1, 100, channel="loja_fisica"),
            make_sale(5, (2026, 1, 11), "bia", "mug", 5, 20, channel="loja_fisica"),
        ],
        raw_products=[
            product("mouse", category="Informática", brand="Rato Bom"),
            product("phone", category="Telefonia", current_price=1000.0),
            product("mug", current_price=10.0),
            product("kite", category="Pipas", current_price=2000.0),
        ],
        raw_customers=[
            customer("ana"),
            customer("bia", state="BA"),
            customer("caio", state="RS"),
        ],
        raw_competitor_prices=[
            quote("mouse", "old", 120.0, "2025-10-01"),
            quote("mouse", "fresh", 90.0, "2026-01-10"),
            quote("phone", "fresh", 900.0, "2026-01-10"),
        ],
        sales_feed=[
            make_feed_record(record_id, ARRIVAL, sale("f", sold_at=ts))
            for record_id, ts in enumerate(sale_times)
        ],
    )


@pytest.fixture(scope="module")
def shop(spark, exports):
    return build_scratch_namespace(spark, exports, *PUBLISHED_TABLES)


EXPECTED_RESULTS = {
    "rfm_scores": (
        "true",
        [("ana", 18, 4, 1400, 1, 3, 3), ("bia", 0, 1, 100, 3, 1, 1)],
    ),
    "segment_threshold_calibration": (
        "true",
        [
            ("VIP", 1400, 1, 1400, 0),
            ("TOP_TIER", 0, 2, 100, 0),
            ("REGULAR", 0, 0, 0, 3),
        ],
    ),
    "cohort_retention": (
        "true",
        [
            (NOVEMBER, 0, 1, 1, 1.0, 100),
            (NOVEMBER, 1, 1, 1, 1.0, 1300),
            (JANUARY, 0, 1, 1, 1.0, 100),
        ],
    ),
    "repurchase_intervals": ("true", [("ana", 3, 19.5, 19.5, 31, 8)]),
    "product_abc_classes": (
        "true",
        [
            ("phone", 1000, 1, 1000, "A"),
            ("mouse", 400, 2, 1400, "A"),
            ("mug", 100, 3, 1500, "B"),
        ],
    ),
    "category_revenue_trend": (
        "category = 'Informática'",
        [
            ("Informática", date(2025, 11, 15), 100, 100, 0, None),
            ("Informática", date(2025, 12, 16), 200, 200, 0, None),
            ("Informática", date(2025, 12, 24), 100, 100, 200, 0.5),
        ],
    ),
    "price_elasticity": (
        "true",
        [
            ("Informática", 3, math.log(4) / math.log(0.5), 0.0),
            ("Telefonia", 1, None, None),
            ("Cozinha", 1, None, None),
        ],
    ),
    "sales_metric_cube": (
        "grain IN ('all', 'channel,region')",
        [
            ("all", None, None, None, None, 5, 12, 1500, 300, 2),
            (
                "channel,region",
                "ecommerce",
                "Sudeste",
                None,
                None,
                3,
                6,
                1300,
                Decimal("433.33"),
                1,
            ),
            ("channel,region", "loja_fisica", "Sudeste", None, None, 1, 1, 100, 100, 1),
            (
                "channel,region",
                "loja_fisica",
                "Nordeste",
                None,
                None,
                1,
                5,
                100,
                100,
                1,
            ),
        ],
    ),
    "filter_facet_counts": (
        "field IN ('channel', 'category', 'segment')",
        [
            ("channel", "ecommerce", 2, True),
            ("channel", "loja_fisica", 2, False),
            ("category", "Informática", 0, True),
            ("category", "Telefonia", 1, True),
            ("segment", "REGULAR", 2, False),
        ],
    ),
    "revenue_bridge": (
        "true",
        [
            ("Informática", 100, 400, -200, 0, 0, 300),
            ("Telefonia", 0, 0, 0, 1000, 0, 1000),
            ("Cozinha", 0, 0, 0, 100, 0, 100),
        ],
    ),
    "discount_leakage": (
        "markdowns > 0 OR markups > 0",
        [
            ("Informática", "ecommerce", 2, 1, 500, 200, 0, 0.6),
            ("Cozinha", "loja_fisica", 1, 0, 50, 0, 50, 2.0),
        ],
    ),
    "checkout_summary": (
        "month(sale_date) = 12",
        [
            (date(2025, 12, 16), "ecommerce", 1, 1, 2.0, 1200, 1200),
            (date(2025, 12, 24), "loja_fisica", 1, 0, 1.0, 100, 100),
        ],
    ),
    "stale_price_classes": (
        "true",
        [("mouse", 100, 2, 1, "ABAIXO_DA_MEDIA", "MAIS_CARO_QUE_TODOS")],
    ),
}
EXPECTED_ANSWERS = {
    "Qual a receita de segunda a sexta?": [(1300,)],
    "Qual a receita de sábado a terça-feira?": [(1400,)],
    "Qual a receita de segunda e sexta?": [(0,)],
    "Quanto vendemos nos fins de semana?": [(200,)],
    "Qual a receita da categoria Informática e Telefonia?": [(1400,)],
    "Qual a receita total de cozinha, pipas e telefonia?": [(1100,)],
    "Qual a receita da marca rato bom?": [(400,)],
    "Quantos produtos vendemos?": [(3,)],
    "Quantos produtos vendemos em dezembro?": [(2,)],
    "Quantos produtos temos?": [(4,)],
    "Qual a receita em novembro e dezembro de 2025?": [(1400,)],
    "Qual a receita em novembro e dezembro de 2024?": [(0,)],
    "Qual a receita de dezembro a janeiro de 2026?": [(1400,)],
    "Qual a receita em 15/11/2025 e em 24/12/2025?": [(200,)],
    "Qual a receita em 2026?": [(100,)],
    "Qual a receita em SP?": [(1400,)],
    "qual a receita em rs e ba": [(100,)],
    "Qual a receita em São Paulo e Bahia?": [(1500,)],
    "Qual a receita nos últimos 19 dias?": [(200,)],
    "Qual a receita nos últimos 18 dias?": [(100,)],
    "Quantas vendas houve no mês passado?": [(3,)],
    "Qual o percentual da receita da loja física?": [(100 * 200 / 1500,)],
    "Qual a participação de cada estado na receita em 2025?": [("SP", 100.0)],
    "Quais os 2 clientes que mais compraram?": [
        ("ana", "Fulana", 1400),
        ("bia", "Fulana", 100),
    ],
    "Qual o produto mais caro?": [("kite", "Caneca", 2000)],
    "Qual o produto monitorado mais barato?": [("mouse", "Caneca", 100)],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, shop, name):
    condition, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, shop.location).filter(condition)),
        expected,
    )


def test_feed_delay_thresholds_are_exclusive(spark, exports):
    assert collect_sorted_rows(QUERIES["stream_feed_delays"](spark, exports)) == [
        (ARRIVAL.date(), 9, 4, 1, 2, 1)
    ]


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_answer_question_returns_expected_rows(shop, question):
    assert_same_rows(
        collect_sorted_rows(answer_question(question, shop.read)[1]),
        EXPECTED_ANSWERS[question],
    )


def test_relative_periods_resolve_against_reference_date(shop):
    assert collect_sorted_rows(
        answer_question("Quanto faturamos ontem?", shop.read, today=date(2025, 12, 17))[
            1
        ]
    ) == [(1200,)]
