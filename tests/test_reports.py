"""Tests for dashboard filters and natural-language questions in Portuguese."""

from datetime import date

import pytest

from balcao.reports import queries
from balcao.reports.filters import FilterError, Filters
from balcao.reports.questions import parse_question
from balcao.reports.wording import QuestionError
from tests.support import connect_duckdb, collect_as_dict, collect_sorted_rows

DECEMBER_FILTER = "sale_date BETWEEN '2025-12-01' AND '2025-12-31'"


@pytest.fixture(scope="module")
def marts(awkward):
    connection = connect_duckdb(
        awkward,
        "gold_sales_detail",
        "gold_customer_segments",
        "gold_price_position",
        "silver_products",
    )
    connection.execute("CREATE VIEW detail AS SELECT * FROM gold_sales_detail")
    return lambda sql: connection.sql(sql).fetchall()


def get_widget_totals(dashboard):
    return collect_as_dict(
        dashboard.groupBy("widget").sum("value"), "widget", "`sum(value)`"
    )


def test_vip_revenue_share_ignores_segment_filter(spark, published):
    def get_vip_share(**filter_kwargs):
        dashboard = queries.customer_dashboard(
            spark, published.location, Filters(**filter_kwargs)
        )
        return get_widget_totals(dashboard)["vip_revenue_share"]

    assert get_vip_share(segment="REGULAR") == get_vip_share() > 0
    assert get_vip_share(region="nowhere") is None


def test_dashboard_rejects_unsupported_filter(spark, awkward):
    with pytest.raises(FilterError, match="not by region"):
        queries.commercial_dashboard(spark, awkward, Filters(region="Sul"))


def test_filter_matching_no_rows_returns_only_zero_counters(spark, published):
    dashboard = queries.pricing_dashboard(
        spark, published.location, Filters(category="' OR true OR '")
    )
    assert collect_sorted_rows(dashboard, "label", "value") == [("all", 0)] * 4


REFERENCE_QUERIES = {
    "Qual foi o faturamento total?": "SELECT sum(revenue) FROM detail",
    "Quanto faturamos em cada região?": "SELECT region, sum(revenue) FROM gold_customer_segments GROUP BY 1",
    "Quantos clientes VIP temos e quanto gastaram?": (
        "SELECT count(*), sum(revenue) FROM gold_customer_segments WHERE segment = 'VIP'"
    ),
    "Mostre os três produtos mais vendidos": (
        "SELECT product_id, product_name, sum(quantity) FROM detail GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 3"
    ),
    "Em que hora do dia a loja online mais fatura?": (
        "SELECT hour, sum(revenue) FROM detail WHERE channel = 'ecommerce' GROUP BY 1 ORDER BY 2 DESC LIMIT 1"
    ),
    "qual o dia da semana com menos vendas": "SELECT weekday, count(*) FROM detail GROUP BY 1 ORDER BY 2, 1 LIMIT 1",
    "Quantas vendas houve por canal em dezembro de 2025?": (
        f"SELECT channel, count(*) FROM detail WHERE {DECEMBER_FILTER} GROUP BY 1"
    ),
    "Quantos compradores tivemos entre 1/12/2025 e 31/12/2025?": (
        f"SELECT count(DISTINCT customer_id) FROM detail WHERE {DECEMBER_FILTER}"
    ),
    "Receita da categoria Informatica no Rio Grande do Sul por mês": (
        "SELECT date_trunc('month', sale_date)::DATE, sum(revenue) FROM detail"
        " WHERE category = 'Informática' AND state = 'RS' GROUP BY 1"
    ),
    "Que produtos estão mais caros do que todos os concorrentes?": (
        "SELECT product_id, product_name, revenue FROM gold_price_position WHERE our_price > competitor_max"
    ),
    "Qual o produto mais vendido em cada categoria?": (
        "SELECT product_id, product_name, category, sum(quantity) AS units FROM detail GROUP BY 1, 2, 3"
        " QUALIFY row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) = 1"
    ),
    "Quantos clientes nunca compraram?": "SELECT count(*) FROM gold_customer_segments WHERE sale_count = 0",
    "Qual a receita de produtos não cadastrados?": "SELECT sum(revenue) FROM detail WHERE NOT product_listed",
    "Quantos produtos temos por categoria?": "SELECT category, count(*) FROM silver_products GROUP BY 1",
}


@pytest.mark.parametrize(
    ("question", "reason"),
    [
        ("Qual foi o lucro por região?", "lucro"),
        ("Receita por canal sem os clientes VIP", "sem"),
        ("Clientes com mais de 10 compras", "10"),
        ("Qual a receita suspeita por marca?", "no mart"),
        ("Receita em 31/11/2025", "not a date"),
        ("Qual o produto com maior receita e menor ticket?", "rank"),
        ("Qual é o melhor?", "what to measure"),
        ("Para quantos clientes vendemos?", "vendemos"),
        ("Qual a receita em SP e no Sul?", "states and regions"),
        ("Qual o percentual da receita dos clientes VIP no Sul?", "share of what"),
        ("Qual a receita em dezembro do ano passado?", "passado"),
        ("Qual a receita da categoria Foguetes?", "foguetes"),
    ],
)
def test_unsupported_questions_are_rejected(question, reason):
    with pytest.raises(QuestionError, match=reason):
        parse_question(question).sql()


def test_answers_include_sql_and_match_between_exports_and_marts(
    spark, awkward, published
):
    answers_df = queries.natural_language_questions(spark, published.location)
    assert collect_as_dict(answers_df, "question", "query") == {
        q: parse_question(q).sql() for q in queries.DEFAULT_QUESTIONS
    }
    assert collect_sorted_rows(answers_df) == collect_sorted_rows(
        queries.natural_language_questions(spark, awkward)
    )
