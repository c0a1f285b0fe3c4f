"""Dashboard queries over an export folder or a published namespace, and their filter presets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.functions import labels
from balcao.functions.expressions import union_all
from balcao.plans.refresh import build_scratch_namespace
from balcao.plans.views import PublishedViews, open_tables
from balcao.policy import EXPORT_DATE
from balcao.reports import commercial, customers, pricing, questions
from balcao.reports.filters import NO_FILTERS, Filters, facet_counts
from balcao.tables import specs

PRODUCT_FILTERS = ("category", "brand")
SALES_FILTERS = ("period", "channel", *PRODUCT_FILTERS)
CUSTOMER_FILTERS = ("segment", "region")
PRICING_FILTERS = (*PRODUCT_FILTERS, "price_class")

LAST_30_DAYS = (date(2025, 12, 13), EXPORT_DATE)
SOUTH_REGIONS = ("Sudeste", "Sul")
NORTH_REGIONS = ("Norte", "Nordeste")
UPPER_SEGMENTS = (labels.VIP, labels.TOP_TIER)
TECH_CATEGORIES = ("Informática", "Telefonia", "Áudio e Vídeo")
EXPENSIVE_PRICE_CLASSES = (labels.MOST_EXPENSIVE, labels.ABOVE_AVERAGE)

EXECUTIVE_SELECTIONS = {
    "all": NO_FILTERS,
    "period": Filters(LAST_30_DAYS),
    "store": Filters(LAST_30_DAYS, channel=labels.STORE),
    "focus": Filters(
        LAST_30_DAYS,
        region=SOUTH_REGIONS,
        segment=UPPER_SEGMENTS,
        category=TECH_CATEGORIES,
    ),
    "no_brand": Filters(brand=labels.UNLISTED),
}
CUSTOMER_SELECTIONS = {
    "south": Filters(region=SOUTH_REGIONS),
    "upper_north": Filters(segment=UPPER_SEGMENTS, region=NORTH_REGIONS),
    "regular": Filters(segment=labels.REGULAR),
}
PRICING_SELECTIONS = {
    "tech": Filters(category=TECH_CATEGORIES),
    "dear": Filters(price_class=EXPENSIVE_PRICE_CLASSES),
    "dear_tech": Filters(category=TECH_CATEGORIES, price_class=EXPENSIVE_PRICE_CLASSES),
}
FACET_SELECTION = Filters(
    LAST_30_DAYS,
    channel=labels.ONLINE,
    segment=UPPER_SEGMENTS,
    region=SOUTH_REGIONS,
    category=("Informática", "Telefonia"),
    price_class=labels.MOST_EXPENSIVE,
)
DEFAULT_QUESTIONS = (
    "Quanto faturamos em cada região?",
    "Mostre os dez produtos mais vendidos",
    "Quantos clientes VIP temos e quanto gastaram?",
    "Que produtos estão mais caros do que todos os concorrentes?",
    "Qual foi o ticket médio de cada canal em dezembro de 2025?",
    "Em que hora do dia a loja online mais fatura?",
    "Qual é o faturamento suspeito diário?",
    "Quantos produtos temos por categoria?",
    "Quais são os 5 estados com mais unidades vendidas?",
    "Quais as 3 melhores categorias dos clientes VIP no Nordeste?",
)
BENCHMARK_QUESTIONS = (
    "Qual a receita em SP?",
    "Qual a receita nos últimos 30 dias?",
    "Qual a receita de segunda a sexta?",
    "Qual a receita total de informática e telefonia?",
    "Qual a receita total em novembro e dezembro de 2025?",
    "Quantos produtos vendemos?",
    "Qual o percentual da receita dos clientes VIP?",
    "Quais os 5 clientes que mais compraram?",
    "Qual o produto monitorado mais caro?",
)


def _resolve_selections(
    filters: Filters | None, presets: dict[str, Filters], allowed: Sequence[str]
) -> dict[str, Filters]:
    return presets if filters is None else {"custom": filters.only(*allowed)}


def commercial_dashboard(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the sales dashboard's four counters and four revenue charts in a single pass."""
    return commercial.commercial_dashboard(
        open_tables(spark, folder).product_sales, filters.only(*SALES_FILTERS)
    )


def customer_dashboard(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the customer dashboard, including the VIP count and revenue breakdowns."""
    return customers.customer_dashboard(
        open_tables(spark, folder).segments, filters.only(*CUSTOMER_FILTERS)
    )


def pricing_dashboard(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the pricing dashboard, including the product distribution by price class and the price gaps."""
    return pricing.pricing_dashboard(
        open_tables(spark, folder).price_position, filters.only(*PRICING_FILTERS)
    )


def executive_kpis(
    spark: SparkSession, folder: str, filters: Filters | None = None
) -> DataFrame:
    """Return the five executive sales KPIs for the given filters, or for each preset by default."""
    selections = _resolve_selections(
        filters, EXECUTIVE_SELECTIONS, SALES_FILTERS + CUSTOMER_FILTERS
    )
    return commercial.executive_kpis(
        open_tables(spark, folder).sales_detail, selections
    )


def customer_kpis_filtered(
    spark: SparkSession, folder: str, filters: Filters | None = None
) -> DataFrame:
    """Return the count and average ticket of the filtered customers, with the company-wide VIP share."""
    selections = _resolve_selections(filters, CUSTOMER_SELECTIONS, CUSTOMER_FILTERS)
    return customers.customer_kpis(open_tables(spark, folder).segments, selections)


def pricing_kpis_filtered(
    spark: SparkSession, folder: str, filters: Filters | None = None
) -> DataFrame:
    """Return the count and revenue of the filtered products that need a price review."""
    selections = _resolve_selections(filters, PRICING_SELECTIONS, PRICING_FILTERS)
    return pricing.pricing_kpis(open_tables(spark, folder).price_position, selections)


def filter_facet_counts(
    spark: SparkSession, folder: str, filters: Filters = FACET_SELECTION
) -> DataFrame:
    """Return the facet count for each filter option, so users can see which options have no results."""
    filters.only("period", "channel", *CUSTOMER_FILTERS, "category", "price_class")
    tables = open_tables(spark, folder)
    facet_sources = [
        (tables.sales, ["sale_date", "channel"]),
        (tables.segments, ["segment", "region"]),
        (tables.price_position, ["category", "price_class"]),
    ]
    return union_all(facet_counts(df, fields, filters) for df, fields in facet_sources)


def avg_revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return average revenue per trading day by weekday, for shift and campaign planning."""
    return commercial.revenue_by_weekday(open_tables(spark, folder).daily_sales)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return commercial.top_products(open_tables(spark, folder).sold_products)


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return commercial.best_sellers(open_tables(spark, folder).sold_products)


def ticket_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket for each sales channel."""
    return commercial.ticket_by_channel(open_tables(spark, folder).daily_sales)


def best_hour_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's peak hour and that hour's share of the channel's revenue."""
    return commercial.peak_hour_by_channel(open_tables(spark, folder).hourly_sales)


def suspicious_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days whose revenue may be inflated by outlier prices, with the affected amounts."""
    return commercial.suspicious_revenue_by_day(
        open_tables(spark, folder).flagged_sales
    )


def revenue_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by region and category, with each category's share and rank within its region."""
    return commercial.revenue_by_region_category(
        open_tables(spark, folder).sales_detail
    )


def catalog_overview(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Summarize catalog size and sales coverage, overall and by category and brand."""
    return commercial.catalog_overview(
        open_tables(spark, folder).catalog_sales, filters.only(*PRODUCT_FILTERS)
    )


def sales_metric_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute sales metrics for every drill-down, since average tickets and buyer counts are non-additive."""
    return commercial.metric_cube(open_tables(spark, folder).sales_detail)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return customers.top_customers(open_tables(spark, folder).segments)


def vip_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all VIP customers, with each customer's share of the segment and the segment's typical ticket."""
    return customers.vip_ranking(open_tables(spark, folder).segments)


def segment_preferred_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer segment's preferred channel by revenue."""
    tables = open_tables(spark, folder)
    return customers.preferred_channel(tables.sales, tables.segments)


def state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer coverage by state, including states with no customers so that gaps are visible."""
    return customers.state_coverage(open_tables(spark, folder).segments)


def top_overpriced(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products priced above all competitors, ranked by revenue at risk."""
    return pricing.top_overpriced(open_tables(spark, folder).price_position)


def repricing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidates for a price cut, with the revenue impact of matching the market average."""
    return pricing.repricing_candidates(open_tables(spark, folder).price_position)


def natural_language_questions(
    spark: SparkSession,
    folder: str,
    asked: Sequence[str] = DEFAULT_QUESTIONS,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Answer questions written in Portuguese, including the generated SQL with each answer."""
    return questions.build_answer_report(
        asked, open_tables(spark, folder).for_many_passes().unranked, as_of
    )


def question_benchmark(
    spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Run the nine benchmark questions against the materialized marts to verify that they parse correctly."""
    tables = open_tables(spark, folder)
    read_mart = (
        tables.table
        if isinstance(tables, PublishedViews)
        else build_scratch_namespace(spark, folder, *specs.GOLD).read
    )
    return questions.build_numbered_answers(BENCHMARK_QUESTIONS, read_mart, as_of)
