"""Portuguese business vocabulary and the measures available in each mart.

Phrases are regular expressions matched against lowercase, unaccented text. Each mapping's patterns are tried in order.
"""

import re
import unicodedata

from balcao.functions import labels
from balcao.functions.calendar import WEEKDAYS
from balcao.sources.states import STATES_BY_REGION
from balcao.tables import specs


def plain(text: str) -> str:
    """Lowercase text and strip its accents, preserving character offsets."""
    return "".join(unicodedata.normalize("NFD", char.lower())[0] for char in text)


def number(phrase: str) -> int:
    """Parse a phrase matching ``NUMBER_PATTERN`` as an integer."""
    return (
        int(phrase)
        if phrase.isdigit()
        else next(
            n for pattern, n in _NUMBER_WORDS.items() if re.fullmatch(pattern, phrase)
        )
    )


def is_plural(phrase: str) -> bool:
    """Return whether a dimension phrase is plural."""
    noun = phrase.split()[0]
    return noun.endswith("s") and noun != "mes"


_REVENUE_MEASURES = {"revenue": "sum(revenue)"}
_TICKET_MEASURES = {
    **_REVENUE_MEASURES,
    "sale_count": "sum(sale_count)",
    "avg_ticket": "try_divide(sum(revenue), sum(sale_count))",
}
_SALES_MEASURES = {**_TICKET_MEASURES, "units": "sum(units)"}

# Ordered by size, smallest first. Ties go to the mart that covers all revenue.
MEASURES_BY_MART = {
    specs.GOLD_DAILY_SALES: {
        **_SALES_MEASURES,
        "suspicious_revenue": "sum(suspicious_revenue)",
    },
    specs.GOLD_HOURLY_SALES: _SALES_MEASURES,
    specs.GOLD_CUSTOMER_SEGMENTS: {
        **_TICKET_MEASURES,
        "customer_count": "count(*)",
        "buyer_count": "count_if(sale_count > 0)",
    },
    specs.GOLD_CUSTOMER_SALES: {**_SALES_MEASURES, "customer_count": "count(*)"},
    specs.GOLD_PRODUCT_RANKING: {**_SALES_MEASURES, "sold_product_count": "count(*)"},
    specs.GOLD_CATALOG_SALES: {**_SALES_MEASURES, "product_count": "count(*)"},
    # GOLD_PRICE_POSITION is the only mart with list prices, and it only covers products with competitor quotes.
    specs.SILVER_PRODUCTS: {"list_price": "avg(current_price)"},
    specs.GOLD_PRICE_POSITION: {
        **_REVENUE_MEASURES,
        "units": "sum(units)",
        "product_count": "count(*)",
        "gap_vs_avg_pct": "avg(gap_vs_avg_pct)",
        "list_price": "avg(our_price)",
    },
    specs.GOLD_SALES_DETAIL: {
        **_REVENUE_MEASURES,
        "sale_count": "count(*)",
        "units": "sum(quantity)",
        "avg_ticket": "try_divide(sum(revenue), count(*))",
        "avg_price": "try_divide(sum(unit_price), count(*))",
        "customer_count": "count(DISTINCT customer_id)",
        "buyer_count": "count(DISTINCT customer_id)",
        "product_count": "count(DISTINCT product_id)",
        "sold_product_count": "count(DISTINCT product_id)",
    },
}

_COUNT_PATTERN = "(?:quant[oa]s|(?:numero|quantidade|total) de|mais|menos)"
MEASURE_WORDS = {
    "(?:receita|faturamento) suspeit[ao]": "suspicious_revenue",
    "(?:ticket|tiquete)(?: medio)?": "avg_ticket",
    "preco medio": "avg_price",
    "diferenca(?: media)? de precos?": "gap_vs_avg_pct",
    f"{_COUNT_PATTERN} (?:vendas|compras|transacoes)": "sale_count",
    f"(?:{_COUNT_PATTERN} )?(?:compradores|clientes +(?:unicos|distintos|(?:que )?compraram(?! m[ae])))": "buyer_count",
    f"{_COUNT_PATTERN} produtos +(?:diferentes |distintos )?(?:foram )?vend(?:idos|emos|eu|eram)": "sold_product_count",
    "mais (?:car|barat)[oa]s?|precos? de (?:lista|tabela)": "list_price",
    f"{_COUNT_PATTERN} clientes": "customer_count",
    f"{_COUNT_PATTERN} produtos": "product_count",
    "(?:unidades|itens)(?: vendid[oa]s)?|(?:mais|menos) vendid[oa]s?|quantidade vendida": "units",
    "receitas?|faturamento|fatur(?:a|am|ou|aram|amos)|gast(?:ou|aram)|quanto vende(?:mos|u)": "revenue",
    "(?:mais|menos) compr(?:a|am|ou|aram)|compr(?:a|am|ou|aram) (?:mais|menos)": "revenue",
}
# Generic sales terms default to revenue when no measure is given. They cannot be combined with NON_SALES_MEASURES.
SALES_PATTERN = "vendas|vende(?:m|mos|u|ram)?"
NON_SALES_MEASURES = {"customer_count", "product_count", "list_price"}
SHARE_PATTERN = "percentual|porcentagem|participacao|fatia"
ADDITIVE_MEASURES = {
    "revenue",
    "suspicious_revenue",
    "sale_count",
    "units",
    "customer_count",
    "product_count",
}

DIMENSION_WORDS = {
    "dias? da semana": ["weekday"],
    "faixas? de precos?": ["price_band"],
    "(?:classes?|classificacao) de precos?": ["price_class"],
    "cana(?:l|is)(?: de vendas?)?": ["channel"],
    "regi(?:ao|oes)": ["region"],
    "estados?|ufs?": ["state"],
    "segmentos?(?: de clientes?)?": ["segment"],
    "categorias?(?: de produtos?)?": ["category"],
    "marcas?": ["brand"],
    "horas?(?: do dia)?|horarios?": ["hour"],
    "dias?|datas?|diari[ao]": ["sale_date"],
    "mes(?:es)?|mensal": ["month"],
    "produtos?": ["product_id", "product_name"],
    "clientes?|quem": ["customer_id", "customer_name"],
}
DERIVED_DIMENSIONS = {"month": "trunc(sale_date, 'month')"}
DERIVED_DIMENSION_SOURCES = {"month": "sale_date"}

_COMPETITORS_PATTERN = "(?: os concorrentes| d[oa]s? concorren(?:tes|cia))?"
_STATE_CODES = {
    plain(name): code
    for states in STATES_BY_REGION.values()
    for code, name in states.items()
}
FILTER_WORDS = {
    f"mais car[oa]s? (?:do )?que todos{_COMPETITORS_PATTERN}": (
        "price_class",
        labels.MOST_EXPENSIVE,
    ),
    f"mais barat[oa]s? (?:do )?que todos{_COMPETITORS_PATTERN}": (
        "price_class",
        labels.CHEAPEST,
    ),
    f"acima da media{_COMPETITORS_PATTERN}": ("price_class", labels.ABOVE_AVERAGE),
    f"abaixo da media{_COMPETITORS_PATTERN}": ("price_class", labels.BELOW_AVERAGE),
    "(?:canal )?(?:e-?commerce|(?:loja )?on-?line|loja virtual|site)": (
        "channel",
        labels.ONLINE,
    ),
    "(?:canal )?lojas?(?: fisicas?)?": ("channel", labels.STORE),
    "(?:segmento |dos clientes )?vips?": ("segment", labels.VIP),
    "(?:segmento |dos clientes )?top[ _]tier": ("segment", labels.TOP_TIER),
    "(?:segmento |dos clientes )?regular(?:es)?": ("segment", labels.REGULAR),
    "(?:faixa |dos produtos )?premium": ("price_band", labels.PREMIUM),
    "(?:faixa |dos produtos )?basic[oa]s?": ("price_band", labels.BASIC),
    "faixa media": ("price_band", labels.MEDIUM),
    # Pará requires a preposition to distinguish it from "para". Match longer names first, e.g. Mato Grosso do Sul.
    **{
        f"(?:estados? )?(?:(?:em|n[oa]|d[eoa]) ){'' if name == 'para' else '?'}{name}": (
            "state",
            _STATE_CODES[name],
        )
        for name in sorted(_STATE_CODES, key=len, reverse=True)
    },
    **{
        f"(?:regi(?:ao|oes) )?{plain(region)}": ("region", region)
        for region in STATES_BY_REGION
    },
}
STATE_CODE_PATTERN = "|".join(_STATE_CODES.values())
WEEKDAY_PATTERN = f"({'|'.join(map(plain, WEEKDAYS))})s?(?:[- ]feiras?)?(?! m[ae])"
WEEKDAY_GROUPS = {
    "dias uteis": WEEKDAYS[1:6],
    "fi(?:m|ns|nal|nais) de semana": (WEEKDAYS[6], WEEKDAYS[0]),
}
CONDITION_WORDS = {
    "nunca compr(?:ou|aram)|sem compras": ("first_purchase", "first_purchase IS NULL"),
    "nunca (?:foram |foi )?vendidos?|nunca vende(?:u|ram)|sem vendas": (
        "avg_price",
        "avg_price IS NULL",
    ),
    "(?:d(?:e|os) produtos )?nao cadastrados?": (
        "product_listed",
        "NOT product_listed",
    ),
    "monitorados?": ("competitor_count", "competitor_count > 0"),
    "(?:precos?|cotac(?:ao|oes)) suspeit[oa]s?": (
        "has_suspicious_quote",
        "has_suspicious_quote",
    ),
}
NAMED_FILTERS = {"category": "categorias?", "brand": "marcas?"}
# Known product categories. Any other name is looked up in the catalog.
CATEGORIES = (
    "Áudio e Vídeo",
    "Beleza",
    "Brinquedos",
    "Calçados",
    "Cozinha",
    "Eletroportáteis",
    "Esporte e Lazer",
    "Informática",
    "Móveis",
    "Papelaria",
    "Telefonia",
    "Vestuário",
)

MONTHS = "janeiro fevereiro marco abril maio junho julho agosto setembro outubro novembro dezembro".split()
SUPERLATIVES = {
    "menos|menor(?:es)?|pior(?:es)?|mais(?= barat)": "ASC",
    "mais(?! barat)|maior(?:es)?|melhor(?:es)?|principais|top": "DESC",
}
_NUMBER_WORDS = {
    "dois|duas": 2,
    "tres": 3,
    "quatro": 4,
    "cinco": 5,
    "seis": 6,
    "sete": 7,
    "oito": 8,
    "nove": 9,
    "dez": 10,
}
_NUMBER_WORDS |= {
    "doze": 12,
    "quinze": 15,
    "vinte": 20,
    "trinta": 30,
    "sessenta": 60,
    "noventa": 90,
    "cem": 100,
}
NUMBER_PATTERN = rf"[1-9]\d{{0,2}}|{'|'.join(_NUMBER_WORDS)}"

# Words that can be ignored once the phrases above have been matched.
STOP_WORDS = frozenset("""
    a as o os ao aos da das de do dos e em na nas no nos pela pelo por para com cada que qual quais quanto
    foi foram sao somos esta estao estamos existem ha houve tem temos teve tivemos fizemos
    seu seus sua suas nossa nossas nosso nossos total totais geral liste mostre me
    mais menos maior maiores menor menores melhor melhores pior piores principais top
    """.split())
