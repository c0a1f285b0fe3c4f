"""Categorical values and the classification rules that assign them."""

from balcao.functions.expressions import case_when, quoted
from balcao.policy import Policy

# Sales channel codes from the exports, and their dashboard labels.
ONLINE = "ecommerce"
STORE = "loja_fisica"
CHANNEL_LABELS = {ONLINE: "E-commerce", STORE: "Loja física"}

# Customer segments, highest tier first.
SEGMENTS = VIP, TOP_TIER, REGULAR = ("VIP", "TOP_TIER", "REGULAR")

# Catalog price bands, most expensive first.
PREMIUM = "PREMIUM"
MEDIUM = "MEDIO"
BASIC = "BASICO"

# Our price position relative to competitor quotes, most expensive first.
MOST_EXPENSIVE = "MAIS_CARO_QUE_TODOS"
ABOVE_AVERAGE = "ACIMA_DA_MEDIA"
AT_AVERAGE = "NA_MEDIA"
BELOW_AVERAGE = "ABAIXO_DA_MEDIA"
CHEAPEST = "MAIS_BARATO_QUE_TODOS"

# Placeholders used in the marts for product attributes missing from the catalog.
UNLISTED_PRODUCT = "Produto não cadastrado"
UNLISTED = "Não cadastrado"


def channel_label(channel: str) -> str:
    """Map a channel code to its display name."""
    return case_when(
        channel, {code: quoted(label) for code, label in CHANNEL_LABELS.items()}
    )


def price_band(price: str, policy: Policy) -> str:
    """Assign a band to a list price. A price equal to a threshold falls in the lower band."""
    return (
        f"CASE WHEN {price} > {policy.premium_above} THEN '{PREMIUM}'"
        f" WHEN {price} > {policy.medium_above} THEN '{MEDIUM}' ELSE '{BASIC}' END"
    )


def customer_segment(revenue: str, policy: Policy) -> str:
    """Assign a customer segment by revenue. Revenue equal to a threshold falls in the higher segment."""
    return (
        f"CASE WHEN {revenue} >= {policy.vip_from} THEN '{VIP}'"
        f" WHEN {revenue} >= {policy.top_tier_from} THEN '{TOP_TIER}' ELSE '{REGULAR}' END"
    )


def price_class(our_price: str, min_quote: str, mean_quote: str, max_quote: str) -> str:
    """Classify our price against the range of competitor quotes or, within that range, against their mean."""
    return f"""CASE
        WHEN {our_price} > {max_quote} THEN '{MOST_EXPENSIVE}'
        WHEN {our_price} < {min_quote} THEN '{CHEAPEST}'
        WHEN {our_price} > {mean_quote} THEN '{ABOVE_AVERAGE}'
        WHEN {our_price} < {mean_quote} THEN '{BELOW_AVERAGE}'
        ELSE '{AT_AVERAGE}'
    END"""


def is_low_quote(quote: str, our_price: str, policy: Policy) -> str:
    """Check whether a quote is suspiciously low relative to our price. False if our price is null."""
    return f"(({quote} < {our_price} * {policy.low_quote_ratio}) IS TRUE)"
