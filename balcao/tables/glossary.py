"""Data types and descriptions of all published columns, defined once to keep table schemas consistent."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
COUNT = LongType()
REAL = DoubleType()
BYTES = BinaryType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(18, 2)
FIGURE = DecimalType(24, 6)
REAL_ARRAY = ArrayType(REAL)

# Templates that add business thresholds to a column comment. The values are filled in when the comment is written.
BAND_LIMITS = "PREMIUM is above {premium_above} reais and MEDIO above {medium_above}."
SEGMENT_LIMITS = "VIP starts at {vip_from} reais and TOP_TIER at {top_tier_from}."
QUOTE_LIMIT = "The limit is {low_quote_percent}% of our price."
OUTLIER_LIMIT = "The limit is {outlier_sigmas} standard deviations above the mean."

# A column's data type, comment and optional threshold template.
GlossaryEntry = tuple[DataType, str] | tuple[DataType, str, str]

GLOSSARY: dict[str, GlossaryEntry] = {
    # Products
    "product_id": (
        TEXT,
        "Product id. Group by this, because different products share names.",
    ),
    "product_name": (TEXT, "Product name from the catalog, without outer spaces."),
    "category": (TEXT, "Product category, spelled as in the catalog."),
    "brand": (TEXT, "Product brand, spelled as in the catalog."),
    "current_price": (PRICE, "Our list price, in reais."),
    "created_at": (TIME, "When the product was listed, in UTC."),
    "price_band": (
        TEXT,
        "Band of the list price: PREMIUM, MEDIO or BASICO.",
        BAND_LIMITS,
    ),
    # Customers
    "customer_id": (TEXT, "Customer id."),
    "original_name": (TEXT, "Customer name exactly as registered."),
    "customer_name": (TEXT, "Customer name, capitalised and without honorific."),
    "state": (TEXT, "Two-letter code of the customer's state."),
    "state_name": (TEXT, "Full name of the customer's state."),
    "region": (
        TEXT,
        "The customer's region: Norte, Nordeste, Centro-Oeste, Sudeste or Sul.",
    ),
    "country": (TEXT, "The customer's country, as registered."),
    "registered_at": (TIME, "When the customer signed up, in UTC."),
    "segment": (
        TEXT,
        "The customer's segment by total revenue: VIP, TOP_TIER or REGULAR.",
        SEGMENT_LIMITS,
    ),
    "first_purchase": (
        DATE,
        "Date of the customer's first sale; null if there is none.",
    ),
    "last_purchase": (
        DATE,
        "Date of the customer's latest sale; null if there is none.",
    ),
    # Sales
    "sale_id": (TEXT, "Sale id. A sale is one product in one checkout."),
    "sold_at": (TIME, "When the sale was made, in UTC."),
    "sale_date": (DATE, "UTC date of the sale."),
    "hour": (INT, "UTC hour of the sale, 0 to 23."),
    "weekday_num": (
        INT,
        "Weekday of the sale, 1 for Sunday to 7 for Saturday. Sort weekdays by this.",
    ),
    "weekday": (TEXT, "Weekday of the sale, in Portuguese."),
    "channel": (TEXT, "Where the sale was made: ecommerce or loja_fisica."),
    "quantity": (COUNT, "Units in the sale."),
    "unit_price": (PRICE, "Price paid per unit, in reais."),
    "suspicious_price": (
        FLAG,
        "Whether the unit price is above the outlier limit of all sales.",
        OUTLIER_LIMIT,
    ),
    "product_listed": (
        FLAG,
        "Whether the catalog has the product, with a listing time.",
    ),
    "sold_before_listing": (
        FLAG,
        "Whether the sale is earlier than the product's listing.",
    ),
    "sold_after_listing": (
        FLAG,
        "The opposite of sold_before_listing, so also true for unlisted products.",
    ),
    # Totals
    "sale_count": (COUNT, "Number of sales."),
    "units": (COUNT, "Units sold."),
    "revenue": (
        AMOUNT,
        "Quantity times unit price, in reais. Flagged sales are included.",
    ),
    "avg_ticket": (
        AMOUNT,
        "Revenue per sale; null without sales. Recompute it from totals instead of averaging it.",
    ),
    "avg_price": (
        PRICE,
        "Mean unit price per sale, not weighted by quantity; null without sales.",
    ),
    "suspicious_revenue": (
        AMOUNT,
        "The part of revenue that came from outlier prices.",
        OUTLIER_LIMIT,
    ),
    "unique_customers": (
        COUNT,
        "Different buyers in this row. Does not add up across rows.",
    ),
    "revenue_rank": (
        COUNT,
        "Place by revenue, 1 being the highest; ties go to the smaller id.",
    ),
    "category_rank": (
        COUNT,
        "Place by revenue within the category; ties go to the smaller id.",
    ),
    # Competitors
    "competitor": (TEXT, "Name of the competing retailer."),
    "competitor_price": (PRICE, "The price the competitor asked, in reais."),
    "collected_at": (
        TIME,
        "When the quote was collected, in UTC; null if the source's text was unreadable.",
    ),
    "our_price": (PRICE, "Our list price, in reais."),
    "competitor_avg": (
        PRICE,
        "Mean of the competitors' latest quotes, suspicious ones included.",
    ),
    "competitor_min": (PRICE, "Lowest of the competitors' latest quotes."),
    "competitor_max": (PRICE, "Highest of the competitors' latest quotes."),
    "competitor_count": (INT, "Number of competitors that quote the product."),
    "gap_vs_avg_pct": (
        AMOUNT,
        "Percent by which our price is above the competitors' mean; negative if below.",
    ),
    "gap_vs_min_pct": (
        AMOUNT,
        "Percent by which our price is above the lowest quote; negative if below.",
    ),
    "price_class": (
        TEXT,
        "Our price among the quotes: MAIS_CARO_QUE_TODOS, ACIMA_DA_MEDIA, NA_MEDIA, ABAIXO_DA_MEDIA"
        " or MAIS_BARATO_QUE_TODOS.",
    ),
    "has_suspicious_quote": (
        FLAG,
        "Whether a quote is so low that it should be confirmed first.",
        QUOTE_LIMIT,
    ),
    # Feeds and quarantine
    "record_id": (COUNT, "Number of the feed record that this row came from."),
    "received_at": (TIME, "When that feed record arrived, in UTC."),
    "received_date": (DATE, "UTC date on which the records arrived."),
    "raw_price": (REAL, "The price exactly as the source had it."),
    "broken_rules": (TEXT, "Comma-separated names of the rules that the row breaks."),
}


def columns(*names: str, **own: GlossaryEntry) -> StructType:
    """Build a schema with column comments, in the order of ``names``.

    ``own`` adds or overrides glossary entries for this schema. Entries that are not listed in ``names`` are appended
    at the end.
    """
    entries = GLOSSARY | own
    ordered_names = dict.fromkeys([*names, *own])
    return StructType([_make_field(name, *entries[name]) for name in ordered_names])


def _make_field(
    name: str, data_type: DataType, comment: str, limits: str | None = None
) -> StructField:
    return StructField(
        name,
        data_type,
        metadata={"comment": comment, **({"limits": limits} if limits else {})},
    )
