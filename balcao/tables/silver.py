"""Silver transformations: deduplicate raw rows by key, clean and validate them, and flag suspicious values.

A row that violates a fail rule is rejected, with no fallback to another row with the same key. A row that only
violates a warn rule is kept and flagged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from balcao.functions import labels, money
from balcao.functions.calendar import parse_utc_time, weekday_name
from balcao.functions.expressions import named, quoted_list, union_all, with_columns
from balcao.functions.text import normalize_name
from balcao.operators.dedupe import keep_first, build_duplicate_key_filter
from balcao.operators.joins import KeyFilter, fits_broadcast, lookup, salted_lookup
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.quality.rules import Rules, positive_rules, not_null_rules
from balcao.sources.exports import (
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_QUOTES,
    RAW_SALES,
    Source,
)
from balcao.sources.states import build_states_lookup
from balcao.storage.scratch import materialise
from balcao.storage.spec import TableSpec
from balcao.tables import specs
from balcao.tables.glossary import columns

LATEST_QUOTE_FIRST = ("collected_at DESC NULLS LAST", "competitor_price NULLS LAST")

# Sale flags derived from the product's listing time.
LISTING_FLAGS = {
    "product_listed": "created_at IS NOT NULL",
    "sold_before_listing": "(sold_at < created_at) IS TRUE",
    "sold_after_listing": "(sold_at < created_at) IS NOT TRUE",
}


def get_tiebreak_order(source: Source) -> list[str]:
    """Return a sort order over the non-key columns, so that deduplication does not depend on input order."""
    return [
        f"{name} NULLS LAST" for name in source.schema.names if name not in source.key
    ]


def smallest_copy(source: Source, raw: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the first row in tiebreak order."""
    return keep_first(raw, source.key, get_tiebreak_order(source))


def parse_quote_timestamps(raw: DataFrame) -> DataFrame:
    """Parse ``collected_at`` in raw quotes as a UTC timestamp."""
    return with_columns(raw, collected_at=parse_utc_time("collected_at"))


def latest_quotes(raw: DataFrame) -> DataFrame:
    """Return the latest quote per product and competitor, breaking ties by lowest price."""
    return keep_first(parse_quote_timestamps(raw), RAW_QUOTES.key, LATEST_QUOTE_FIRST)


def clean_products(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trim the name, round the price to cents and assign a price band."""
    rounded = _round_price_to_cents(rows, "current_price")
    band_expr = labels.price_band("current_price", policy)
    return with_columns(
        rounded, product_name="trim(product_name)", price_band=band_expr
    )


def clean_customers(rows: DataFrame) -> DataFrame:
    """Normalize the name, keeping the original, and look up the state name and region (null for unknown state codes)."""
    normalized = with_columns(
        rows,
        original_name="customer_name",
        customer_name=normalize_name("customer_name"),
        state="upper(state)",
    )
    return normalized.join(
        broadcast(build_states_lookup(rows.sparkSession)), "state", "left"
    )


def clean_quotes(rows: DataFrame) -> DataFrame:
    """Round the quoted price to cents."""
    return _round_price_to_cents(rows, "competitor_price")


def clean_sales(rows: DataFrame) -> DataFrame:
    """Round the unit price to cents, before any arithmetic or comparison."""
    return _round_price_to_cents(rows, "unit_price")


def _round_price_to_cents(rows: DataFrame, price_column: str) -> DataFrame:
    return with_columns(
        rows, raw_price=price_column, **{price_column: money.to_price(price_column)}
    )


def add_derived_sales_columns(valid_sales: DataFrame) -> DataFrame:
    """Add revenue and date parts to valid sales."""
    return with_columns(
        valid_sales,
        revenue=money.to_amount("quantity * unit_price"),
        sale_date="date(sold_at)",
        hour="hour(sold_at)",
        weekday_num="dayofweek(sold_at)",
        weekday=weekday_name("sold_at"),
    )


def price_limit(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row with the outlier threshold for unit prices."""
    return sales.selectExpr(money.outlier_limit("unit_price", policy.outlier_sigmas))


def flag_outliers(sales: DataFrame, threshold: Column | float | None) -> DataFrame:
    """Set ``suspicious_price`` where the unit price exceeds ``threshold``. A null threshold flags no rows."""
    return sales.withColumn(
        "suspicious_price", coalesce(expr("unit_price") > lit(threshold), lit(False))
    )


def flag_listing(
    sales: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Flag whether each sale's product is in the catalog and whether the sale predates its listing.

    ``like`` is a cheaper DataFrame to scan instead of ``sales`` when detecting hot product keys.
    """
    joined = salted_lookup(
        sales,
        products.selectExpr("product_id", "created_at"),
        "product_id",
        "sale_id",
        like=like,
    )
    return with_columns(joined, **LISTING_FLAGS).drop("created_at")


def flag_stored_listing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the same flags as ``flag_listing``, for sales that are cheap to rescan."""
    return union_all(flag_stored_listing_parts(sales, products))


def flag_stored_listing_parts(sales: DataFrame, products: DataFrame) -> list[DataFrame]:
    """Return the ``flag_stored_listing`` rows in parts: first those that need no shuffle, then any that do.

    If a product was listed by its first sale of a year, all its sales that year have the same flags. Only the remaining
    sales are joined, so one outlier date does not force every sale of a high-volume product through the join.
    """
    listings = products.select("product_id", "created_at")
    year_expr = "year(sold_at)"
    if fits_broadcast(listings):
        return [flag_listing(sales, listings)]
    first_sales = sales.groupBy("product_id", *named(year=year_expr)).agg(
        *named(first_sale="min(sold_at)")
    )
    lookup_keys = first_sales.join(listings, "product_id", "left").filter(
        "(created_at <= first_sale) IS NOT TRUE"
    )
    sales_to_join, listed_sales = KeyFilter.of(
        lookup_keys, ["product_id", "year"]
    ).split(sales, ["product_id", year_expr])
    flagged_sales = with_columns(
        listed_sales,
        product_listed="true",
        sold_before_listing="false",
        sold_after_listing="true",
    )
    return [flagged_sales, flag_listing(sales_to_join, listings)]


def build_silver_sales(
    valid_sales: DataFrame,
    products: DataFrame,
    threshold: Column | float | None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add all of the silver table's derived columns and flags to valid sales."""
    return flag_outliers(
        add_derived_sales_columns(flag_listing(valid_sales, products, like)), threshold
    )


def flag_low_quotes(
    quotes: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``our_price``, and set ``suspicious_price`` where a quote is far below it."""
    joined = lookup(
        quotes,
        products.selectExpr("product_id", "current_price AS our_price"),
        "product_id",
    )
    return with_columns(
        joined,
        suspicious_price=labels.is_low_quote("competitor_price", "our_price", policy),
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type and the steps that transform its export into its silver table.

    ``keeps_history`` marks an export that has multiple rows per key by design.
    """

    source: Source
    table: TableSpec
    one_per_key: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame, Policy], DataFrame]
    evidence: str
    fail_rules: Rules
    warn_rules: Rules = Rules({})
    keeps_history: bool = False

    def candidates(self, raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Return the deduplicated, cleaned rows to validate against the fail rules."""
        return self.clean(self.one_per_key(raw), policy)

    def stored_candidates(
        self, raw: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return the ``candidates`` of a stored export in a form that can be rescanned without a shuffle.

        For a large export, rows with unique keys are read in place. Only possible duplicates are shuffled,
        and only their deduplicated result is materialised.
        """
        if fits_broadcast(raw) or self.keeps_history:
            return materialise(self.candidates(raw, policy))
        possible_duplicates, unique_rows = build_duplicate_key_filter(
            raw, self.source.key
        ).split(raw, self.source.key)
        return self.clean(unique_rows, policy).unionByName(
            materialise(self.candidates(possible_duplicates, policy))
        )

    def accepted(self, raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Return the candidates that pass all fail rules."""
        return self.fail_rules.passing(self.candidates(raw, policy))

    def quarantine(self, source: Source | None = None) -> TableSpec:
        """Return the table spec for rejected export or feed rows. The ``evidence`` column holds the value before cleaning."""
        source = source or self.source
        return TableSpec(
            f"rejected_{source.name.removeprefix('raw_')}",
            f"Rows of {source.name} that were barred from {self.table.name}, with the rules they break.",
            columns(*source.schema.names, self.evidence, "broken_rules"),
            key=source.key if source is self.source else ("record_id",),
            partition_by=None if source is self.source else "date(received_at)",
        )


PRODUCTS = Entity(
    RAW_PRODUCTS,
    specs.SILVER_PRODUCTS,
    one_per_key=partial(smallest_copy, RAW_PRODUCTS),
    clean=clean_products,
    evidence="raw_price",
    fail_rules=Rules(not_null_rules("product_id") | positive_rules("current_price")),
)
CUSTOMERS = Entity(
    RAW_CUSTOMERS,
    specs.SILVER_CUSTOMERS,
    one_per_key=partial(smallest_copy, RAW_CUSTOMERS),
    clean=lambda rows, _policy: clean_customers(rows),
    evidence="original_name",
    fail_rules=Rules(not_null_rules("customer_id", "region")),
)
QUOTES = Entity(
    RAW_QUOTES,
    specs.SILVER_QUOTES,
    one_per_key=latest_quotes,
    clean=lambda rows, _policy: clean_quotes(rows),
    evidence="raw_price",
    fail_rules=Rules(not_null_rules("product_id") | positive_rules("competitor_price")),
    warn_rules=Rules({"price_plausible": "NOT suspicious_price"}),
    keeps_history=True,
)
SALES = Entity(
    RAW_SALES,
    specs.SILVER_SALES,
    one_per_key=partial(smallest_copy, RAW_SALES),
    clean=lambda rows, _policy: clean_sales(rows),
    evidence="raw_price",
    fail_rules=Rules(
        not_null_rules(
            "sale_id", "sold_at", "customer_id", "product_id", "quantity", "unit_price"
        )
        | positive_rules("quantity", "unit_price")
        | {"channel_valid": f"channel IN ({quoted_list(labels.CHANNEL_LABELS)})"}
    ),
    warn_rules=Rules(
        {
            "product_listed": "product_listed",
            "sold_after_listing": "sold_after_listing",
            "price_in_range": "NOT suspicious_price",
        }
    ),
)
ENTITIES = (PRODUCTS, CUSTOMERS, QUOTES, SALES)


def get_valid_sales(records: DataFrame) -> DataFrame:
    """Return the sales records that pass all fail rules, with revenue and date parts. Duplicates are not removed."""
    return add_derived_sales_columns(SALES.fail_rules.passing(clean_sales(records)))
