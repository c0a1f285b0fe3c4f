"""Streaming jobs for competitor quotes, which can be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from balcao.analytics.competitors import QUOTE_EVENT_KEY
from balcao.functions import labels, money
from balcao.functions.calendar import create_dates_df
from balcao.functions.expressions import named, with_columns
from balcao.operators.dedupe import (
    get_rows_to_upsert,
    keep_first,
    build_duplicate_key_filter,
)
from balcao.operators.joins import KeyFilter, with_keys_in, without_keys_in
from balcao.operators.ordered import sum_prior_events
from balcao.plans.marts import get_last_processed_version, get_source_versions
from balcao.sources.exports import RAW_QUOTES, RAW_SALES
from balcao.storage.scratch import checkpoint_eagerly, materialise
from balcao.storage.spec import TableSpec, hash_partition_expr, month_partition_expr
from balcao.streaming.job import CatalogJob
from balcao.tables import gold, silver
from balcao.tables.glossary import AMOUNT, COUNT, GLOSSARY, TIME, columns

LATEST_QUOTES = TableSpec(
    "live_standing_quotes",
    "Each competitor's newest quote per product. An invalid one stands too, so that no older quote takes its place.",
    columns(*RAW_QUOTES.schema.names, competitor_price=GLOSSARY["raw_price"]),
    key=RAW_QUOTES.key,
    partition_by=hash_partition_expr("product_id"),
)
PRICE_POSITION = TableSpec(
    "live_price_position",
    "Our price against the competitors' standing quotes, for every catalog product that has a valid one.",
    columns(
        "product_id",
        "our_price",
        "competitor_avg",
        "competitor_min",
        "competitor_max",
        "competitor_count",
        "gap_vs_avg_pct",
        "price_class",
        "has_suspicious_quote",
        last_collected_at=(
            TIME,
            "When the latest of the standing quotes was collected, in UTC.",
        ),
    ),
    key=("product_id",),
    partition_by=hash_partition_expr("product_id"),
)
DEDUPLICATED_SALES = TableSpec(
    "live_standing_sales",
    "The smallest copy so far of each sale. An invalid one stands too, without a date, so that no other counts.",
    columns(*RAW_SALES.schema.names, "sale_date", unit_price=GLOSSARY["raw_price"]),
    key=RAW_SALES.key,
    partition_by="sale_date",
)
FLASH_QUOTE_SALES = TableSpec(
    "live_flash_quote_sales",
    "Every quote far below our price, with our sales of that product in the 24 hours before and after it.",
    columns(
        *QUOTE_EVENT_KEY,
        "competitor_price",
        "our_price",
        units_before=(COUNT, "Units we sold in the 24 hours before the quote."),
        units_after=(COUNT, "Units we sold in the 24 hours from the quote on."),
        revenue_after=(AMOUNT, "Our revenue in the 24 hours from the quote on."),
    ),
    key=QUOTE_EVENT_KEY,
    partition_by=month_partition_expr("collected_at"),
)

_PRODUCT_DAY_KEY = ("product_id", "sale_date")
_FLASH_QUOTE_COLUMNS = (*QUOTE_EVENT_KEY, "competitor_price", "our_price")


class PricePosition(CatalogJob):
    """Maintains each product's price class, recomputing only the products quoted in each batch."""

    name = "price_position"
    sources = (RAW_QUOTES,)

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        # Keep the latest quote, breaking ties by lowest price. NaN sorts after every price, and null after NaN.
        latest_quote_expr = "max(struct(collected_at, nanvl(-competitor_price, double('-inf')), competitor_price))"
        state = (
            silver.parse_quote_timestamps(quotes)
            .groupBy(*RAW_QUOTES.key)
            .agg(*named(standing=latest_quote_expr))
        )
        return self.on_update(state.select(*RAW_QUOTES.key, "standing.*"), self._store)

    def _store(self, quotes: DataFrame) -> None:
        quotes_table = self.namespace.table(LATEST_QUOTES)
        product_ids = quotes.select("product_id")
        changed_partitions = quotes_table.rewrite(
            quotes.select(*RAW_QUOTES.key), quotes
        )
        product_quotes = with_keys_in(
            quotes_table.state(changed_partitions), product_ids, ["product_id"]
        )
        valid_quotes = silver.QUOTES.fail_rules.passing(
            silver.clean_quotes(product_quotes)
        )
        positions = gold.compute_price_position(
            self.catalog_for(product_ids), valid_quotes, self.loaded.policy
        )
        self.namespace.table(PRICE_POSITION).rewrite(product_ids, positions)

    def result(self) -> DataFrame:
        return self.namespace.table(PRICE_POSITION).state()


class FlashQuoteSales(CatalogJob):
    """Joins flash quotes to our sales before and after them, regardless of which stream is ahead.

    Each batch processes its own flash quotes and recomputes stored ones within one day of any date whose sales changed.
    """

    name = "flash_quote_sales"
    sources = (RAW_QUOTES, RAW_SALES)

    def writer(self, quotes: DataFrame, sales: DataFrame) -> DataStreamWriter:
        """Build the writer. All state is in tables: the lowest flash price per quote event, and the deduplicated sales."""
        valid_quotes = silver.QUOTES.fail_rules.passing(
            silver.clean_quotes(silver.parse_quote_timestamps(quotes))
        )
        is_flash = labels.is_low_quote(
            "competitor_price", "current_price", self.loaded.policy
        )
        flash_quotes = self.with_catalog(
            valid_quotes.dropna(subset=list(QUOTE_EVENT_KEY)), "collected_at"
        ).filter(is_flash)
        quote_events = flash_quotes.withColumnRenamed(
            "current_price", "our_price"
        ).select(*_FLASH_QUOTE_COLUMNS)
        all_events = quote_events.unionByName(
            sales.filter("sale_id IS NOT NULL"), allowMissingColumns=True
        )
        return self.on_batch(all_events, self._store)

    def _store(self, batch: DataFrame) -> None:
        sales_table = self.namespace.table(DEDUPLICATED_SALES)
        result_table = self.namespace.table(FLASH_QUOTE_SALES)
        self._keep_smallest(
            batch.filter("sale_id IS NOT NULL").select(*RAW_SALES.schema.names)
        )

        last_version = get_last_processed_version(
            self.namespace, FLASH_QUOTE_SALES, DEDUPLICATED_SALES
        )
        changed_dates = create_dates_df(
            self.namespace.spark, sales_table.rewritten_since(last_version)
        )
        affected_dates = changed_dates.selectExpr(_explode_adjacent_dates("sale_date"))
        stored_quotes = result_table.state(
            result_table.partitions_of(
                affected_dates.selectExpr("sale_date AS collected_at")
            )
        )
        stale_quotes = with_keys_in(
            with_columns(stored_quotes, sale_date="date(collected_at)"),
            affected_dates,
            ["sale_date"],
        )
        new_quotes = batch.filter("sale_id IS NULL").select(*_FLASH_QUOTE_COLUMNS)
        pending_quotes = checkpoint_eagerly(
            keep_first(
                new_quotes.union(stale_quotes.select(*_FLASH_QUOTE_COLUMNS)),
                QUOTE_EVENT_KEY,
                ["competitor_price", "our_price"],
            )
        )
        join_keys = checkpoint_eagerly(
            pending_quotes.selectExpr(
                "product_id", _explode_adjacent_dates("collected_at")
            ).distinct()
        )
        sales = silver.get_valid_sales(
            with_keys_in(
                sales_table.state(sales_table.partitions_of(join_keys)),
                join_keys,
                _PRODUCT_DAY_KEY,
            )
        )
        result_table.rewrite(
            pending_quotes.select(*QUOTE_EVENT_KEY),
            add_sales_before_and_after(pending_quotes, sales),
            get_source_versions(self.namespace, DEDUPLICATED_SALES),
        )

    def _keep_smallest(self, records: DataFrame) -> None:
        """Upsert each sale's first record in tiebreak order. Only sales with duplicate keys are compared."""
        sales_table = self.namespace.table(DEDUPLICATED_SALES)
        key = RAW_SALES.key
        sale_date_expr = f"if({silver.SALES.fail_rules.all_met}, date(sold_at), NULL)"
        incoming = with_columns(
            silver.clean_sales(records),
            sale_date=sale_date_expr,
            unit_price="raw_price",
        )
        existing, _ = KeyFilter.of(records, key).split(sales_table.state(), key)
        duplicate_filter = build_duplicate_key_filter(
            records.select(*key).union(existing.select(*key)), key
        )
        incoming_duplicates, unique_rows = duplicate_filter.split(
            incoming.select(*DEDUPLICATED_SALES.columns), key
        )
        existing_duplicates, _ = duplicate_filter.split(existing, key)
        upserts = materialise(
            get_rows_to_upsert(
                existing_duplicates,
                incoming_duplicates,
                key,
                silver.get_tiebreak_order(RAW_SALES),
            )
        )

        inserts = unique_rows.unionByName(upserts.drop("previous"))
        deletes = upserts.filter("previous IS NOT NULL").select("previous.*")
        partitions = sales_table.partitions_of(inserts.unionByName(deletes))
        sales_table.replace_partitions(
            partitions,
            without_keys_in(sales_table.state(partitions), deletes, key).unionByName(
                inserts
            ),
        )

    def result(self) -> DataFrame:
        return self.namespace.table(FLASH_QUOTE_SALES).state()


def add_sales_before_and_after(quotes: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the product's sales totals for the 24 hours before each quote and the 24 hours starting at it."""
    cumulative_totals = sum_prior_events(
        quotes.selectExpr("*", "explode(array(-1, 0, 1)) AS edge"),
        sales.selectExpr("sale_id", "product_id", "sold_at", "quantity", "revenue"),
        ["product_id"],
        probe_time="collected_at + make_dt_interval(edge)",
        event_time="sold_at",
        units="quantity",
        revenue="revenue",
    )

    def window_total_expr(column: str, start_offset: int) -> str:
        return f"sum(CASE edge WHEN {start_offset + 1} THEN {column} WHEN {start_offset} THEN -{column} END)"

    window_totals = named(
        units_before=window_total_expr("units", -1),
        units_after=window_total_expr("units", 0),
        revenue_after=money.to_amount(window_total_expr("revenue", 0)),
    )
    return cumulative_totals.groupBy(*quotes.columns).agg(*window_totals)


def _explode_adjacent_dates(time_column: str) -> str:
    return f"explode(array(date({time_column}) - 1, date({time_column}), date({time_column}) + 1)) AS sale_date"
