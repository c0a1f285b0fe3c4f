"""Silver tables and marts as DataFrames, computed from the exports or read from a published namespace.

Reports use the narrowest view they need. When computing from the exports, this avoids unnecessary joins and ranking;
in a namespace the same view is simply a stored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.expressions import with_columns
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.sources.exports import EXPORT_PREFIX, RAW_SALES, Source
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly, materialise
from balcao.storage.spec import TableSpec
from balcao.storage.versions import Records
from balcao.tables import gold, silver, specs

_RESTATEMENTS = "_restatements"
# Maps each published table to the view that provides its rows, excluding rank columns.
_VIEW_BY_TABLE = {
    specs.SILVER_PRODUCTS: "products",
    specs.SILVER_CUSTOMERS: "customers",
    specs.SILVER_QUOTES: "flagged_quotes",
    specs.SILVER_SALES: "listed_sales",
    specs.GOLD_CUSTOMER_SEGMENTS: "segments",
    specs.GOLD_SALES_DETAIL: "sales_detail",
    specs.GOLD_DAILY_SALES: "daily_sales",
    specs.GOLD_HOURLY_SALES: "hourly_sales",
    specs.GOLD_CUSTOMER_SALES: "customer_sales",
    specs.GOLD_CATALOG_SALES: "catalog_sales",
    specs.GOLD_PRODUCT_RANKING: "sold_products",
    specs.GOLD_PRICE_POSITION: "price_position",
}
_RANKING_BY_TABLE = {
    specs.GOLD_CUSTOMER_SEGMENTS: gold.rank_customers,
    specs.GOLD_PRODUCT_RANKING: gold.rank_products,
}


class ExportViews:
    """Lazy views of every table, computed from the exports in ``folder`` whose names start with ``prefix``."""

    _sales_are_stored = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        prefix: str = EXPORT_PREFIX,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self.prefix = prefix
        self._raw: dict[Source, DataFrame] = {}

    def raw(self, source: Source) -> DataFrame:
        """Read an export without transforming it."""
        if source not in self._raw:
            self._raw[source] = source.under(self.prefix).read(self.spark, self.folder)
        return self._raw[source]

    def table(self, spec: TableSpec) -> DataFrame:
        """Return a silver or gold table conformed to its declared schema."""
        df = self.unranked(spec)
        return spec.conform(
            _RANKING_BY_TABLE[spec](df) if spec in _RANKING_BY_TABLE else df
        )

    def unranked(self, spec: TableSpec) -> DataFrame:
        """Return a silver or gold table for callers that do not need its rank columns."""
        return getattr(self, _VIEW_BY_TABLE[spec])

    def for_many_passes(self) -> ExportViews:
        """Return equivalent views with sales deduplicated once, eagerly, instead of once per consumer."""
        if self._sales_are_stored:
            return self
        views = ExportViews(self.spark, self.folder, self.policy, self.prefix)
        views._raw = self._raw
        candidates = silver.SALES.stored_candidates(self.raw(RAW_SALES), self.policy)
        views._accepted_sales = silver.SALES.fail_rules.passing(candidates).drop(
            "raw_price"
        )
        views._sales_are_stored = True
        return views

    def as_loaded(self) -> ExportViews:
        """Return the views as of the last full load, ignoring any feeds merged since."""
        return self

    def reusable(self, view: DataFrame) -> DataFrame:
        """Checkpoint a view so that repeated reads, such as one per streaming micro-batch, are cheap."""
        return checkpoint_eagerly(view)

    def price_limit(self) -> float | None:
        """Return the outlier price threshold of the valid sales, or None if there are fewer than two."""
        return silver.price_limit(self._accepted_sales, self.policy).first()[0]

    def _accepted(self, entity: silver.Entity) -> DataFrame:
        return entity.accepted(self.raw(entity.source), self.policy).drop("raw_price")

    @cached_property
    def _accepted_sales(self) -> DataFrame:
        return self._accepted(silver.SALES)

    @cached_property
    def products(self) -> DataFrame:
        """The cleaned product catalog."""
        return self._accepted(silver.PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        """The cleaned customer records."""
        return self._accepted(silver.CUSTOMERS)

    @cached_property
    def quotes(self) -> DataFrame:
        """The current quote per competitor and product."""
        return self._accepted(silver.QUOTES)

    @cached_property
    def flagged_quotes(self) -> DataFrame:
        """``quotes`` with implausibly low prices flagged."""
        return silver.flag_low_quotes(self.quotes, self.products, self.policy)

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales with revenue and date parts."""
        return silver.add_derived_sales_columns(self._accepted_sales)

    @cached_property
    def flagged_sales(self) -> DataFrame:
        """``sales`` with outlier prices flagged."""
        return silver.flag_outliers(
            self.sales, silver.price_limit(self._accepted_sales, self.policy).scalar()
        )

    @cached_property
    def sale_keys(self) -> DataFrame:
        """A cheap proxy for the distribution of product and customer join keys in the sales."""
        return self.raw(RAW_SALES)

    @cached_property
    def listed_sales(self) -> DataFrame:
        """``flagged_sales`` with the listing flags."""
        return silver.flag_listing(
            self.flagged_sales, self.products, like=self.sale_keys
        )

    @cached_property
    def product_sales(self) -> DataFrame:
        """Sales with listing flags and product attributes."""
        return with_columns(
            gold.with_product(self.sales, self.products, like=self.sale_keys),
            **silver.LISTING_FLAGS,
        )

    @cached_property
    def sales_detail(self) -> DataFrame:
        """``product_sales`` with customer attributes. Triggers Spark jobs, because segments depend on all sales."""
        views = self.for_many_passes()
        return gold.with_customer(
            views.product_sales, views._buyers, like=self.sale_keys
        )

    @cached_property
    def detail_by_day(self) -> DataFrame:
        """The rows of ``sales_detail``, clustered by day for writing."""
        views = self.for_many_passes()
        return gold.detail_by_day(views.sales, views.products, views._buyers)

    @cached_property
    def _buyers(self) -> DataFrame:
        return materialise(self.segments.selectExpr(*gold.BUYER_COLUMNS))

    @cached_property
    def sales_by_customer(self) -> DataFrame:
        """Sales totals per buyer."""
        return gold.sales_by_customer(self.sales)

    @cached_property
    def sales_by_product(self) -> DataFrame:
        """Sales totals per sold product."""
        return gold.sales_by_product(self.sales)

    @cached_property
    def customer_sales(self) -> DataFrame:
        """Every registered customer with their sales totals."""
        return gold.with_totals(self.customers, self.sales_by_customer, "customer_id")

    @cached_property
    def segments(self) -> DataFrame:
        """Every registered customer with their sales totals and segment."""
        return gold.customer_segments(self.customer_sales, self.policy)

    @cached_property
    def catalog_sales(self) -> DataFrame:
        """Every catalog product with its sales totals."""
        return gold.with_totals(self.products, self.sales_by_product, "product_id")

    @cached_property
    def sold_products(self) -> DataFrame:
        """Every sold product with its sales totals and attributes."""
        return gold.sold_products(self.sales_by_product, self.products)

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sales totals per day and channel."""
        return gold.daily_sales(self.flagged_sales)

    @cached_property
    def hourly_sales(self) -> DataFrame:
        """Sales totals per day, hour and channel."""
        return gold.hourly_sales(self.sales)

    @cached_property
    def price_position(self) -> DataFrame:
        """Competitor price comparison and sales totals for every catalog product that has quotes."""
        position = gold.compute_price_position(self.products, self.quotes, self.policy)
        return gold.with_totals(position, self.sales_by_product, "product_id")


def stored(spec: TableSpec) -> cached_property:
    """Create a cached property that reads a published table from the namespace."""
    return cached_property(lambda views: views.namespace.read(spec))


class SilverViews(ExportViews):
    """Views that read published bronze and silver tables from a namespace and derive the marts lazily."""

    _sales_are_stored = True

    def __init__(self, namespace: Namespace, policy: Policy) -> None:
        super().__init__(namespace.spark, namespace.location, policy)
        self.namespace = namespace

    def raw(self, source: Source) -> DataFrame:
        return self.namespace.read(specs.BRONZE[source])

    def as_loaded(self) -> ExportViews:
        metadata = self.namespace.table(specs.SILVER_SALES).require_version().notes
        views = ExportViews(
            self.spark, metadata["source"], self.policy, metadata["prefix"]
        )
        bronze_sources = (
            source
            for source, spec in specs.BRONZE.items()
            if self.namespace.table(spec).version()
        )
        views._raw = {source: self.raw(source) for source in bronze_sources}
        return views

    def reusable(self, view: DataFrame) -> DataFrame:
        return view

    def price_limit(self) -> float | None:
        return self.namespace.table(specs.SILVER_SALES).notes().get("price_limit")

    products = stored(specs.SILVER_PRODUCTS)
    customers = stored(specs.SILVER_CUSTOMERS)
    quotes = stored(specs.SILVER_QUOTES)
    flagged_quotes = stored(specs.SILVER_QUOTES)
    sales = stored(specs.SILVER_SALES)
    flagged_sales = stored(specs.SILVER_SALES)
    sale_keys = stored(specs.SILVER_SALES)
    listed_sales = stored(specs.SILVER_SALES)


class PublishedViews(SilverViews):
    """Views that read every table from its published version in a namespace."""

    def table(self, spec: TableSpec) -> DataFrame:
        return self.namespace.read(spec)

    product_sales = stored(specs.GOLD_SALES_DETAIL)
    sales_detail = stored(specs.GOLD_SALES_DETAIL)
    customer_sales = stored(specs.GOLD_CUSTOMER_SALES)
    segments = stored(specs.GOLD_CUSTOMER_SEGMENTS)
    catalog_sales = stored(specs.GOLD_CATALOG_SALES)
    sold_products = stored(specs.GOLD_PRODUCT_RANKING)
    daily_sales = stored(specs.GOLD_DAILY_SALES)
    hourly_sales = stored(specs.GOLD_HOURLY_SALES)
    price_position = stored(specs.GOLD_PRICE_POSITION)


def get_published_policy(namespace: Namespace) -> Policy:
    """Return the active policy, which later jobs must use: that of the last load, unless it has since been restated."""
    restatements = Records(namespace.folder, _RESTATEMENTS)
    restatement = restatements.read(restatements.last_number())
    for spec in reversed(specs.SILVER):
        if "policy" in (metadata := namespace.table(spec).notes()):
            return Policy.from_text(
                (
                    restatement
                    if restatement.get("load") == metadata["load"]
                    else metadata
                )["policy"]
            )
    return DEFAULT_POLICY


def record_policy(namespace: Namespace, load_id: str, policy: Policy) -> None:
    """Record a restatement that makes ``policy`` the active policy for the tables of ``load_id``."""
    restatements = Records(namespace.folder, _RESTATEMENTS)
    restatements.write(
        restatements.last_number() + 1, {"load": load_id, "policy": policy.to_text()}
    )


def open_tables(spark: SparkSession, folder: str) -> ExportViews:
    """Return the views over ``folder``, which is either a published namespace or a folder of exports."""
    namespace = Namespace(spark, folder)
    if namespace.table(specs.SILVER_SALES).version():
        return PublishedViews(namespace, get_published_policy(namespace))
    return ExportViews(spark, folder)
