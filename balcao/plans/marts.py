"""Build a namespace's marts from its published silver tables and keep them in sync.

Each mart records the version of every input table. Staleness is determined from that metadata alone, so an
interrupted update can safely be rerun.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame

from balcao.functions.calendar import create_dates_df
from balcao.plans.views import SilverViews
from balcao.policy import Policy
from balcao.session import run_concurrently
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly, materialise
from balcao.storage.spec import TableSpec
from balcao.storage.table import PartitionFolders, VersionMetadata
from balcao.tables import gold, specs

MART_INPUTS: dict[TableSpec, tuple[TableSpec, ...]] = {
    specs.GOLD_CUSTOMER_SEGMENTS: (specs.SILVER_SALES, specs.SILVER_CUSTOMERS),
    specs.GOLD_SALES_DETAIL: (
        specs.SILVER_SALES,
        specs.SILVER_PRODUCTS,
        specs.GOLD_CUSTOMER_SEGMENTS,
    ),
    specs.GOLD_DAILY_SALES: (specs.SILVER_SALES,),
    specs.GOLD_HOURLY_SALES: (specs.SILVER_SALES,),
    specs.GOLD_CUSTOMER_SALES: (specs.SILVER_SALES, specs.SILVER_CUSTOMERS),
    specs.GOLD_CATALOG_SALES: (specs.SILVER_SALES, specs.SILVER_PRODUCTS),
    specs.GOLD_PRODUCT_RANKING: (specs.SILVER_SALES, specs.SILVER_PRODUCTS),
    specs.GOLD_PRICE_POSITION: (
        specs.SILVER_SALES,
        specs.SILVER_PRODUCTS,
        specs.SILVER_QUOTES,
    ),
}
# Marts whose rows for a given day depend only on that day's sales.
_DAILY_MART_BUILDERS = {
    specs.GOLD_DAILY_SALES: gold.daily_sales,
    specs.GOLD_HOURLY_SALES: gold.hourly_sales,
}


def get_source_versions(
    namespace: Namespace, *tables: TableSpec
) -> dict[str, dict[str, int]]:
    """Return lineage metadata with the current data version of each of ``tables``."""
    return {
        "inputs": {
            spec.name: namespace.table(spec).require_version().rows_number
            for spec in tables
        }
    }


def get_last_processed_version(
    namespace: Namespace, target: TableSpec, source: TableSpec
) -> int:
    """Return the version of ``source`` last processed into ``target``, or 0 if there is none."""
    return namespace.table(target).notes().get("inputs", {}).get(source.name, 0)


class MartWriter(SilverViews):
    """Writes marts concurrently once silver is final. Five of the marts share two scans of the sales."""

    def __init__(self, namespace: Namespace, policy: Policy) -> None:
        super().__init__(namespace, policy)
        self._by_customer = _lazy_checkpoint(lambda: gold.sales_by_customer(self.sales))
        self._by_product = _lazy_checkpoint(lambda: gold.sales_by_product(self.sales))

    def rebuild(self, spec: TableSpec, metadata: VersionMetadata | None = None) -> None:
        """Recompute and overwrite a mart."""
        metadata = self._notes(spec, metadata)
        self.namespace.table(spec).publish(self._stage(spec, metadata), metadata)

    def update(self, spec: TableSpec, metadata: VersionMetadata | None = None) -> None:
        """Update a mart to match a full rebuild, overwriting only the partitions that may have changed."""
        mart = self.namespace.table(spec)
        metadata = self._notes(spec, metadata)
        if not mart.version() or spec.comments(mart.policy()) != spec.comments(
            self.policy
        ):
            self.rebuild(spec, metadata)
        elif mart.notes().get("inputs") == metadata["inputs"]:
            mart.publish({}, metadata, replacing=())
        elif spec in _DAILY_MART_BUILDERS:
            sales = self.namespace.table(specs.SILVER_SALES)
            days = sales.rewritten_since(
                get_last_processed_version(self.namespace, spec, sales.spec)
            )
            mart.rewrite(
                create_dates_df(self.spark, days),
                _DAILY_MART_BUILDERS[spec](sales.state(days)),
                metadata,
            )
        elif spec.partition_by:
            # Stage first so that the partition comparison does not recompute the rows.
            staged = self._stage(spec, metadata)
            mart.publish(staged, metadata, mart.partitions_unlike(mart.scan(staged)))
        else:
            self.rebuild(spec, metadata)

    def update_all(self, marts: Iterable[TableSpec] = specs.GOLD) -> None:
        """Update ``marts``. The sales detail runs last because it depends on the customer segments."""
        marts = list(marts)
        run_concurrently(
            self.spark,
            *(
                partial(self.update, spec)
                for spec in marts
                if spec is not specs.GOLD_SALES_DETAIL
            )
        )
        if specs.GOLD_SALES_DETAIL in marts:
            self.update(specs.GOLD_SALES_DETAIL)

    def is_current(self, spec: TableSpec) -> bool:
        """Return whether a mart was built from the current data versions of its inputs."""
        return (
            self.namespace.table(spec).notes().get("inputs")
            == self._notes(spec, None)["inputs"]
        )

    def relabel(
        self, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite a mart by applying ``transform`` to its stored rows. The result must match a full rebuild."""
        mart = self.namespace.table(spec)
        mart.replace(transform(mart.read()), self._notes(spec, None))

    def relabel_detail(self) -> None:
        """Update the sales detail when only segments and price bands have changed in its inputs."""
        mart = self.namespace.table(specs.GOLD_SALES_DETAIL)
        segments = self.namespace.read(specs.GOLD_CUSTOMER_SEGMENTS)
        resolved, unresolved = gold.relabel_sales_detail(
            mart.read(), self.products, segments
        )
        joined = gold.detail_by_day(materialise(unresolved), self.products, segments)
        metadata = self._notes(mart.spec, None)
        mart.publish(
            mart.stage(joined, metadata, gathered=True, copied=resolved), metadata
        )

    @property
    def sales_by_customer(self) -> DataFrame:
        return self._by_customer()

    @property
    def sales_by_product(self) -> DataFrame:
        return self._by_product()

    @property
    def hourly_sales(self) -> DataFrame:
        return gold.hourly_sales(self.sales, stored=True)

    @property
    def sales_detail(self) -> DataFrame:
        segments = self.namespace.read(specs.GOLD_CUSTOMER_SEGMENTS)
        return gold.with_customer(self.product_sales, segments, like=self.sale_keys)

    def _stage(self, spec: TableSpec, metadata: VersionMetadata) -> PartitionFolders:
        mart = self.namespace.table(spec)
        if spec is not specs.GOLD_SALES_DETAIL:
            return mart.stage(self.table(spec), metadata)
        segments = self.namespace.read(specs.GOLD_CUSTOMER_SEGMENTS)
        return mart.stage(
            gold.detail_by_day(self.sales, self.products, segments),
            metadata,
            gathered=True,
        )

    def _notes(
        self, spec: TableSpec, metadata: VersionMetadata | None
    ) -> VersionMetadata:
        input_versions = get_source_versions(self.namespace, *MART_INPUTS[spec])
        return {
            **(metadata or self.namespace.table(spec).notes()),
            "policy": self.policy.to_text(),
            **input_versions,
        }


def _lazy_checkpoint(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a getter that builds and checkpoints the DataFrame on first use, blocking other threads until done."""
    lock = Lock()
    cached_checkpoint = cache(lambda: checkpoint_eagerly(build_df()))

    def get_checkpoint() -> DataFrame:
        with lock:
            return cached_checkpoint()

    return get_checkpoint
