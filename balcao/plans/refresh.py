"""The full refresh: exports to bronze, bronze to silver, silver to gold.

Each table starts as soon as its dependencies are published, and is published atomically. Its version metadata includes
the load id, which is all that a resumed run needs to distinguish completed tables from pending ones.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from balcao.functions import money
from balcao.functions.expressions import union_all, with_columns
from balcao.incremental.price_history import PRICE_HISTORY, record_loaded_prices
from balcao.operators.joins import fits_broadcast, with_task
from balcao.plans.marts import MART_INPUTS, MartWriter
from balcao.plans.views import ExportViews
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.quality.checks import QualityError
from balcao.quality.rules import Rules
from balcao.session import run_concurrently
from balcao.sources.exports import (
    EXPORT_PREFIX,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_QUOTES,
    RAW_SALES,
)
from balcao.storage.files import Folder
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import materialise
from balcao.storage.spec import TableSpec
from balcao.storage.table import (
    PartitionFolders,
    VersionMetadata,
    Table,
    find_long_runs,
    run_id,
)
from balcao.storage.versions import Records
from balcao.tables import silver, specs

log = logging.getLogger(__name__)

# The upstream dependencies of each table, with the keys in topological order.
TABLE_DEPENDENCIES: dict[TableSpec, tuple[TableSpec, ...]] = {
    **dict.fromkeys(specs.BRONZE.values(), ()),
    specs.SILVER_PRODUCTS: (specs.BRONZE[RAW_PRODUCTS],),
    specs.SILVER_CUSTOMERS: (specs.BRONZE[RAW_CUSTOMERS],),
    specs.SILVER_QUOTES: (specs.BRONZE[RAW_QUOTES], specs.SILVER_PRODUCTS),
    specs.SILVER_SALES: (specs.BRONZE[RAW_SALES], specs.SILVER_PRODUCTS),
    **MART_INPUTS,
}
PUBLISHED_TABLES = (*specs.SILVER, *specs.GOLD)

# Every run is recorded here before it writes a table, so it can be resumed even if no table was completed.
_RUNS = "_runs"
_SOURCE_BY_TABLE = {spec: source for source, spec in specs.BRONZE.items()}
_ENTITY_BY_TABLE = {entity.table: entity for entity in silver.ENTITIES}


class ResumeError(ValueError):
    """Raised when an interrupted load cannot be resumed as requested."""


class RefreshStatus(StrEnum):
    """The status of a table after a refresh."""

    PUBLISHED = "published"
    KEPT = "kept"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class RefreshOutcome:
    """A table's status and, for a validated silver table, its violating row count and violations per rule."""

    status: RefreshStatus
    violating_rows: int | None = None
    broken_rules: dict[str, int] = field(default_factory=dict)

    @property
    def blocks_dependents(self) -> bool:
        """Whether downstream tables must be skipped because the stored table is not from this load."""
        return self.status in (RefreshStatus.FAILED, RefreshStatus.SKIPPED)


class Refresh:
    """A single refresh run from the exports in ``source_dir`` into ``namespace``.

    Rows that violate a fail rule are quarantined. With ``strict`` they instead block their table and all downstream
    tables, which keep their existing rows. With ``resume`` the run continues the latest load, using the same
    exports, and keeps completed tables. With ``bronze=False`` silver is built directly from the exports.
    ``taken_at`` is the UTC export timestamp, which the price history uses as the effective time of changes.
    """

    def __init__(
        self,
        namespace: Namespace,
        source_dir: str,
        policy: Policy = DEFAULT_POLICY,
        *,
        strict: bool = False,
        resume: bool = False,
        bronze: bool = True,
        prefix: str = EXPORT_PREFIX,
        taken_at: datetime | None = None,
    ) -> None:
        config = {
            "source": Folder(namespace.spark, source_dir).uri,
            "prefix": prefix,
            "policy": policy.to_text(),
        }
        self._runs = Records(namespace.folder, _RUNS)
        self._notes = {
            **_build_run_metadata(self._runs, config, resume),
            "taken_at": taken_at and taken_at.isoformat(),
        }
        self._namespace = namespace
        self._policy = policy
        self._strict = strict
        self._bronze = bronze
        self._exports = ExportViews(namespace.spark, source_dir, policy, prefix)
        self._marts = MartWriter(namespace, policy)
        self._steps: dict[TableSpec, Future[RefreshOutcome]] = {}

    def run(
        self, targets: Iterable[TableSpec] = PUBLISHED_TABLES
    ) -> dict[TableSpec, RefreshOutcome]:
        """Publish ``targets`` and their upstream dependencies."""
        tables = _resolve_dependencies(targets)
        pending = {
            spec
            for spec in tables
            if self._namespace.table(spec).notes().get("load") != self._notes["load"]
        }
        # Fail fast on a missing export or an invalid schema, before anything is written.
        sources = (_SOURCE_BY_TABLE[spec] for spec in pending & _SOURCE_BY_TABLE.keys())
        run_concurrently(
            self._namespace.spark,
            *(partial(self._exports.raw, source) for source in sources),
        )
        self._runs.write(self._notes["run"], self._notes)

        with ThreadPoolExecutor(max_workers=len(TABLE_DEPENDENCIES)) as pool:
            for spec in tables:
                step = inheritable_thread_target(self._namespace.spark)(self._step)
                self._steps[spec] = pool.submit(step, spec, spec in pending)
        if self._namespace.table(PRICE_HISTORY).version():
            record_loaded_prices(self._namespace)
        return {spec: self._steps[spec].result() for spec in tables}

    def _step(self, spec: TableSpec, is_pending: bool) -> RefreshOutcome:
        if not is_pending or (spec in _SOURCE_BY_TABLE and not self._bronze):
            # The previous run may have stopped after committing the version but before registering it in the catalog.
            self._namespace.table(spec).register()
            return RefreshOutcome(RefreshStatus.KEPT)
        if spec in _ENTITY_BY_TABLE:
            outcome = self._build_silver(_ENTITY_BY_TABLE[spec])
        elif spec in _SOURCE_BY_TABLE:
            self._namespace.table(spec).replace(
                self._exports.raw(_SOURCE_BY_TABLE[spec]), self._notes
            )
            outcome = RefreshOutcome(RefreshStatus.PUBLISHED)
        elif self._await(TABLE_DEPENDENCIES[spec]):
            self._publish_mart(spec)
            outcome = RefreshOutcome(RefreshStatus.PUBLISHED)
        else:
            outcome = RefreshOutcome(RefreshStatus.SKIPPED)
        log.info("%s %s", spec.name, outcome.status)
        return outcome

    def _await(self, dependencies: Sequence[TableSpec]) -> bool:
        """Wait for ``dependencies`` and return True if none failed or was skipped."""
        return not any(
            self._steps[spec].result().blocks_dependents for spec in dependencies
        )

    def _build_silver(self, entity: silver.Entity) -> RefreshOutcome:
        self._await([specs.BRONZE[entity.source]])
        raw = (self._marts if self._bronze else self._exports).raw(entity.source)
        rules = entity.fail_rules
        statistics = self._statistics(entity)
        candidates = entity.stored_candidates(raw, self._policy)
        metrics = rules.tally(candidates, **statistics)
        rule_counts = _build_rule_count_rows(entity, "fail", rules, metrics)
        make_outcome = partial(
            RefreshOutcome,
            violating_rows=metrics["violating_rows"],
            broken_rules={
                name: metrics[name] for name in rules.conditions if metrics[name]
            },
        )
        if self._strict and metrics["violating_rows"]:
            return make_outcome(RefreshStatus.FAILED)
        if not self._await(TABLE_DEPENDENCIES[entity.table]):
            return make_outcome(RefreshStatus.SKIPPED)

        table = self._namespace.table(entity.table)
        quarantine = self._namespace.table(entity.quarantine())
        (staged, warn_metrics), _ = run_concurrently(
            self._namespace.spark,
            lambda: self._stage_silver(entity, raw, rules.passing(candidates), metrics),
            lambda: quarantine.replace(rules.failing(candidates), self._notes),
        )
        rule_counts += _build_rule_count_rows(
            entity, "warn", entity.warn_rules, warn_metrics
        )
        table_stats = {name: metrics[name] for name in statistics}
        self._publish_silver(
            table, staged, {**self._notes, "rules": rule_counts, **table_stats}
        )
        return make_outcome(RefreshStatus.PUBLISHED)

    def _publish_silver(
        self, table: Table, staged: PartitionFolders, metadata: VersionMetadata
    ) -> None:
        table.publish(staged, metadata)

    def _publish_mart(self, spec: TableSpec) -> None:
        self._marts.rebuild(spec, self._notes)

    def _statistics(self, entity: silver.Entity) -> dict[str, str]:
        """Return aggregates to compute in the validation pass and store as table metadata for incremental loads."""
        if entity is not silver.SALES:
            return {}
        valid_price = f"if({entity.fail_rules.all_met}, unit_price, NULL)"
        return {
            "price_limit": money.outlier_limit(valid_price, self._policy.outlier_sigmas)
        }

    def _stage_silver(
        self,
        entity: silver.Entity,
        raw: DataFrame,
        valid_df: DataFrame,
        metrics: dict[str, Any],
    ) -> tuple[PartitionFolders, dict[str, Any]]:
        """Stage the valid rows with their flags, and count warn rule violations."""
        table = self._namespace.table(entity.table)
        if entity is silver.SALES:
            staged = self._stage_sales(table, raw, valid_df, metrics["price_limit"])
            return staged, entity.warn_rules.tally(table.scan(staged))
        if entity is silver.QUOTES:
            valid_df = silver.flag_low_quotes(
                valid_df, self._marts.products, self._policy
            )
        observed_df, observation = entity.warn_rules.watch(valid_df)
        staged = table.stage(observed_df, self._notes)
        # Spark drops an observation that receives no rows.
        return staged, (
            observation.get
            if metrics["checked_rows"] > metrics["violating_rows"]
            else Counter()
        )

    def _stage_sales(
        self,
        table: Table,
        raw: DataFrame,
        valid_df: DataFrame,
        price_limit: float | None,
    ) -> PartitionFolders:
        """Stage sales, repartitioning by day before derived columns widen the rows, unless already clustered by day.

        Tasks are sized by row count, because compressed shuffle size is a poor estimate of the memory a sort needs.
        """

        def enrich_sales(listed_sales: DataFrame) -> DataFrame:
            return silver.flag_outliers(
                silver.add_derived_sales_columns(listed_sales), price_limit
            )

        day = "date(sold_at)"
        products = self._marts.products
        clustered = None
        assign_tasks = partial(with_task, group=day, spread="sold_at", row_id="sale_id")
        if fits_broadcast(raw) or (runs := find_long_runs(raw, day)) is None:
            assigned, num_tasks = assign_tasks(valid_df)
            unclustered = silver.flag_stored_listing(assigned, products)
        else:
            unshuffled, *joined = silver.flag_stored_listing_parts(
                with_columns(valid_df, _run=run_id(day)), products
            )
            clustered = enrich_sales(unshuffled.join(runs, "_run", "left_semi"))
            remaining = union_all([unshuffled.join(runs, "_run", "left_anti"), *joined])
            unclustered, num_tasks = assign_tasks(
                materialise(remaining.drop("_run", "raw_price"))
            )
        repartitioned = enrich_sales(unclustered.repartitionById(num_tasks, "_task"))
        return table.stage(repartitioned, self._notes, gathered=True, copied=clustered)


def _build_run_metadata(
    runs: Records, config: dict[str, Any], resume: bool
) -> dict[str, Any]:
    """Build a run's metadata: the run number, the load id, and the load's export location and thresholds."""
    last_run = runs.read(runs.last_number())
    resuming = resume and bool(last_run)
    if resuming and any(last_run[key] != value for key, value in config.items()):
        raise ResumeError(
            f"the latest load must be resumed from {last_run['source']}, with the thresholds it began with"
        )
    return {
        "run": last_run.get("run", 0) + 1,
        "load": last_run["load"] if resuming else uuid4().hex,
        **config,
    }


def _resolve_dependencies(targets: Iterable[TableSpec]) -> list[TableSpec]:
    required = set(targets)
    for spec in reversed(TABLE_DEPENDENCIES):
        if spec in required:
            required.update(TABLE_DEPENDENCIES[spec])
    return [spec for spec in TABLE_DEPENDENCIES if spec in required]


def _build_rule_count_rows(
    entity: silver.Entity, severity: str, rules: Rules, metrics: dict[str, Any]
) -> list[list[Any]]:
    for name in rules.conditions:
        if metrics[name]:
            log.warning(
                "%s: %d of %d rows break %s",
                entity.table.name,
                metrics[name],
                metrics["checked_rows"],
                name,
            )
    return [
        [name, severity, metrics["checked_rows"], metrics[name]]
        for name in rules.conditions
    ]


def build_scratch_namespace(
    spark: SparkSession, source_dir: str, *targets: TableSpec
) -> Namespace:
    """Create a scratch namespace and publish ``targets`` and their dependencies directly from the exports."""
    namespace = Namespace.scratch(spark)
    Refresh(namespace, source_dir, bronze=False).run(targets)
    return namespace


def require_consistent_load(namespace: Namespace) -> str:
    """Return the load id shared by all twelve tables. Raise ``ResumeError`` if only some were refreshed."""
    load_id, *other_ids = {
        namespace.table(spec).require_version().notes["load"]
        for spec in PUBLISHED_TABLES
    }
    if other_ids:
        raise ResumeError(
            "the tables stem from different loads; finish the refresh first"
        )
    return load_id


def require_published(outcomes: dict[TableSpec, RefreshOutcome]) -> None:
    """Raise ``QualityError``, listing each violated rule and its count, if a strict refresh blocked a table."""
    failures = [
        f"{spec.name} ({', '.join(f'{rule}: {count}' for rule, count in outcome.broken_rules.items())})"
        for spec, outcome in outcomes.items()
        if outcome.status is RefreshStatus.FAILED
    ]
    if failures:
        raise QualityError(f"fail rules are broken in {'; '.join(failures)}")
