"""Load new full exports incrementally by diffing them against the stored tables and logging every change."""

from pyspark.sql import DataFrame

from balcao.functions.expressions import named, quoted, union_all
from balcao.incremental.differences import changed_rows
from balcao.plans.refresh import Refresh
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.storage.table import PartitionFolders, VersionMetadata, Table
from balcao.tables import specs
from balcao.tables.glossary import INT, TEXT, columns

CHANGE_LOGS = {
    spec: TableSpec(
        f"{spec.name}_changes",
        f"Every row of {spec.name} that a reload inserted, updated or deleted.",
        columns(
            row_id=(TEXT, f"The row's {spec.key[0]}."),
            competitor=(
                TEXT,
                "The competitor, which completes the key of a quote; otherwise null.",
            ),
            change_type=(
                TEXT,
                "What happened to the row: inserted, updated or deleted.",
            ),
            changed_columns=(
                TEXT,
                "For an update, the columns that differ, separated by commas.",
            ),
            run=(INT, "The run that made the change."),
            changed_version=(
                INT,
                "The version of the table that the change was applied to.",
            ),
        ),
        key=("changed_version", "row_id", "competitor"),
        partition_by="changed_version",
    )
    for spec in specs.SILVER
}


class Reload(Refresh):
    """A refresh that replaces only the partitions and marts changed by the new exports.

    The change log is written before publishing and partitioned by the table version being changed. Retries therefore
    produce no duplicate entries, and a run with no changes leaves the log intact.
    """

    def _publish_silver(
        self, table: Table, staged: PartitionFolders, metadata: VersionMetadata
    ) -> None:
        spec = table.spec
        current_version = table.version()
        staged_df = table.scan(staged)
        changed_partitions = table.partitions_unlike(staged_df)
        version_number = current_version.rows_number if current_version else 0
        incoming_df = table.scan(
            {name: staged[name] for name in changed_partitions if name in staged}
        )
        changes_df = changed_rows(
            spec, table.state(changed_partitions), incoming_df
        ).select(
            "change_type",
            "changed_columns",
            *named(
                row_id=spec.key[0],
                competitor=[*spec.key, "NULL"][1],
                run=metadata["run"],
                changed_version=version_number,
            ),
        )
        self._namespace.table(CHANGE_LOGS[spec]).replace_partitions(
            [str(version_number)], changes_df
        )
        comments_unchanged = spec.comments(table.policy()) == spec.comments(
            self._policy
        )
        table.publish(
            staged, metadata, changed_partitions if comments_unchanged else None
        )

    def _publish_mart(self, spec: TableSpec) -> None:
        self._marts.update(spec, self._notes)


def read_change_log(namespace: Namespace) -> DataFrame:
    """Return the combined change log of the four silver tables across all reloads."""
    return union_all(
        namespace.read(log_spec).selectExpr(f"{quoted(spec.name)} AS table_name", "*")
        for spec, log_spec in CHANGE_LOGS.items()
    )
