"""Versioned tables: plain Parquet directories and a small manifest listing the current ones.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new directory and
becomes visible only when its manifest is committed. A failed job leaves the previous version readable, and an existing
DataFrame keeps reading its snapshot. Updates rewrite the affected partitions (copy-on-write), so a read is one scan::

    <table>/write=<id>/[part=<value>/]    data files from one write
    <table>/_versions/<n>.json            partition-to-directory mapping after the n-th write
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from threading import Lock
from typing import TYPE_CHECKING, Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StringType, StructField, StructType

from balcao.functions.expressions import create_literal_df, named, quoted_list, row_hash
from balcao.operators.joins import (
    KeyFilter,
    fits_broadcast,
    null_safe_join,
    without_keys_in,
)
from balcao.policy import Policy
from balcao.storage import catalog
from balcao.storage.scratch import COMPRESSION, checkpoint_eagerly
from balcao.storage.spec import PARTITION_COLUMN, TableSpec
from balcao.storage.versions import Version, VersionLog

if TYPE_CHECKING:
    from balcao.storage.namespace import Namespace

# Partition name used for unpartitioned tables.
SINGLE_PARTITION = "all"
# With Spark's default split sizes a task reads fewer files than this, so it copies them without sorting.
MAX_OPEN_FILES = 34
# Compact partitions once they average more than SPARE_FILES files beyond what their row count requires.
SPARE_FILES, ROWS_PER_FILE = 8, 250_000
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_COPY_LOCK = Lock()
# Minimum row count that justifies a separate output file.
MIN_RUN_ROWS = 50_000

PartitionFolders = dict[str, str]
VersionMetadata = Mapping[str, Any]


class MissingTableError(LookupError):
    """A job needs a table that has not been published."""


class Table:
    """Reads and writes one table in a namespace. Supports one writer at a time and any number of readers."""

    def __init__(self, namespace: Namespace, spec: TableSpec) -> None:
        self.spec = spec
        self.location = f"{namespace.location}/{spec.name}"
        self._namespace = namespace
        self._spark = namespace.spark
        self._versions = VersionLog(namespace.folder, spec.name)
        self._partition = catalog.partition_name(
            spec.partition_by or f"'{SINGLE_PARTITION}'"
        )

    def version(self) -> Version | None:
        """Return the current version, or None if the table is unpublished."""
        return self._versions.get(self._versions.last_number())

    def require_version(self) -> Version:
        """Return the current version. Raise ``MissingTableError`` if the table is unpublished."""
        if version := self.version():
            return version
        raise MissingTableError(
            f"{self.spec.name} has not been published in {self._namespace.location}"
        )

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict if the table is unpublished."""
        version = self.version()
        return version.notes if version else {}

    def policy(self) -> Policy:
        """Return the business thresholds used for the stored rows and column comments."""
        return _parse_policy(self.notes())

    def read(self) -> DataFrame:
        """Read the current version. Raise ``MissingTableError`` if the table is unpublished."""
        return self.scan(self.require_version().partitions, self.spec.columns)

    def state(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read some or all partitions for an update, including internal columns. Return no rows if unpublished."""
        return self.scan(_filter_partitions(self._folders(), partitions))

    def scan(
        self, folders: PartitionFolders, columns: list[str] | None = None
    ) -> DataFrame:
        """Read staged or published ``folders``. Filters on the partition column use partition pruning."""
        spec, columns = self.spec, columns or self.spec.schema.names
        if not folders:
            return create_literal_df(self._spark, [], spec.schema).selectExpr(*columns)
        partition_type = (
            spec.schema[spec.partition_by].dataType
            if spec.partition_by in columns
            else StringType()
        )
        path_fields = [
            StructField("write", StringType()),
            *[StructField(PARTITION_COLUMN, partition_type)] * bool(spec.partition_by),
        ]
        reader = self._spark.read.schema(
            StructType([*spec.schema, *path_fields])
        ).option("basePath", self.location)
        df = reader.parquet(f"{self.location}/{{{','.join(folders.values())}}}")
        return df.selectExpr(
            *(
                f"{PARTITION_COLUMN} AS {name}" if name == spec.partition_by else name
                for name in columns
            )
        )

    def stored_schema(self) -> StructType:
        """Return the column types and comments from the Parquet files, which may differ from the spec."""
        folder = next(iter(self.require_version().partitions.values()))
        schema = self._spark.read.parquet(f"{self.location}/{folder}").schema
        for field in schema:
            field.metadata.pop("table", None)
        return StructType(
            [field for field in schema if field.name not in self.spec.bookkeeping]
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names for ``rows``."""
        return [
            name for (name,) in rows.selectExpr(self._partition).distinct().collect()
        ]

    def partitions_unlike(self, rows: DataFrame) -> list[str]:
        """Return the partitions that differ from ``rows``, comparing row counts and sums of row hashes."""
        signed_df = self.state().selectExpr("*", "-1 AS sign")
        signed_df = signed_df.unionByName(
            self.spec.conform(rows).selectExpr("*", "1 AS sign"),
            allowMissingColumns=True,
        )
        hash_expr = row_hash(self.spec.schema.names)
        diff_exprs = named(
            rows="sum(sign)", hashes=f"sum(sign * cast({hash_expr} AS decimal(19, 0)))"
        )
        changed_df = (
            signed_df.groupBy(*named(name=self._partition))
            .agg(*diff_exprs)
            .filter("rows != 0 OR hashes != 0")
        )
        return [row.name for row in changed_df.collect()]

    def rewritten_since(self, version_number: int) -> list[str]:
        """Return the partitions written or removed after ``version_number``."""
        return sorted(
            {
                name
                for name, _ in self._folders(version_number).items()
                ^ self._folders().items()
            }
        )

    def changes_since(self, version_number: int, *columns: str) -> DataFrame:
        """Return changes after ``version_number``, grouped by ``columns``, with the net row count change in ``sign``.

        Only rewritten partitions are read. A job that tracks its last processed version can use this to resume
        incrementally.
        """
        return (
            self.signed_since(version_number, *columns)
            .groupBy(*columns)
            .agg(*named(sign="sum(sign)"))
            .filter("sign != 0")
        )

    def signed_since(self, version_number: int, *columns: str) -> DataFrame:
        """Return the old (``sign`` -1) and current (``sign`` 1) rows of partitions written after ``version_number``."""
        changed_partitions = self.rewritten_since(version_number)
        previous_df = self.scan(
            _filter_partitions(self._folders(version_number), changed_partitions)
        ).selectExpr(*columns, "-1 AS sign")
        return previous_df.union(
            self.state(changed_partitions).selectExpr(*columns, "1 AS sign")
        )

    def replace(
        self,
        rows: DataFrame,
        metadata: VersionMetadata | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self.publish(self.stage(rows, metadata, gathered=gathered), metadata)

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        metadata: VersionMetadata | None = None,
    ) -> None:
        """Overwrite only ``partitions`` with their matching ``rows``, and merge ``metadata`` into the existing metadata."""
        metadata = {**self.notes(), **(metadata or {})}
        matching_df = rows.filter(
            f"{self._partition} IN ({quoted_list(partitions)})"
            if partitions
            else "false"
        )
        self.publish(
            (
                self.stage(matching_df, metadata)
                if partitions or not self.version()
                else {}
            ),
            metadata,
            partitions,
        )

    def rewrite(
        self, scope: DataFrame, rows: DataFrame, metadata: VersionMetadata | None = None
    ) -> list[str]:
        """Delete the stored rows that match ``scope`` on all of its columns, and insert ``rows``.

        ``scope`` must determine the partition and cover all of ``rows``. Returns the rewritten partitions.
        """
        partitions = self.partitions_of(scope)
        retained_df = without_keys_in(self.state(partitions), scope, scope.columns)
        self.replace_partitions(
            partitions,
            retained_df.unionByName(self.spec.conform(rows), allowMissingColumns=True),
            metadata,
        )
        return partitions

    def displace(self, delete_keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows whose key and partition are in ``delete_keys_df``, and insert ``rows``.

        The keys of ``rows`` must be absent after the delete. Unchanged rows in large partitions are copied without a
        shuffle, unless the partitions need small-file compaction.
        """
        join_keys = delete_keys_df.columns
        inserts_df = self.spec.conform(rows)
        partitions = self.partitions_of(
            inserts_df.select(*join_keys).union(delete_keys_df)
        )
        existing_df = self.state(partitions)
        if (
            not self.spec.partition_by
            or fits_broadcast(existing_df)
            or _is_fragmented(existing_df, len(partitions))
        ):
            retained_df = without_keys_in(existing_df, delete_keys_df, join_keys)
            self.replace_partitions(
                partitions,
                retained_df.unionByName(inserts_df, allowMissingColumns=True),
            )
            return
        candidates_df, unmatched_df = KeyFilter.of(delete_keys_df, join_keys).split(
            existing_df, join_keys
        )
        retained_df = null_safe_join(
            candidates_df, delete_keys_df, join_keys, "left_anti"
        )
        merged_df = retained_df.unionByName(inserts_df, allowMissingColumns=True)
        metadata = self.notes()
        self.publish(
            self.stage(merged_df, metadata, copied=unmatched_df), metadata, partitions
        )

    def stage(
        self,
        rows: DataFrame,
        metadata: VersionMetadata | None = None,
        *,
        gathered: bool = False,
        copied: DataFrame | None = None,
    ) -> PartitionFolders:
        """Write ``rows`` without publishing them. Set ``gathered`` if they are already distributed by partition.

        ``copied`` holds additional rows, read directly from files that each span few of this table's partitions.
        They are written without a shuffle or sort.
        """
        write_dir = f"write={uuid4().hex}"
        commented_df = self.spec.with_comments(
            self.spec.conform(rows), _parse_policy(metadata or {})
        )
        writer = self.spec.lay_out(commented_df, gathered).write.option(
            "compression", COMPRESSION
        )
        if not self.spec.partition_by:
            writer.parquet(f"{self.location}/{write_dir}")
            return {SINGLE_PARTITION: write_dir}
        writer.parquet(f"{self.location}/{write_dir}", partitionBy=PARTITION_COLUMN)
        if copied is not None:
            self._copy(
                self.spec.with_comments(
                    self.spec.conform(copied), _parse_policy(metadata or {})
                ),
                write_dir,
            )
        partition_dirs = self._namespace.folder.names(
            f"{self.spec.name}/{write_dir}/{PARTITION_COLUMN}=*"
        )
        if not partition_dirs:
            # An empty DataFrame produces no partitions, so write an empty file to preserve the schema and comments.
            partition_dirs = [f"{PARTITION_COLUMN}={catalog.NULL_PARTITION}"]
            create_literal_df(self._spark, [], commented_df.schema).write.parquet(
                f"{self.location}/{write_dir}/{partition_dirs[0]}"
            )
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def publish(
        self,
        staged: PartitionFolders,
        metadata: VersionMetadata | None = None,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Commit staged directories, overwriting the entire table or only the partitions in ``replacing``."""
        current = self.version()
        metadata = dict(metadata or {})
        if current and replacing is not None:
            retained_folders = {
                name: folder
                for name, folder in current.partitions.items()
                if name not in replacing
            }
            staged = retained_folders | _filter_partitions(staged, replacing) or staged
        data_unchanged = current and staged == current.partitions
        if not (data_unchanged and metadata == current.notes):
            version_number = current.number + 1 if current else 1
            data_version = current.rows_number if data_unchanged else version_number
            self._versions.add(
                Version(
                    version_number, data_version, self.spec.comment, staged, metadata
                )
            )
        self.register()

    def register(self) -> None:
        """Register the current version in the namespace's catalog database, if it has one."""
        database = self._namespace.database
        if database and (version := self.version()):
            folders = {
                name: f"{self.location}/{folder}"
                for name, folder in version.partitions.items()
            }
            catalog.register(self._spark, database, self.spec, folders)

    def _copy(self, rows: DataFrame, write_dir: str) -> None:
        output_df = rows.selectExpr(
            "*", f"{self.spec.partition_by} AS {PARTITION_COLUMN}"
        )
        conf = self._spark.conf
        with _COPY_LOCK:
            previous_limit = conf.get(_MAX_OPEN_FILES_SETTING)
            conf.set(_MAX_OPEN_FILES_SETTING, max(MAX_OPEN_FILES, int(previous_limit)))
            try:
                output_df.write.parquet(
                    f"{self.location}/{write_dir}",
                    "append",
                    PARTITION_COLUMN,
                    COMPRESSION,
                )
            finally:
                conf.set(_MAX_OPEN_FILES_SETTING, previous_limit)

    def _folders(self, version_number: int | None = None) -> PartitionFolders:
        version = (
            self.version()
            if version_number is None
            else self._versions.get(version_number)
        )
        return version.partitions if version else {}


def run_id(partition_expr: str) -> str:
    """Return a SQL expression identifying a run: the rows that share an input file and ``partition_expr`` value."""
    return f"xxhash64(input_file_name(), {partition_expr})"


def find_long_runs(df: DataFrame, partition_expr: str) -> DataFrame | None:
    """Return the IDs (``_run``) of runs large enough to copy directly, or None unless they cover most rows.

    The result is broadcast, since each input file contributes fewer than ``MAX_OPEN_FILES`` runs.
    """
    run_sizes_df = (
        df.select(*named(file="input_file_name()", _run=run_id(partition_expr)))
        .groupBy("file", "_run")
        .count()
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY file ORDER BY count DESC, _run) AS place"
    )
    long_runs_df = checkpoint_eagerly(
        run_sizes_df.filter(f"count >= {MIN_RUN_ROWS}")
        .selectExpr("*", rank_expr)
        .filter(f"place < {MAX_OPEN_FILES}")
    )
    covered_row_count = long_runs_df.selectExpr("sum(count)").first()[0] or 0
    return (
        broadcast(long_runs_df.select("_run"))
        if 2 * covered_row_count > df.count()
        else None
    )


def _filter_partitions(
    folders: PartitionFolders, partitions: Collection[str] | None
) -> PartitionFolders:
    return {
        name: folder
        for name, folder in folders.items()
        if partitions is None or name in partitions
    }


def _is_fragmented(df: DataFrame, num_partitions: int) -> bool:
    return (
        len(df.inputFiles())
        > SPARE_FILES * num_partitions + df.count() // ROWS_PER_FILE
    )


def _parse_policy(metadata: VersionMetadata) -> Policy:
    return Policy.from_text(metadata.get("policy", {}))
