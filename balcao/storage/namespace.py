"""Namespaces, which group tables under one directory and an optional catalog database."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.expressions import quoted
from balcao.storage.files import Folder
from balcao.storage.scratch import scratch_folder
from balcao.storage.spec import TableSpec
from balcao.storage.table import Table
from balcao.storage.versions import VersionLog

_PARALLEL_LISTING_THRESHOLD_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)


class Namespace:
    """A set of tables under one directory. The files are the source of truth, so no metastore is required."""

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.uri
        self.database = database
        # On a mounted disk, the driver lists years of daily partitions faster than a parallel listing job can start.
        if self.location.startswith("file:") and not spark.conf.get(
            _PARALLEL_LISTING_THRESHOLD_SETTING, None
        ):
            spark.conf.set(_PARALLEL_LISTING_THRESHOLD_SETTING, 4096)
        if database:
            if not re.fullmatch(r"\w+", database, re.ASCII):
                raise ValueError(
                    f"a namespace is named with letters, digits and underscores, not {database!r}"
                )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(self.location)}"
            )

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> Namespace:
        """Return a namespace with catalog database ``name`` under ``warehouse`` (default: Spark's warehouse)."""
        warehouse_dir = warehouse or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{warehouse_dir}/{name}.db", name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty namespace for a dry run. It has no catalog database and lasts until the application exits."""
        return cls(spark, scratch_folder(spark))

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``, whether or not it has been published."""
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a published table."""
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List data directories not used by any table's latest ``keep`` versions. Deletion is left to a retention job."""
        return [
            f"{self.location}/{table_name}/{folder}"
            for table_name in self.folder.names("*")
            for folder in VersionLog(self.folder, table_name).unused_folders(keep)
        ]
