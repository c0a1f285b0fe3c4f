"""Register tables and their comments in the Spark catalog, so SQL clients and dashboards can query them by name."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import SparkSession

from balcao.functions.expressions import quoted, quoted_list
from balcao.storage.spec import PARTITION_COLUMN, TableSpec

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(value_expr: str) -> str:
    """Return a SQL expression that converts a value to its partition name, mapping null to ``NULL_PARTITION``."""
    return f"coalesce(string({value_expr}), '{NULL_PARTITION}')"


def register(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    partition_paths: Mapping[str, str],
) -> None:
    """Register a view over ``partition_paths``. An existing view is altered in place so that it stays available."""
    view_name = f"`{database}`.{spec.name}"
    query = _scan_sql(spec, partition_paths)
    if spark.catalog.tableExists(view_name):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view_name} COMMENT {quoted(spec.comment)} AS {query}")


def _scan_sql(spec: TableSpec, partition_paths: Mapping[str, str]) -> str:
    """Build the view query. Its first scan supplies the column comments and returns no rows for partitioned tables."""
    base_scan = f"SELECT {', '.join(spec.columns)} FROM parquet.`{next(iter(partition_paths.values()))}`"
    if not spec.partition_by:
        return base_scan
    columns = (
        (
            f"cast({PARTITION_COLUMN} AS {spec.schema[name].dataType.simpleString()})"
            if name == spec.partition_by
            else name
        )
        for name in spec.columns
    )
    select_list = ", ".join(columns)
    partitions_by_base_path = defaultdict(list)
    for name, path in partition_paths.items():
        partitions_by_base_path[path.rpartition("/")[0]].append(name)
    scans = (
        f"SELECT {select_list} FROM parquet.`{base_path}` WHERE {partition_name(PARTITION_COLUMN)} IN ({quoted_list(names)})"
        for base_path, names in partitions_by_base_path.items()
    )
    return " UNION ALL ".join([f"{base_scan} WHERE false", *scans])
