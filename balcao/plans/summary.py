"""Summary reports on refresh outcomes and the tables published in a namespace."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from balcao.functions import money
from balcao.functions.expressions import create_literal_df, named, quoted, union_all
from balcao.plans.refresh import PUBLISHED_TABLES, RefreshOutcome
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.tables import specs


def build_outcome_report(
    spark: SparkSession, outcomes: dict[TableSpec, RefreshOutcome]
) -> DataFrame:
    """Return one row per table with its refresh status and the number of rows that violated its fail rules."""
    rows = [
        (spec.name, outcome.status.value, outcome.violating_rows)
        for spec, outcome in outcomes.items()
    ]
    return create_literal_df(
        spark, rows, "table_name string, status string, violating_rows bigint"
    )


def summarise_tables(
    namespace: Namespace, tables: Iterable[TableSpec] = PUBLISHED_TABLES
) -> DataFrame:
    """Summarise each stored table: the run that built it, its row count, and total revenue if it has that column."""
    return union_all(
        namespace.read(spec).select(
            *named(
                table_name=quoted(spec.name),
                built_in_run=f"int({namespace.table(spec).notes().get('run', 'NULL')})",
                row_count="count(*)",
                revenue=(
                    money.total("revenue")
                    if "revenue" in spec.columns
                    else money.to_amount("NULL")
                ),
            )
        )
        for spec in tables
    )


def read_rule_counts(namespace: Namespace) -> DataFrame:
    """Read the fail and warn rule counts recorded when each silver table was last built."""
    rows = [
        (spec.name, *count)
        for spec in specs.SILVER
        for count in namespace.table(spec).notes().get("rules", [])
    ]
    schema = "table_name string, rule_name string, severity string, checked_rows bigint, violations bigint"
    return create_literal_df(namespace.spark, rows, schema)
