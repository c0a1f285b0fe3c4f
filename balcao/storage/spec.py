"""Table definitions: schema, comments, key and file layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from balcao.policy import Policy

# Column name used in partition directory paths.
PARTITION_COLUMN = "part"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a stored table.

    ``partition_by`` is a column or expression; each value gets a directory that can be overwritten independently.
    ``cluster_by`` lists other columns commonly used in filters. ``bookkeeping`` lists optional internal columns of
    ``schema`` that are used by jobs and hidden from readers. ``tiny_partitions`` indicates that each partition holds
    only a few rows regardless of data volume.
    """

    name: str
    comment: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    tiny_partitions: bool = False
    cluster_by: tuple[str, ...] = ()
    bookkeeping: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names visible to readers."""
        return [name for name in self.schema.names if name not in self.bookkeeping]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the schema. Raise ``ValueError`` if a required one is missing."""
        input_columns = set(df.columns)
        if missing_columns := [
            name for name in self.columns if name not in input_columns
        ]:
            raise ValueError(f"rows for {self.name} lack {', '.join(missing_columns)}")
        return df.to(
            StructType([field for field in self.schema if field.name in input_columns])
        )

    def comments(self, policy: Policy) -> dict[str, str]:
        """Return each column's comment, followed by the business thresholds that its values depend on."""
        limits = policy.to_words()
        return {
            field.name: f"{field.metadata['comment']} {field.metadata.get('limits', '').format(**limits)}".rstrip()
            for field in self.schema
        }

    def with_comments(self, df: DataFrame, policy: Policy) -> DataFrame:
        """Attach column comments to a conformed DataFrame so that Spark writes them to the Parquet files.

        The metadata includes the table name. Otherwise the optimizer may remove the alias as redundant, losing the comment.
        """
        metadata = {
            name: {"comment": comment, "table": self.name}
            for name, comment in self.comments(policy).items()
        }
        return df.select(
            *(expr(name).alias(name, metadata=metadata[name]) for name in df.columns)
        )

    def lay_out(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Distribute and sort rows by partition and ``cluster_by``, so filters can skip files and row groups.

        Rebalancing needs no sampling pass and splits a skewed value across as many files as its size requires.
        Set ``gathered`` to skip rebalancing when the rows are already distributed by partition.
        """
        if self.partition_by:
            output_df = df.selectExpr("*", f"{self.partition_by} AS {PARTITION_COLUMN}")
            if self.tiny_partitions:
                # Size-based rebalancing would leave a single task writing all the files sequentially.
                output_df = output_df.repartition(
                    df.sparkSession.sparkContext.defaultParallelism, PARTITION_COLUMN
                )
            elif not gathered:
                output_df = output_df.hint("rebalance", PARTITION_COLUMN)
            return output_df.sortWithinPartitions(PARTITION_COLUMN, *self.cluster_by)
        if self.cluster_by:
            return df.hint("rebalance", *self.cluster_by).sortWithinPartitions(
                *self.cluster_by
            )
        return df


def month_partition_expr(time_column: str) -> str:
    """Return a monthly partition expression, for tables with only a few rows per day."""
    return f"trunc(date({time_column}), 'month')"


def hash_partition_expr(key: str, num_buckets: int = 16) -> str:
    """Return a hash partition expression, for tables that have no date column and are updated by ``key``."""
    return f"pmod(xxhash64({key}), {num_buckets})"
