"""Shared support for streaming jobs: checkpointing, keyed state and idempotent micro-batches.

These jobs must process arbitrarily late records, so they set no watermark. Spark's state store holds the count or
selected record for each key and emits the keys updated by each batch. Those rows are upserted into their partitions,
so replaying a batch is safe. A full export has too many sales for the state store, so any state a job needs for them
is kept in a table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from balcao.functions.expressions import create_literal_df, named
from balcao.operators.joins import prune_dimension, salted_lookup
from balcao.plans.views import ExportViews
from balcao.sources.exports import Source
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly, materialise
from balcao.storage.spec import TableSpec

# Columns that sort feed records by arrival.
ARRIVAL_ORDER = ("received_at", "record_id")


class RunningJob:
    """A handle to the streaming queries of one job."""

    def __init__(self, queries: Sequence[StreamingQuery]) -> None:
        self.queries = queries

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints."""
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that stream from ``sources`` and store their tables and checkpoints in ``namespace``.

    ``export_views`` provides the tables from the last full load, which are read as of the job's start.
    """

    name: str
    sources: tuple[Source, ...]

    def __init__(self, namespace: Namespace, export_views: ExportViews) -> None:
        self.namespace = namespace
        self.loaded = export_views

    def start(
        self,
        landing_dir: str,
        *,
        every: str | None = None,
        max_files: int | None = None,
    ) -> RunningJob:
        """Start or resume the job, triggering at interval ``every`` (e.g. '1 minute') or, if unset, until caught up."""
        spark = self.session()
        streams = [
            source.stream(spark, landing_dir, max_files) for source in self.sources
        ]
        writers = {self.name: self.writer(*streams)}
        for spec, side_output_df in self.set_aside(*streams).items():
            writers[spec.name] = self._appending(spec, side_output_df)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = f"{self.namespace.location}/_progress"
        configured_writers = (
            writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
            for name, writer in writers.items()
        )
        return RunningJob(
            [writer.trigger(**trigger).start() for writer in configured_writers]
        )

    def session(self) -> SparkSession:
        """Return the SparkSession that runs the streaming queries."""
        return self.namespace.spark

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the job's main output."""

    def set_aside(self, *streams: DataFrame) -> dict[TableSpec, DataFrame]:
        """Return the stateless side outputs, keyed by target table spec."""
        return {}

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def on_update(
        self, aggregate_df: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> DataStreamWriter:
        """Build a writer that calls ``write_batch`` with the aggregate rows updated by each micro-batch."""

        def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
            # AQE is disabled in a stateful stream's session. The union moves the batch into the job's own session.
            write_batch(
                create_literal_df(self.namespace.spark, [], updates_df.schema).union(
                    checkpoint_eagerly(updates_df)
                )
            )

        return aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)

    def on_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> DataStreamWriter:
        """Build a writer that passes each stateless micro-batch to ``write_batch``, materialised in the job's session."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            write_batch(
                materialise(
                    create_literal_df(self.namespace.spark, [], batch_df.schema).union(
                        batch_df
                    )
                )
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def _appending(self, spec: TableSpec, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.namespace.table(spec).rewrite(
                batch_df.select(*ARRIVAL_ORDER), batch_df
            )

        return stream_df.writeStream.foreachBatch(process_batch)


class CatalogJob(StreamJob):
    """Base class for jobs that enrich records with the product catalog from the last full load."""

    def __init__(self, namespace: Namespace, export_views: ExportViews) -> None:
        super().__init__(namespace, export_views)
        self._products = export_views.reusable(
            export_views.products.selectExpr(
                "product_id", "current_price", "created_at"
            )
        )

    def catalog_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the list price and listing time for at least the products in ``batch_df``."""
        return prune_dimension(self._products, batch_df, "product_id")

    def with_catalog(self, stream_df: DataFrame, row_id: str) -> DataFrame:
        """Join list price and listing time onto a stream, salting product keys that were skewed in the last load."""
        return salted_lookup(
            stream_df, self._products, "product_id", row_id, like=self.loaded.sale_keys
        )


def select_record_per_sale(
    sales_df: DataFrame, agg_func: str, order_by: Sequence[str], date_expr: str
) -> DataFrame:
    """Deduplicate by ``sale_id``, keeping the min or max record (``agg_func``) according to ``order_by``.

    The ``dates`` column collects every ``date_expr`` value seen for the sale. A previously selected record can only be
    in those partitions, so no others need to be scanned.
    """
    struct_fields = ", ".join(
        dict.fromkeys([*order_by, *sales_df.drop("sale_id").columns])
    )
    state_df = sales_df.groupBy("sale_id").agg(
        *named(
            winner=f"{agg_func}(struct({struct_fields}))",
            dates=f"collect_set({date_expr})",
        )
    )
    return state_df.selectExpr("sale_id", "winner.*", "dates")


def get_candidate_partitions(deduplicated_df: DataFrame, date_column: str) -> DataFrame:
    """Return each ``sale_id`` from ``select_record_per_sale`` with every date partition that may contain it."""
    return deduplicated_df.selectExpr("sale_id", f"explode(dates) AS {date_column}")
