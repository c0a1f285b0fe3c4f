"""Single-pass heavy-hitter detection with bounded error and a shuffle size independent of key cardinality."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from balcao.functions.expressions import named
from balcao.storage.scratch import checkpoint_eagerly


def frequent_values(rows: DataFrame, column: str, resolution: int) -> DataFrame:
    """Return the frequent non-null values of ``column``, with ``estimated_rows`` and the exact ``total_rows``, N.

    Estimates never overcount, and undercount by at most N / ``resolution``. Values with at least twice that many rows
    are always returned; values with fewer than N / ``resolution`` never are. This holds for any row order: each task
    keeps a Misra-Gries summary of at most ``resolution`` counters, and merging summaries adds their error bounds.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, row_count = None, 0
        for batch in batches:
            row_count += batch.num_rows
            batch_counters = pa.table(
                {"value": batch.column(0), "weight": pa.repeat(1, batch.num_rows)}
            )
            combined = (
                batch_counters
                if counters is None
                else pa.concat_tables([counters, batch_counters])
            )
            aggregated = combined.group_by("value", use_threads=False).aggregate(
                [("weight", "sum")]
            )
            weights = aggregated["weight_sum"]
            if len(weights) > resolution:
                weights = pc.subtract(weights, weights.sort("descending")[resolution])
            counters = pa.table(
                {"value": aggregated["value"], "weight": weights}
            ).filter(pc.greater(weights, 0))
        if counters is not None:
            yield from counters.to_batches()
            # Emit the task's row count under a null sentinel value.
            yield pa.record_batch(
                {"value": [None], "weight": [row_count]}, schema=counters.schema
            )

    values = rows.selectExpr(column).filter(f"{column} IS NOT NULL")
    summaries = values.mapInArrow(
        summarise_partition,
        f"value {values.schema[0].dataType.simpleString()}, weight bigint",
    )
    estimates = checkpoint_eagerly(
        summaries.groupBy("value").agg(*named(estimated_rows="sum(weight)"))
    )
    total_rows = estimates.filter("value IS NULL").selectExpr("estimated_rows").scalar()
    return (
        estimates.withColumn("total_rows", total_rows)
        .filter(f"value IS NOT NULL AND estimated_rows * {resolution} >= total_rows")
        .withColumnRenamed("value", column)
    )
