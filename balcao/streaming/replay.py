"""Replay recorded data through a streaming job, for backfills or testing."""

from functools import partial

from pyspark.sql import DataFrame

from balcao.functions.calendar import to_zoned_timestamp
from balcao.session import run_concurrently
from balcao.storage.scratch import scratch_folder
from balcao.streaming.job import StreamJob


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split all rows, unchanged, into batches by equal intervals of ``received_at``, or by hash if that column is absent."""
    if "received_at" not in df.columns:
        return [
            df.filter(f"pmod(xxhash64(*), {num_batches}) = {index}")
            for index in range(num_batches)
        ]
    epoch_expr = f"unix_seconds({to_zoned_timestamp('received_at')})"
    start, end = df.selectExpr(
        f"coalesce(min({epoch_expr}), 0)", f"coalesce(max({epoch_expr}), 0)"
    ).first()
    return [
        df.filter(
            f"({epoch_expr} - ({start})) * {num_batches} DIV {end - start + 1} = {index}"
        )
        for index in range(num_batches)
    ]


def replay(job: StreamJob, folder: str, runs: int = 2) -> DataFrame:
    """Copy the data in ``folder`` to a landing directory in batches, rerun the job after each, and return its result."""
    spark = job.namespace.spark
    landing_dir = scratch_folder(spark)
    for batches in zip(
        *(
            split_into_batches(source.read(spark, folder), runs)
            for source in job.sources
        ),
        strict=True,
    ):
        writes = (
            partial(
                batch.write.mode("append").parquet, f"{landing_dir}/{source.file_name}"
            )
            for source, batch in zip(job.sources, batches, strict=True)
        )
        run_concurrently(spark, *writes)
        job.start(landing_dir).wait()
    return job.result()
