"""Aggregate counts over billions of 64-bit keys.

Most n-grams occur once, so map-side aggregation still leaves nearly one row per token, and shuffling a row costs several
times its payload. Instead, each task sends its partial counts to each shard as one compressed columnar block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balcao.llm.arrays import extend_hashes, run_offsets

PARTIAL_COUNTS_SCHEMA = "shard int, parcel binary"

_MAX_BUFFERED_ENTRIES = 1 << 20


class Tally:
    """Counts by key. ``items`` (the keys) and ``counts`` are lists of equal-length integer columns."""

    def __init__(
        self, items: Iterable[np.ndarray], counts: Iterable[np.ndarray]
    ) -> None:
        self.items = [column.view(np.int64) for column in items]
        self.counts = [column.astype(np.int64, copy=False) for column in counts]

    def __len__(self) -> int:
        return len(self.items[0])

    def __getitem__(self, indexer: np.ndarray) -> "Tally":
        return Tally(
            (column[indexer] for column in self.items),
            (column[indexer] for column in self.counts),
        )

    @classmethod
    def joined(cls, tallies: list["Tally"]) -> "Tally":
        """Concatenate ``tallies`` without aggregating."""
        items = zip(*(tally.items for tally in tallies))
        counts = zip(*(tally.counts for tally in tallies))
        return cls(map(np.concatenate, items), map(np.concatenate, counts))

    @classmethod
    def total(cls, tallies: Iterable["Tally"]) -> "Tally":
        """Sum one or more tallies, using memory proportional to the number of distinct keys."""
        buffer, num_pending = [], 0
        for tally in tallies:
            buffer.append(tally)
            num_pending += len(tally)
            if num_pending > max(_MAX_BUFFERED_ENTRIES, len(buffer[0])):
                buffer = [cls.joined(buffer).summed()]
                num_pending = 0
        return cls.joined(buffer).summed()

    def summed(self) -> "Tally":
        """Sum the counts for each distinct key. Single-column keys are returned in ascending order."""
        keys = self.items[0]
        for column in self.items[1:]:
            keys = extend_hashes(keys, column)
        order = np.argsort(keys)
        group_offsets = run_offsets(keys[order])
        unique_indices = order[group_offsets[:-1]]
        group_ends = group_offsets[1:] - 1
        sums = (
            np.diff(np.cumsum(column[order])[group_ends], prepend=0)
            for column in self.counts
        )
        return Tally((column[unique_indices] for column in self.items), sums)

    def parcels(
        self, shard_ids: np.ndarray, together: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Serialize the entries into one block per shard. Clustering by the ``together`` column improves compression."""
        order = (
            np.arange(len(self))
            if together is None
            else np.argsort(together.astype(np.uint16), kind="stable")
        )
        order = order[
            np.argsort(
                shard_ids[order].astype(np.min_scalar_type(shard_ids.max(initial=0))),
                kind="stable",
            )
        ]
        columns = np.stack([column[order] for column in (*self.items, *self.counts)])
        shard_ids = shard_ids[order]
        offsets = run_offsets(shard_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            _serialize_columns(columns[:, start:stop], len(self.items), compressor)
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]].astype(np.int32),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )


def reduce_shards(
    partial_counts_df: DataFrame,
    num_shards: int,
    finalize: Callable[[int, Tally], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Shuffle partial counts by shard, sum them, and return the rows that ``finalize`` produces for each shard."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["parcel"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            total = Tally.total(
                _deserialize_tally(block.as_py()) for _, block in shard_rows
            )
            yield pa.RecordBatch.from_pylist(list(finalize(shard, total)), arrow_schema)

    num_partitions = min(
        num_shards,
        int(partial_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        partial_counts_df.repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(aggregate_partition, schema)
    )


def _serialize_columns(
    columns: np.ndarray, num_key_columns: int, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize a header of column counts and byte widths, followed by the columns as compressed byte planes."""
    widths = [
        max(1, (max_value.bit_length() + 7) // 8)
        for max_value in columns.view(np.uint64).max(axis=1).tolist()
    ]
    planes = (
        column.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for column, width in zip(columns, widths)
    )
    return bytes([len(columns), num_key_columns, *widths]) + compressor.compress(
        b"".join(planes)
    )


def _deserialize_tally(block: bytes) -> Tally:
    num_columns, num_key_columns = block[:2]
    widths = block[2 : 2 + num_columns]
    planes = np.frombuffer(
        zstandard.decompress(block[2 + num_columns :]), np.uint8
    ).reshape(sum(widths), -1)
    data = np.zeros((num_columns, planes.shape[1], 8), np.uint8)
    plane_positions = [
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    ]
    for (column, byte), plane in zip(plane_positions, planes):
        data[column, :, byte] = plane
    columns = data.view(np.int64)[:, :, 0]
    return Tally(columns[:num_key_columns], columns[num_key_columns:])
