"""Read-only maps from 64-bit keys to rows of counts, stored as sorted hash arrays in memory-mapped files.

Keys are hashed and sorted. A directory indexed by hash prefix points to buckets of about eight entries, so only the
bits after the prefix are stored as a fingerprint, and a lookup is a short binary search. Most rows are duplicates, so
they are dictionary-encoded with one-byte codes. Codes for rarer rows are found through a second sorted array.
"""

import posixpath
from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from balcao.llm.arrays import extend_hashes, splitmix64, lengths_to_offsets, run_offsets

_RARE_ROW_CODE = 255


def write_hash_array(
    folder: str, keys: np.ndarray, rows: np.ndarray, whole_keys: bool = False
) -> str:
    """Write ``rows``, indexed by unique ``keys``, to a new file in ``folder`` and return its location.

    Unless ``whole_keys`` is set, lookups of missing keys have a false positive rate of about two in a billion.
    Each call writes a uniquely named file, so a retried task never overwrites another attempt's output.
    """
    hashes = splitmix64(keys)
    order = np.argsort(hashes)
    prefix_bits = max(1, (len(keys) // 8).bit_length())
    buckets, fingerprints = _split_hash_bits(
        hashes[order], prefix_bits, np.uint64 if whole_keys else np.uint32
    )
    distinct_rows, codes = _dictionary_encode_rows(rows)
    codes = codes[order]
    sections = {
        "directory": lengths_to_offsets(
            np.bincount(buckets, minlength=1 << prefix_bits)
        ).astype(np.uint32),
        "checks": fingerprints,
        "codes": np.minimum(codes, _RARE_ROW_CODE).astype(np.uint8),
        "rare_entries": np.flatnonzero(codes >= _RARE_ROW_CODE).astype(np.uint32),
        "rare_codes": codes[codes >= _RARE_ROW_CODE].astype(np.uint32),
        "rows": distinct_rows.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(data)], data)
            for name, data in sections.items()
        }
    )
    location = f"{folder}/{uuid4().hex}.arrow"
    if path := _get_local_path(location):
        filesystem = fs.LocalFileSystem()
    else:
        filesystem, path = fs.FileSystem.from_uri(
            location.replace("s3a://", "s3://", 1)
        )
    with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)
    return location


def distribute_files(spark: SparkSession, files: Sequence[str | None]) -> None:
    """Have Spark fetch remote ``files`` once per executor for memory mapping. Locally mounted files are skipped."""
    for location in filter(None, files):
        if not _get_local_path(location):
            spark.sparkContext.addFile(location)


def look_up(
    files: Sequence[str | None], shard_ids: np.ndarray, keys: np.ndarray, width: int
) -> np.ndarray:
    """Return each key's row from its shard file, or ``width`` zeros if missing. A shard without a file is empty."""
    order = np.argsort(shard_ids.astype(np.min_scalar_type(len(files))), kind="stable")
    shard_ids = shard_ids[order]
    hashes = splitmix64(keys[order])
    rows = np.zeros((len(keys), width), np.int64)
    boundaries = run_offsets(shard_ids).tolist()
    for start, stop in zip(boundaries, boundaries[1:]):
        if location := files[shard_ids[start]]:
            rows[start:stop] = _search_file(
                _memory_map_arrays(location), hashes[start:stop], width
            )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return rows.take(inverse_order, axis=0)


def _search_file(
    sections: dict[str, np.ndarray], hashes: np.ndarray, width: int
) -> np.ndarray | int:
    directory = sections["directory"]
    fingerprints = sections["checks"]
    if not len(fingerprints):
        return 0
    buckets, targets = _split_hash_bits(
        hashes, len(directory).bit_length() - 1, fingerprints.dtype
    )
    entry = directory[buckets].astype(np.intp)
    last = directory[buckets + 1].astype(np.intp) - 1
    occupied = entry <= last
    for power in reversed(range(int((last - entry).max(initial=0)).bit_length())):
        probe = np.minimum(entry + (1 << power), last)
        entry += (probe - entry) * (fingerprints[probe] <= targets)
    entry = np.minimum(entry, last)
    codes = (
        sections["codes"][entry] * (occupied & (fingerprints[entry] == targets))
    ).astype(np.intp)
    rare = np.flatnonzero(codes == _RARE_ROW_CODE)
    codes[rare] = sections["rare_codes"][
        np.searchsorted(sections["rare_entries"], entry[rare].astype(np.uint32))
    ]
    return sections["rows"].reshape(-1, width).take(codes, axis=0)


def _split_hash_bits(
    hashes: np.ndarray, prefix_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into its leading ``prefix_bits`` and as many of the following bits as fit in ``dtype``."""
    fingerprints = (
        hashes << np.uint64(prefix_bits) >> np.uint64(64 - 8 * np.dtype(dtype).itemsize)
    )
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64), fingerprints.astype(
        dtype
    )


def _dictionary_encode_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary (a zero row, then distinct rows by descending frequency) and each row's index in it."""
    hashes = rows[:, 0]
    for column in rows.T[1:]:
        hashes = extend_hashes(hashes, column)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    frequency = np.bincount(codes)
    row_indices = np.empty(len(frequency), np.intp)
    row_indices[codes] = np.arange(len(codes))
    order = np.argsort(-frequency, kind="stable")
    return (
        np.vstack([np.zeros(rows.shape[1], np.int64), rows[row_indices[order]]]),
        np.argsort(order)[codes] + 1,
    )


def _get_local_path(location: str) -> str | None:
    parts = urlsplit(location)
    return parts.path if parts.scheme in ("", "file") else None


@lru_cache(maxsize=16_384)
def _memory_map_arrays(location: str) -> dict[str, np.ndarray]:
    """Return memory-mapped views of a file's arrays. Workers on a host share the pages, which the OS may evict."""
    path = _get_local_path(location) or SparkFiles.get(posixpath.basename(location))
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
