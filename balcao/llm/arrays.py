"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences once ``items`` are appended to them."""
    return splitmix64(hashes) ^ items.view(np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the segment that each element lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all ``columns``."""
    edges = np.ones(len(columns[0]) + 1, dtype=bool)
    edges[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Each row's place in its run of equal rows, from 0."""
    lengths = np.diff(run_offsets(*columns))
    return concat_ranges(np.zeros_like(lengths), lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values end to end, and their offsets. Null counts as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_chunk_slices(
    values: pa.Array, size: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Cut texts into slices of about ``size`` bytes, which bounds working memory. No text is split."""
    ends = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(ends, ends[start] + size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def groups(batches: Iterable[pa.RecordBatch], *key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer columns ``key`` into one batch per key."""
    held, held_key = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in key]
        edges = run_offsets(*columns).tolist()
        for start, stop in zip(edges, edges[1:]):
            this_key = [column[start] for column in columns]
            if held and this_key != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch[start:stop])
            held_key = this_key
    if held:
        yield pa.concat_batches(held)
