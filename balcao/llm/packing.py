"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are hash-partitioned
into pools and sorted by descending length. A task streams through each pool, assigning every chunk to the open sequence
with the tightest fit. Only chunk lengths are sent to Python; the tokens stay in Spark-managed memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, desc, expr, lit, rpad

from balcao.llm.runtime import ship_library
from balcao.llm.token_ids import TOKEN_ID_DTYPE, encode_with_library

SEQUENCE_LENGTH = 2048
# Large enough for efficient packing. Larger pools give negligible improvement.
DOCUMENTS_PER_POOL = 4096


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_documents: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``eos_id``, and ``pack`` the result.

    A null or empty text becomes the single token ``eos_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ids = concat(
        encode_with_library("text", tokenizer_path),
        lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes()),
    )
    pools = max(1, math.ceil(documents_df.count() / pool_documents))
    return pack(documents_df.select("doc_id", ids.alias("ids")), pools, sequence_length)


def pack(
    tokenized_df: DataFrame, pools: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents (``doc_id``, binary ``ids``) and return one row per chunk. Each token is in exactly one chunk.

    Each row holds the chunk's ``doc_id``, its ``start`` within the document's ``doc_tokens``, its ``length`` and
    ``ids``, and its ``offset`` in the sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Ties on length are broken by ``doc_id``, so the result is independent of input order and partitioning. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Rows without ids and empty inputs produce no chunks.
    Other columns are ignored.
    """
    if sequence_length < 1 or pools < 1:
        raise ValueError("sequence_length and pools must be positive")
    ship_library(tokenized_df.sparkSession)
    id_bytes = TOKEN_ID_DTYPE.itemsize
    num_tokens = f"bigint(octet_length(ids)) DIV {id_bytes}"
    chunk_expr = f"named_struct('start', start, 'ids', substring(ids, int(start * {id_bytes} + 1), {sequence_length * id_bytes}))"
    split_expr = f"transform(sequence(0L, {num_tokens} - 1, {sequence_length}L), start -> {chunk_expr})"
    chunks_df = tokenized_df.selectExpr(
        "doc_id",
        f"{num_tokens} AS doc_tokens",
        f"inline(if({num_tokens} > 0, {split_expr}, NULL))",
    )
    pool_expr = f"pmod(xxhash64(doc_id, start, ids), {pools}) AS pool"
    pooled_df = chunks_df.selectExpr(
        "doc_id", "start", f"{num_tokens} AS length", "ids", "doc_tokens", pool_expr
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_pool, sequences = None, None
        for pool_ids, lengths in batches:
            sequence_ids, offsets = [], []
            for pool_id, length in zip(pool_ids.to_pylist(), lengths.to_pylist()):
                if pool_id != current_pool:
                    current_pool = pool_id
                    sequences = OpenSequences(sequence_length)
                sequence_index, offset = sequences.add(length)
                sequence_ids.append(sequence_index * pools + pool_id)
                offsets.append(offset)
            assignments = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    sorted_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", desc("length"), "doc_id", "start", "ids"
    )
    assigned_df = sorted_df.withColumn(
        "place", assign_sequences.asNondeterministic()("pool", "length")
    )
    # Each assignment depends on the preceding chunks. A generator over all columns blocks predicate pushdown.
    fields = ", ".join(
        [*pooled_df.drop("pool").columns, "place.sequence_id", "place.offset"]
    )
    return assigned_df.selectExpr(f"inline(array(struct({fields})))")


def build_padded_sequences(
    chunks_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one training row per ``sequence_id``, with padded ``ids`` and ``piece_lengths`` for attention masks."""
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, length, ids))) AS parts")
    )
    concatenated_ids = expr(
        "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    )
    padded_ids = rpad(
        concatenated_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("parts.length").alias("piece_lengths"),
    )


class OpenSequences:
    """Tracks a pool's partially filled sequences in a segment tree indexed by remaining capacity.

    Leaf ``r`` holds ``r`` if any sequence has exactly that capacity left. Internal nodes hold the max of their children.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def add(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting sequence, or a new one. Return the sequence index and the chunk's offset."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
