"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list, a permutation of the slots in a prime-sized lookup table. Shards claim their next free
slot round-robin, so slot counts differ by at most one, and adding or removing a shard moves little more than that
shard's rows. Assignment is a single lookup in the broadcast table, so rows are never shuffled or sent to Python.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped regardless of data volume.
MAX_TABLE_SIZE = 2_000_003


def shard_names(num_shards: int) -> list[str]:
    """Return ``num_shards`` shard names. Increasing the count preserves existing names, and so most of their rows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_slot_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The result depends only on the set of ``shards`` and on ``size``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, and there must be at least one")
    if not max(len(shards), 2) <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime between the number of shards and {MAX_TABLE_SIZE}"
        )

    # The size is prime, so any stride visits every slot exactly once.
    probe_start = {shard: _hash_shard_name(shard, b"offset") % size for shard in shards}
    stride = {
        shard: _hash_shard_name(shard, b"stride") % (size - 1) + 1 for shard in shards
    }
    slot_table = [None] * size
    for shard in islice(cycle(sorted(shards)), size):
        slot = probe_start[shard]
        while slot_table[slot] is not None:
            slot = (slot + stride[shard]) % size
        slot_table[slot], probe_start[shard] = shard, slot
    return slot_table


def build_lookup_df(
    spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the lookup table as a DataFrame with one (``slot``, ``shard``) row per slot."""
    index_by_shard = {shard: str(index) for index, shard in enumerate(shards)}
    shard_indices_csv = lit(
        ",".join(index_by_shard[shard] for shard in build_slot_table(shards, size))
    )
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(split(shard_indices_csv, ","))
    )
    return slots_df.select(
        col("pos").alias("slot"),
        lit(list(shards))[col("col").cast("int")].alias("shard"),
    )


def assign_shards(
    df: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and the ``shard`` assigned to that slot.

    All rows are preserved. Rows with equal keys go to the same shard, and null is a valid key. Nulls and value lengths
    in other columns have no effect. Existing ``slot`` or ``shard`` columns are replaced, and an empty input returns an
    empty result.
    """
    lookup_df = broadcast(build_lookup_df(df.sparkSession, shards, size))
    passthrough_cols = [
        df[f"`{name}`"] for name in df.columns if name.lower() not in lookup_df.columns
    ]
    assigned_df = df.join(
        lookup_df, pmod(xxhash64(df[key]), lit(size)) == lookup_df["slot"]
    )
    return assigned_df.select(*passthrough_cols, lookup_df["slot"], lookup_df["shard"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not exist. Large shards are split across tasks."""
    assigned_df = assign_shards(df, shards, key, size).drop("slot")
    assigned_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def _hash_shard_name(shard: str, personalization: bytes) -> int:
    return int.from_bytes(
        hashlib.blake2b(shard.encode(), digest_size=8, person=personalization).digest()
    )
