"""Deduplication by key, within a DataFrame or incrementally against stored rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from balcao.functions.expressions import union_all
from balcao.operators.joins import (
    KEYS_PER_ROW,
    KeyFilter,
    hot_keys,
    key_hash,
    rows_per_task,
)


def keep_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order_by`` order. Null is treated as a regular key value.

    Spark also applies the one-row-per-key limit before the shuffle, so a hot key is shuffled once per input split
    rather than once per duplicate.
    """
    return (
        _with_row_number(_with_key_hash(rows, key), key, order_by)
        .filter("_place = 1")
        .drop("_place", "_hash")
    )


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of all duplicate keys, shuffling only the key hashes."""
    return KeyFilter(
        count_row_occurrences(rows.selectExpr(f"{key_hash(key)} AS hash")).filter(
            "count > 1"
        )
    )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``. Intended for narrow, mostly unique rows that are cheap to rescan.

    On large inputs, map-side aggregation saves little and spills to disk. The small compressed shuffle size then
    yields a few large tasks that spill again. To avoid this, rows are first repartitioned into enough tasks to
    aggregate in memory. Only hot keys are aggregated map-side.
    """
    spark, columns = rows.sparkSession, rows.columns
    num_tasks = ceil(rows.count() / (KEYS_PER_ROW * rows_per_task(spark)))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows.groupBy(*columns).count()
    hot_hashes = ", ".join(
        str(hash_value) for hash_value, _ in hot_keys(rows, ", ".join(columns))
    )
    is_hot = (
        f"xxhash64({', '.join(columns)}) IN ({hot_hashes})" if hot_hashes else "false"
    )
    subsets = rows.filter(f"NOT {is_hot}").repartition(
        num_tasks, *columns
    ), rows.filter(is_hot)
    return union_all(subset.groupBy(*columns).count() for subset in subsets)


def get_rows_to_upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row per key if it is new or sorts before the stored row; ties keep the stored row.

    ``stored`` must have one row per key and needs only the ``key`` and ``order_by`` columns. The result has the columns
    of ``incoming`` plus a ``previous`` struct holding the replaced row (null for a new key). Upserting it produces the
    same table regardless of batch boundaries or arrival order.
    """
    existing = stored.selectExpr("*", "false AS _incoming")
    combined = incoming.selectExpr("*", "true AS _incoming").unionByName(
        existing, allowMissingColumns=True
    )
    # Two rows per key are enough: the stored row, if any, and the top-ranked incoming row.
    candidates = (
        _with_row_number(_with_key_hash(combined, key), key, ["_incoming", *order_by])
        .filter("_place <= 2")
        .drop("_place")
    )
    precedence = [*order_by, "_incoming"]
    previous_expr = f"lead(if(_incoming, NULL, struct({', '.join(stored.columns)}))) {_key_window_clause(key, precedence)} AS previous"
    upserts = _with_row_number(candidates, key, precedence, previous_expr).filter(
        "_place = 1 AND _incoming"
    )
    return upserts.selectExpr(*incoming.columns, "previous")


def _with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``_hash`` for use as the leading sort column, since IDs share a prefix and are slow to compare."""
    return rows.selectExpr("*", f"xxhash64({', '.join(key)}) AS _hash")


def _key_window_clause(key: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY _hash, {', '.join(key)} ORDER BY {', '.join(order_by)})"


def _with_row_number(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_exprs: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"row_number() {_key_window_clause(key, order_by)} AS _place", *extra_exprs
    )
