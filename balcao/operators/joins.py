"""Equi-joins that choose a strategy from measured sizes and never broadcast an input without checking its size."""

from collections.abc import Sequence
from math import ceil
from statistics import median_low

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from balcao.functions.expressions import create_literal_df, named, quoted, union_all
from balcao.storage.scratch import checkpoint_eagerly

# Fraction of fact rows sampled to detect hot keys, and the number of salts per task's worth of a hot key's rows.
HOT_KEY_SAMPLE = 0.01
SALTS_PER_TASK = 4
# Size of a ``KeyFilter`` in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20
# Upper and lower bounds on the target wide rows per task, and the memory budget for joining and sorting one row.
ROWS_PER_TASK, MIN_ROWS_PER_TASK = 750_000, 50_000
BYTES_PER_ROW = 1024
# Number of keys that can be counted within the memory budget of one wide row.
KEYS_PER_ROW = 3


class KeyFilter:
    """A Bloom filter of the ``key_hash`` values in the column ``hash``. Its size is fixed, so it can be broadcast.

    It has no false negatives, but the false positive rate grows as it fills, so matches need an exact check.
    """

    def __init__(self, hashes: DataFrame) -> None:
        words = hashes.groupBy(*named(_word=self._word("hash"))).agg(
            *named(_bits=f"bit_or({self._mask('hash')})")
        )
        self._words = broadcast(checkpoint_eagerly(words))

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys of ``rows``. It must be probed with columns of the same types."""
        return cls(rows.selectExpr(f"{key_hash(key)} AS hash"))

    def split(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        mask = self._mask(key_hash(key))
        joined = rows.join(
            self._words, expr(f"{self._word(key_hash(key))} = _word"), "left"
        )
        might_contain = f"(_bits & {mask}) <=> {mask}"
        return joined.filter(might_contain).drop("_word", "_bits"), joined.filter(
            f"NOT {might_contain}"
        ).drop("_word", "_bits")

    @classmethod
    def tell_labels(
        cls, rows: DataFrame, labelled_keys: DataFrame, key: str, label: str
    ) -> DataFrame:
        """Add the ``label`` column from ``labelled_keys`` for each row's key, without shuffling ``rows``.

        Labels must be low-cardinality, non-null strings; each gets its own Bloom filter. A key matching only one filter
        gets its exact label, and one matching several gets null. The result is undefined for keys not in the input set.
        """
        labels = sorted(
            value for (value,) in labelled_keys.select(label).distinct().collect()
        )
        if not labels:
            return rows.selectExpr("*", f"string(NULL) AS {label}")
        word = cls._word(key_hash([key]))
        mask = cls._mask(key_hash([key]))
        filter_labels = {
            f"_bits_{index}": quoted(value) for index, value in enumerate(labels)
        }
        filter_aggs = named(
            **{
                bits_column: f"bit_or(if({label} = {literal}, {mask}, 0L))"
                for bits_column, literal in filter_labels.items()
            }
        )
        words = broadcast(
            checkpoint_eagerly(
                labelled_keys.groupBy(*named(_word=word)).agg(*filter_aggs)
            )
        )
        joined = rows.selectExpr("*", f"{mask} AS _mask").join(
            words, expr(f"{word} = _word"), "left"
        )
        match_count = " + ".join(
            f"int(({bits_column} & _mask) = _mask)" for bits_column in filter_labels
        )
        cases = " ".join(
            f"WHEN ({bits_column} & _mask) = _mask THEN {literal}"
            for bits_column, literal in filter_labels.items()
        )
        return joined.selectExpr(
            *rows.columns,
            f"CASE WHEN {match_count} > 1 THEN NULL {cases} END AS {label}",
        )

    @staticmethod
    def _word(hash_expr: str) -> str:
        return f"shiftright({hash_expr}, 12) % {FILTER_WORDS}"

    @staticmethod
    def _mask(hash_expr: str) -> str:
        return f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"


def key_hash(key: Sequence[str]) -> str:
    """Return SQL for a 40-bit key hash, which is cheap to shuffle and rarely collides even with billions of keys."""
    return f"shiftrightunsigned(xxhash64({', '.join(key)}), 24)"


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partition into many tasks, but only if both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. Joining on the key's hash as well as the key ensures this, even when the dimension
    was just aggregated by the key or the result is about to be.
    """
    left_keys = [key] if isinstance(key, str) else list(key)
    right_keys = [f"_other_{name}" for name in left_keys]
    hash_condition = (
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    return _join(facts, dimension, left_keys, "=", how, hash_condition)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` that salts hot keys instead of relying on AQE. Intended for the largest joins.

    If the dimension is too large to broadcast, sampling finds the keys with more than one task's share of the facts.
    Their facts are salted by ``row_id``, and only their dimension rows are replicated, once per salt. Pass ``like`` to
    sample a cheaper DataFrame with the same keys instead of the facts. Sampling never affects the result.
    """
    hot_key_salts = (
        []
        if fits_broadcast(dimension)
        else hot_keys(facts if like is None else like, key)
    )
    if not hot_key_salts:
        return lookup(facts, dimension, key, how)

    # Safe to broadcast: at most one row per shuffle partition.
    salt_counts = broadcast(
        create_literal_df(
            facts.sparkSession, hot_key_salts, "_hot bigint, _salts bigint"
        )
    )

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(salt_counts, expr(f"xxhash64({key}) = _hot"), "left")
        return joined.selectExpr(*rows.columns, f"{salt_expr} AS _salt")

    salted_facts = with_salt(facts, f"pmod(xxhash64({row_id}), coalesce(_salts, 1))")
    salted_dimension = with_salt(
        dimension, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return lookup(salted_facts, salted_dimension, [key, "_salt"], how).drop("_salt")


def colocated_lookups(
    facts: DataFrame, group: str, spread: str, row_id: str, **dimensions: DataFrame
) -> DataFrame:
    """Partition facts by ``group`` and left-join them to ``dimensions``, each passed with its join key as the keyword.

    The facts are shuffled once, before the joins widen them. If a dimension is too large to broadcast, its rows are
    replicated to the tasks that need them, so a hot key costs one row per task. ``group`` is a low-cardinality
    expression, such as a week. Groups too large for one task are split by ``spread``, or by ``row_id`` for hot keys.
    """
    assigned_facts, num_tasks = with_task(facts, group, spread, row_id)
    joined = assigned_facts.repartitionById(num_tasks, "_task")
    for key, dimension in dimensions.items():
        if fits_broadcast(dimension):
            joined = lookup(joined, dimension, key)
        else:
            # A task has no more dimension rows than facts. A shuffle hash join avoids sorting the facts for each join.
            replicated = _replicate_dimension_to_tasks(
                assigned_facts, dimension, key
            ).repartitionById(num_tasks, "_task")
            joined = lookup(joined, replicated.hint("shuffle_hash"), [key, "_task"])
    return joined.drop("_task")


def _replicate_dimension_to_tasks(
    assigned_facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Replicate each dimension row once per ``_task`` that has a fact with its key."""
    tasks_by_key = assigned_facts.groupBy(key).agg(*named(_tasks="collect_set(_task)"))
    return dimension.join(tasks_by_key, key).selectExpr(
        *dimension.columns, "explode(_tasks) AS _task"
    )


def with_task(
    facts: DataFrame, group: str, spread: str, row_id: str
) -> tuple[DataFrame, int]:
    """Return the facts with a ``_task`` partition ID, and the task count. Adjacent groups are packed together."""
    group_counts = facts.groupBy(*named(_group=group)).count()
    sorted_groups = sorted(
        group_counts.selectExpr(
            "string(_group)", "xxhash64(_group)", "count"
        ).collect(),
        key=str,
    )
    cores = facts.sparkSession.sparkContext.defaultParallelism
    task_capacity = min(
        rows_per_task(facts.sparkSession),
        ceil(sum(row_count for *_, row_count in sorted_groups) / cores),
    )
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for _, group_hash, row_count in sorted_groups:
        num_splits = ceil(row_count / task_capacity)
        if row_count > remaining_capacity:
            num_tasks = num_tasks + num_splits
            remaining_capacity = task_capacity
        remaining_capacity -= ceil(row_count / num_splits)
        assignments.append((group_hash, num_tasks - num_splits, num_splits))
    partition_plan = broadcast(
        create_literal_df(
            facts.sparkSession, assignments, "_group bigint, _first int, _pieces int"
        )
    )
    split_hash = f"xxhash64({spread})"
    if any(num_splits > 1 for *_, num_splits in assignments) and (
        hot_key_salts := hot_keys(facts, spread)
    ):
        split_hash = f"if({split_hash} IN ({', '.join(str(hash_value) for hash_value, _ in hot_key_salts)}), xxhash64({row_id}), {split_hash})"
    task_expr = f"int(coalesce(_first + pmod({split_hash}, _pieces), 0)) AS _task"
    joined = facts.join(partition_plan, expr(f"xxhash64({group}) = _group"), "left")
    return joined.selectExpr(*facts.columns, task_expr), max(num_tasks, 1)


def rows_per_task(spark: SparkSession) -> int:
    """Estimate how many wide rows fit in one core's share of Spark-managed executor memory."""
    sc = spark.sparkContext
    memory_sizes = [
        executor.totalOnHeapStorageMemory()
        for executor in sc._jsc.sc().statusTracker().getExecutorInfos()
    ]
    # The list includes the driver, which runs no tasks unless it is the only process.
    memory_per_core = (
        median_low(memory_sizes or [0])
        * max(len(memory_sizes) - 1, 1)
        // sc.defaultParallelism
    )
    return min(ROWS_PER_TASK, max(MIN_ROWS_PER_TASK, memory_per_core // BYTES_PER_ROW))


def hot_keys(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key with more than one shuffle partition's share of the sampled rows."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.selectExpr(f"xxhash64({key}) AS hash").sample(HOT_KEY_SAMPLE, seed=0)
    counts = dict(
        sample.rollup("hash").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return [
        (hash_value, SALTS_PER_TASK * num_partitions * count // total)
        for hash_value, count in counts.items()
        if num_partitions * count > total
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    return _join(left, right, key, "<=>", how)


def with_keys_in(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted`` (a null-safe semi join). Small key sets avoid shuffling ``rows``."""
    keys, candidates, _ = _prepare_key_join(rows, wanted, key)
    return null_safe_join(candidates, keys, key, "left_semi")


def without_keys_in(
    rows: DataFrame, unwanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``unwanted`` (a null-safe anti join)."""
    keys, candidates, unmatched = _prepare_key_join(rows, unwanted, key)
    return union_all([null_safe_join(candidates, keys, key, "left_anti"), *unmatched])


def _prepare_key_join(
    rows: DataFrame, key_source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return the keys of ``key_source``, the candidate ``rows`` to join to them, and any definite non-matches.

    Small key sets are broadcast. AQE would only detect them after starting to shuffle the rows, so key sets that are
    not estimated to be small are checkpointed and measured. For large key sets, only a Bloom filter is broadcast.
    """
    keys = key_source.selectExpr(*key)
    if fits_broadcast(keys):
        return keys, rows, []
    size_observation = Observation()
    keys = checkpoint_eagerly(
        keys.distinct().observe(
            size_observation, expr("sum(octet_length(to_json(struct(*)))) AS bytes")
        )
    )
    if (size_observation.get["bytes"] or 0) <= _get_broadcast_threshold(keys):
        return broadcast(keys), rows, []
    if keys.dtypes != rows.selectExpr(*key).dtypes:
        # Skip the Bloom filter: equal values of different types have different hashes.
        return keys, rows, []
    candidates, unmatched = KeyFilter.of(keys, key).split(rows, key)
    return keys, candidates, [unmatched]


def prune_dimension(dimension: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a dimension too large to broadcast down to the batch's keys, so a small batch never shuffles all of it."""
    return (
        dimension
        if fits_broadcast(dimension)
        else with_keys_in(dimension, batch, [key])
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    equality_op: str,
    how: str,
    *leading_conditions: str,
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        *leading_conditions,
        *(f"{name} {equality_op} {alias}" for name, alias in aliases.items()),
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(rows)
