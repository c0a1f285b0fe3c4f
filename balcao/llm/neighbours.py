"""Approximate cosine k-NN search using inverted lists (IVF) and adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the leading dimensions of two unit vectors give a representative sample of their distance.
Each list is stored in column blocks, and after each block a hypothesis test prunes candidates that are almost certainly
farther than the query's current k-th neighbour. The remaining candidates are rescored exactly on the original vectors.

Neither side is collected or broadcast. Lists are split into cells of bounded size, and queries are shuffled to the
cells they probe in two passes: the nearest few first, to establish a score bound per query, and then the rest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, explode, lit, xxhash64

from balcao.functions.expressions import named
from balcao.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)
from balcao.llm.runtime import ship_library, stored
from balcao.operators.dedupe import keep_first

# Upper limits on the number of vectors used to fit centroids and on the number of centroids each task holds.
FIT_SAMPLE_SIZE = 32_768
MAX_LISTS = 4096
# Number of vectors searched by brute force to tune the probe count or measure recall.
RECALL_SAMPLE_SIZE = 256
TARGET_RECALL = 0.97
VECTORS_PER_CELL = 2048
BLOCK_COLUMNS = 16
# Margin of the hypothesis test. The probability of pruning a true neighbour decays exponentially in its square.
SIGNIFICANCE = 2.1

_PAIRS_PER_BATCH = 1 << 17
_ROUNDING_TOLERANCE = 1e-5
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


class VectorIndex:
    """IVF index over the valid ``vec_id`` and ``embedding`` rows of a DataFrame. Other columns are ignored.

    A row is excluded if its ID is null, or its vector is null, is all zeros, has a null or non-finite component, or
    differs from the most common length. Rows are deduplicated by ID, keeping the vector that sorts first. The same
    rules apply to queries. An index built from empty input returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        fit_sample: int = FIT_SAMPLE_SIZE,
        cell_vectors: int = VECTORS_PER_CELL,
    ) -> None:
        ship_library(vectors.sparkSession)
        valid_df = stored(_filter_valid_vectors(vectors))
        most_common = (
            valid_df.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        self.dimensions, self.count = most_common or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == self.dimensions)

        rng = np.random.default_rng(0)
        self._rotation = np.linalg.qr(
            rng.standard_normal((self.dimensions, self.dimensions))
        )[0].astype(np.float32)
        sample = _l2_normalize(
            self._matrix(_sample_by_hash(valid_df, self.count, fit_sample))
        )
        num_lists = max(1, min(math.isqrt(self.count), MAX_LISTS, len(sample) // 8))
        self._centroids = centroids = _fit_centroids(sample, num_lists)

        @arrow_udf("int")
        def assign_list(values: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(
                    _l2_normalize(_matrix(values, centroids.shape[1])), centroids
                ),
                pa.int32(),
            )

        self.rows = stored(valid_df.withColumn("list", assign_list("vector")))
        self._sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in self.rows.groupBy("list").count().collect():
            self._sizes[list_id] = size
        self._cell_offsets = lengths_to_offsets(-(-self._sizes // cell_vectors))

    def search(
        self, queries: DataFrame, k: int, num_probes: int | None = None
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query never matches the row with its own ID. ``score`` is the cosine similarity in double precision, and ties
        are broken by ascending ID. ``num_probes`` defaults to the estimate from ``probes_for``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        num_probes = num_probes or self.probes_for(k)
        valid_df = stored(
            _filter_valid_vectors(queries).filter(F.size("vector") == self.dimensions)
        )
        first_pass_df = stored(
            _rank_top_k_hits(
                self._scan(
                    valid_df.withColumn("bound", lit(-1.0)), k, num_probes, first=True
                ),
                k,
            )
        )
        bounds_df = first_pass_df.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        second_pass_df = self._scan(
            valid_df.join(bounds_df, "vec_id", "left").fillna({"bound": -1.0}),
            k,
            num_probes,
            first=False,
        )
        return _rank_top_k_hits(
            second_pass_df.unionByName(first_pass_df.drop("rank")), k
        )

    def probes_for(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = RECALL_SAMPLE_SIZE,
    ) -> int:
        """Return the minimum probe count whose recall@k reaches ``target_recall`` on a sample of indexed vectors."""
        queries = _sample_by_hash(self.rows, self.count, sample_size)
        order = np.argsort(
            -_l2_normalize(self._matrix(queries)) @ self._centroids.T,
            axis=1,
            kind="stable",
        )
        probe_ranks = dict(
            zip(queries["vec_id"].to_pylist(), np.argsort(order, axis=1) + 1)
        )
        required_probes = sorted(
            probe_ranks[hit.query_id][hit.list]
            for hit in self._brute_force(queries, k).collect()
        )
        return (
            int(required_probes[math.ceil(target_recall * len(required_probes)) - 1])
            if required_probes
            else 1
        )

    def recall(
        self,
        queries: DataFrame,
        results_df: DataFrame,
        k: int,
        sample_size: int = RECALL_SAMPLE_SIZE,
    ) -> float:
        """Estimate the recall@k of ``results_df`` against a brute-force search for a sample of ``queries``."""
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )
        ground_truth_df = stored(
            self._brute_force(
                _sample_by_hash(valid_df, valid_df.count(), sample_size), k
            )
        )
        total = ground_truth_df.count()
        return (
            results_df.join(
                broadcast(ground_truth_df), ["query_id", "vec_id"], "left_semi"
            ).count()
            / total
            if total
            else 1.0
        )

    def _matrix(self, table: pa.Table) -> np.ndarray:
        return _matrix(table["vector"].combine_chunks(), self.dimensions)

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours and their list IDs for a bounded set of queries, using one full scan."""
        query_ids = queries["vec_id"].to_numpy()
        unit_queries = _l2_normalize(self._matrix(queries), np.float64)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                scores = (
                    unit_queries
                    @ _l2_normalize(
                        _matrix(batch["vector"], unit_queries.shape[1]), np.float64
                    ).T
                ).round(12)
                cutoff = -np.partition(-scores, min(k, len(ids) - 1), axis=1)[
                    :, min(k, len(ids) - 1), None
                ]
                query_idx, row_idx = np.nonzero(
                    (scores >= cutoff) & (query_ids[:, None] != ids)
                )
                top_k = _top_k_indices(
                    query_idx, ids[row_idx], scores[query_idx, row_idx], k
                )
                query_idx = query_idx[top_k]
                row_idx = row_idx[top_k]
                columns = [
                    query_ids[query_idx],
                    ids[row_idx],
                    scores[query_idx, row_idx],
                    batch["list"].take(row_idx),
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])

        return _rank_top_k_hits(
            self.rows.mapInArrow(score_batches, f"{_HITS_SCHEMA}, list int"), k
        )

    def _scan(
        self, queries: DataFrame, k: int, num_probes: int, first: bool
    ) -> DataFrame:
        """Scan each query's nearest few lists if ``first``, otherwise its remaining ones, pruning by its ``bound``."""
        centroids = self._centroids
        sizes = self._sizes
        offsets = self._cell_offsets

        @arrow_udf("array<bigint>")
        def select_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in batches:
                for start in range(0, len(values), 256):
                    unit_queries = _l2_normalize(
                        _matrix(values[start : start + 256], centroids.shape[1]),
                        np.float64,
                    )
                    order = np.argsort(
                        -(unit_queries @ centroids.T).round(9), axis=1, kind="stable"
                    )
                    probe_ranks = np.arange(len(sizes))
                    rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
                    in_first_pass = (probe_ranks <= num_probes // 8) | (
                        rows_before <= k
                    )
                    cell_counts = np.diff(offsets)[order] * (
                        in_first_pass
                        if first
                        else ~in_first_pass & (probe_ranks < num_probes)
                    )
                    cell_ids = concat_ranges(
                        offsets[order].ravel(), cell_counts.ravel()
                    )
                    yield pa.ListArray.from_arrays(
                        lengths_to_offsets(cell_counts.sum(axis=1)), cell_ids
                    )

        offsets_expr = f"array({', '.join(map(str, offsets))})"
        cell_expr = f"{offsets_expr}[list] + pmod(xxhash64(vec_id), {offsets_expr}[list + 1] - {offsets_expr}[list])"
        indexed_df = self.rows.selectExpr(
            "vec_id", "vector", "double(NULL) AS bound", f"{cell_expr} AS cell"
        )
        probes_df = queries.select(
            "vec_id", "vector", "bound", explode(select_cells("vector")).alias("cell")
        )
        # Null bounds sort first, so a task loads a cell's indexed vectors before streaming its queries.
        combined_df = (
            indexed_df.union(probes_df)
            .repartition("cell")
            .sortWithinPartitions("cell", "bound", "vec_id")
        )
        return combined_df.mapInArrow(
            partial(_scan_cells, self._rotation, k), _HITS_SCHEMA
        )


class Cell:
    """In-memory shard of an inverted list, holding the original vectors and column blocks of rotated unit vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> None:
        self.ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._blocks = self._column_blocks(vectors)

    def survivors(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_cosines: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        """Return the query indices, row indices and squared distances of the pairs that pass every pruning test."""
        query_blocks = self._column_blocks(queries)
        dimensions = len(self._rotation)
        query_head = query_blocks[0]
        cell_head = self._blocks[0]
        partial_distance = (
            _squared_norms(query_head)[:, None]
            + _squared_norms(cell_head)
            - 2 * query_head @ cell_head.T
        )
        partial_distance[query_ids[:, None] == self.ids] = np.inf
        max_distance = 2 - 2 * min_cosines
        if len(self.ids) > 2 * k:
            # Compute full distances for the most promising candidates to tighten the bound for the rest.
            seed_idx = np.argpartition(partial_distance, 2 * k - 1, axis=1)[:, : 2 * k]
            full_distance = sum(
                _squared_norms(cell_block[seed_idx] - query_block[:, None])
                for query_block, cell_block in zip(query_blocks, self._blocks)
            )
            max_distance = np.minimum(
                max_distance, np.sort(full_distance, axis=1)[:, k - 1]
            )

        def get_pruning_threshold(scanned_dims: int) -> np.ndarray:
            return (
                max_distance
                * min(
                    1,
                    scanned_dims
                    / dimensions
                    * (1 + SIGNIFICANCE / math.sqrt(scanned_dims)) ** 2,
                )
                + _ROUNDING_TOLERANCE
            )

        scanned_dims = query_head.shape[1]
        query_idx, row_idx = np.nonzero(
            partial_distance <= get_pruning_threshold(scanned_dims)[:, None]
        )
        distance = partial_distance[query_idx, row_idx]
        for query_block, cell_block in zip(query_blocks[1:], self._blocks[1:]):
            distance += _squared_norms(
                query_block.take(query_idx, axis=0) - cell_block.take(row_idx, axis=0)
            )
            scanned_dims += query_block.shape[1]
            keep_idx = np.flatnonzero(
                distance <= get_pruning_threshold(scanned_dims)[query_idx]
            )
            query_idx = query_idx[keep_idx]
            row_idx = row_idx[keep_idx]
            distance = distance[keep_idx]
        return [query_idx, row_idx, distance]

    def hits(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_cosines: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Rescore the unpruned candidates by exact cosine similarity and return the top ``k`` per query."""
        query_idx, row_idx, _ = self.survivors(query_ids, queries, min_cosines, k)
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), 1024):
            chunk = slice(start, start + 1024)
            a = queries[query_idx[chunk]]
            b = self._vectors[row_idx[chunk]]
            scores[chunk] = (a * b).sum(axis=1) / (
                np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            )
        top_k = _top_k_indices(query_idx, self.ids[row_idx], scores, k)
        return pa.record_batch(
            [query_ids[query_idx[top_k]], self.ids[row_idx[top_k]], scores[top_k]],
            ["query_id", "vec_id", "score"],
        )

    def _column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = _l2_normalize(vectors) @ self._rotation
        return [
            rotated[:, start : start + BLOCK_COLUMNS].copy()
            for start in range(0, rotated.shape[1], BLOCK_COLUMNS)
        ]


def _scan_cells(
    rotation: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_batch(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(), _matrix(rows["vector"], len(rotation))

    current_cell_id = None
    vector_batches = []
    cell = None
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        is_query = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
        offsets = run_offsets(cell_ids, is_query).tolist()
        results = []
        for start, stop in zip(offsets, offsets[1:]):
            if cell_ids[start] != current_cell_id:
                current_cell_id = cell_ids[start]
                vector_batches = []
                cell = None
            if not is_query[start]:
                vector_batches.append(batch[start:stop])
                continue
            cell = cell or Cell(
                *unpack_batch(pa.concat_batches(vector_batches)), rotation
            )
            chunk_size = max(1, _PAIRS_PER_BATCH // len(cell.ids))
            for chunk_start in range(start, stop, chunk_size):
                queries = batch[chunk_start : min(chunk_start + chunk_size, stop)]
                results.append(
                    cell.hits(*unpack_batch(queries), queries["bound"].to_numpy(), k)
                )
        if results:
            yield pa.concat_batches(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    typed_df = vectors.select(
        *named(vec_id="bigint(vec_id)", vector="cast(embedding AS array<double>)")
    )
    return keep_first(
        typed_df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
        ),
        ["vec_id"],
        ["vector"],
    )


def _sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect a deterministic sample of at most ``sample_size`` rows, selected by ID hash."""
    sampled_df = df.select("vec_id", "vector").filter(
        f"pmod(xxhash64(vec_id, {sample_size}), {max(row_count, 1)}) < {2 * sample_size}"
    )
    return sampled_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()


def _rank_top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits_df.selectExpr("query_id", rank_expr, "* EXCEPT (query_id)").filter(
        f"rank <= {k}"
    )


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort((ids, -scores, query_idx))
    return order[positions_in_runs(query_idx[order]) < k]


def _fit_centroids(
    sample: np.ndarray, num_lists: int, iterations: int = 10
) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first distinct vectors of the shuffled ``sample``."""
    if not len(sample):
        return np.ones((1, sample.shape[1]), np.float32)
    centroids = np.array(
        list({vector.tobytes(): vector for vector in sample[: 8 * num_lists]}.values())[
            :num_lists
        ]
    )
    for _ in range(iterations):
        assignments = _find_nearest_centroids(sample, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return centroids


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two to preserve cosines and avoid overflow in squares."""
    values = vectors.flatten().to_numpy().reshape(-1, dimensions)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    return (vectors / np.sqrt(_squared_norms(vectors))[:, None]).astype(dtype)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
