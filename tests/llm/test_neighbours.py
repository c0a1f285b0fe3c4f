"""Test the vector index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from balcao.functions.expressions import create_literal_df
from balcao.llm.neighbours import Cell, VectorIndex
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "0 AS vector", "0 AS list")


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_recall_is_at_least_90_percent_and_scores_are_exact(
    spark, executed_plans, spread
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3000, 72))
        + spread * rng.standard_normal((20, 72))[np.arange(3000) % 20]
    )
    vectors *= rng.random((3000, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist())).repartition(3)
    queries_df = vectors_df.filter("vec_id % 21 = 0")
    with executed_plans.all_scalable(spark):
        index = VectorIndex(vectors_df, fit_sample=1000, cell_vectors=40)
        result_df = index.search(queries_df, 5)
        neighbours = result_df.collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    recall = sum(
        row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in neighbours
    ) / (5 * 143)
    assert len(neighbours) == 5 * 143
    assert 0.9 <= recall == index.recall(queries_df, result_df, 5)
    assert [row.score for row in neighbours] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in neighbours], abs=1e-14
    )
    assert not spread or index.probes_for(5) < 10


def test_cell_scan_prunes_only_distant_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((500, 128))
    vectors[:5] = vectors[5] + 0.2 * rng.standard_normal((5, 128))
    cell = Cell(
        np.arange(500), vectors, np.linalg.qr(rng.standard_normal((128, 128)))[0]
    )
    assert cell.survivors(np.array([5]), vectors[5:6], np.array([0.9]), 5)[
        1
    ].tolist() == [0, 1, 2, 3, 4]


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1e200, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e-200, 0.0]),
        (1, [-3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)],
    )


def test_search_returns_smallest_ids_when_duplicates_span_multiple_cells(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, [1.0, 2.0, 3.0] if vec_id % 3 else [1.0, -vec_id, 0.0])
            for vec_id in range(600)
        ],
    )
    result_df = VectorIndex(vectors_df, cell_vectors=32).search(
        vectors_df.filter("vec_id = 2"), 3
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 1), (2, 4), (3, 5)]


def test_empty_index_returns_no_results(spark):
    assert (
        collect_sorted_rows(
            VectorIndex(make_vectors_df(spark, [])).search(
                make_vectors_df(spark, [(1, [1.0])]), 5
            )
        )
        == []
    )
