import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.corpora import with_conflicting_columns
from tests.support import connect
from txnrisk.llm.jobs import nearest_embeddings
from txnrisk.llm.kernels.collisions import CollisionIndex
from txnrisk.llm.nearest import nearest_by_inner_product
from txnrisk.schemas import DOUBLE, LONG, build_schema
from txnrisk.sources.tables import create_local_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))
        )
    )


def recall(rows, points: np.ndarray, k: int) -> float:
    """Return recall@k against brute-force search, after asserting that scores are exact and correctly ranked."""
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-9
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row[:2] for row in sorted(rows)] == [
        (q, r + 1) for q in range(0, len(points), 20) for r in range(k)
    ]
    return np.mean(
        [
            scores[row.query_id, row.vec_id] >= np.sort(scores[row.query_id])[-k]
            for row in rows
        ]
    )


def test_recall_with_unequal_norms_across_multiple_blocks(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.7, (1500, 1))
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    neighbors_df = nearest_by_inner_product(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        block_rows=400,
        batch_rows=30,
    )
    assert recall(neighbors_df.collect(), points, 10) >= 0.95


def test_job_recall(spark, large_dir):
    points = np.array(
        connect(large_dir)
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )[:, 0]
    assert recall(nearest_embeddings(spark, large_dir).collect(), points, 20) >= 0.95


def test_search_verifies_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.2 * rng.standard_normal((4000, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    ids, _, num_verified = CollisionIndex(np.arange(4000), points, 48, 0.05, 1).search(
        0, points[0], 10
    )
    assert ids.max() < 40 and num_verified < 100


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid_rows = [
        *enumerate(
            [None, [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0], []], 1
        ),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [-2.0, 1.0]),
        (8, [3.0]),
        (9, [-1.0]),
    ]
    vectors_df = embeddings(
        spark,
        invalid_rows + valid_rows + [(vec_id, [2.0, 5.0]) for vec_id in (12, 10, 11)],
    )
    neighbors_df = nearest_by_inner_product(
        vectors_df, vectors_df.filter("vec_id <= 8 AND vec_id != 7"), 20, block_rows=2
    )
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 10, 2),
        (0, 2, 11, 2),
        (0, 3, 12, 2),
        (0, 4, 7, -2),
        (8, 1, 9, -3),
    ]
    assert nearest_by_inner_product(vectors_df.limit(0), vectors_df, 3).count() == 0


def test_duplicate_vectors_return_smallest_ids(spark):
    vectors_df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)])
    neighbors_df = nearest_by_inner_product(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, block_rows=100
    )
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == [0, 2, 3]


@pytest.mark.parametrize("count", [255, 256, 700])
def test_rank_based_collision_counts_match_distance_based_counts(count):
    points = np.random.default_rng(3).standard_normal((count, 8))
    points /= np.linalg.norm(points, axis=1)[:, None]
    projected = np.random.default_rng(1).standard_normal((48, 9))[:, :-1] @ points.T
    index = CollisionIndex(np.arange(count), points, 48, 0.05, 1)
    for radius in (0.25, 1.0, np.inf):
        expected = (np.abs(projected - projected[:, :1]) < radius).sum(axis=0)
        assert index.collisions(projected[:, 0], radius).tolist() == expected.tolist()
