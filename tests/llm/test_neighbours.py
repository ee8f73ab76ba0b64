import math

import numpy as np
import pytest

from casewatch.llm.kdtree import KdTree
from casewatch.llm.neighbours import (
    SearchConfig,
    ShardIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from casewatch.llm.queries import embedding_neighbours
from casewatch.llm.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.metrics import bytes_shuffled

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors: dict, query_ids, k):
    """Return recall@k against brute force, asserting that each query has k rows ranked by exact score."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(vector * vectors[query_id])[-1]
            for vec_id, vector in vectors.items()
        }
        exact_ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        ids = {row.vec_id for row in query_rows}
        ranked = [vec_id for vec_id in exact_ranking if vec_id in ids]
        assert [row[1:] for row in query_rows] == [
            (rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(ranked, 1)
        ]
        assert len(query_rows) == k
        hits += len(ids.intersection(exact_ranking[:k]))
    return hits / k / len(query_ids)


def generate_unit_vectors(count, dim):
    vectors = np.random.default_rng(3).standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("count", [1, 2, 128, 129, 3_000])
def test_kdtree_yields_each_point_once_in_distance_order(count):
    points = np.random.default_rng(count).standard_normal((count, 3)).round(1)
    target = np.array([0.3, -1.0, 0.0])
    order = np.concatenate([batch for batch, _ in KdTree(points).nearest_first(target)])
    assert sorted(order) == list(range(count))
    assert (np.diff(((points[order] - target) ** 2).sum(axis=1)) > -1e-12).all()


@pytest.mark.parametrize("spacing", [1_000, 7], ids=["few wanted", "many wanted"])
@pytest.mark.parametrize("decimals", [12, 0], ids=["distinct points", "copies"])
def test_kdtree_filter_keeps_matching_points_in_original_batches(spacing, decimals):
    tree = KdTree(np.random.default_rng(2).standard_normal((5_000, 6)).round(decimals))
    target = np.full(6, 0.3)
    expected = [
        (batch[batch % spacing == 0].tolist(), min_dist)
        for batch, min_dist in tree.nearest_first(target)
    ]
    filtered = tree.nearest_first(
        target, lambda points, _: (points < 0, points % spacing == 0)
    )
    assert [(batch.tolist(), min_dist) for batch, min_dist in filtered] == [
        (batch, min_dist) for batch, min_dist in expected if batch
    ]


def test_chi_square_quantiles_match_reference_values():
    assert [round(chi_square_quantile(0.95, dof), 3) for dof in (1, 6, 12)] == [
        3.841,
        12.592,
        21.026,
    ]


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 50, axis=0
    ) + 0.1 * rng.standard_normal((5_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _, num_verified = ShardIndex(np.arange(5_000), vectors, SearchConfig()).best(
        vectors[0], 10, 0
    )
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:11].tolist()
    assert num_verified < 250


def test_batch_search_verifies_few_vectors_when_traversing_most_of_shard():
    ids = np.arange(10_000)
    vectors = generate_unit_vectors(10_000, 48)
    index = ShardIndex(ids, vectors, SearchConfig())
    assert (
        np.mean(
            [index.best(vectors[query_id], 10, query_id)[2] for query_id in ids[:40]]
        )
        > 4_000
    )
    assert (
        np.mean(
            [
                num_verified
                for *_, num_verified in index.best_of_each(vectors[:40], 10, ids[:40])
            ]
        )
        < 400
    )


@pytest.mark.parametrize("k", [1, 10, 5_000])
@pytest.mark.parametrize(
    "alter",
    [
        pytest.param(lambda rows: rows, id="even"),
        pytest.param(lambda rows: rows[np.arange(len(rows)) // 3], id="each thrice"),
        pytest.param(
            lambda rows: np.where(np.arange(len(rows))[:, None] % 4, rows, rows[0]),
            id="one very common",
        ),
        pytest.param(lambda rows: rows[0] + 1e-15 * rows, id="apart by rounding"),
        pytest.param(np.sign, id="tied scores"),
        pytest.param(
            lambda rows: rows * np.geomspace(1e-3, 1e3, len(rows))[:, None],
            id="unequal norms",
        ),
        pytest.param(lambda rows: rows * 1e-161, id="scores vanish"),
        pytest.param(lambda rows: rows * 2e154, id="scores overflow"),
    ],
)
def test_batch_search_with_score_estimates_matches_single_query_search(alter, k):
    ids = np.arange(3_000)
    vectors = alter(generate_unit_vectors(3_000, 24))
    # At this confidence, most searches terminate early and miss at least one true neighbour.
    index = ShardIndex(ids, vectors, SearchConfig(confidence=0.5))
    with np.errstate(over="ignore", invalid="ignore"):
        batch_results = index.best_of_each(vectors[:50], k, ids[:50])
        for query_id, result in zip(ids[:50], batch_results, strict=True):
            np.testing.assert_equal(
                result[:2], index.best(vectors[query_id], k, query_id)[:2]
            )


def test_recall_across_shards_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.standard_normal((1_500, 24)) * rng.lognormal(0, 0.5, (1_500, 1)))
    )
    df = spark.createDataFrame(
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()], VECTOR_SCHEMA
    )
    results = nearest_neighbours(
        df.filter("vec_id % 50 = 0"),
        df,
        10,
        SearchConfig(shard_rows=600, block_rows=12),
    )
    assert compute_recall(results.collect(), vectors, range(0, 1_500, 50), 10) >= 0.9


def test_recall_on_embeddings_table(spark, data_dir):
    rows = read_table(spark, data_dir / "sf0.1", "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    results = embedding_neighbours(spark, data_dir / "sf0.1").collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id():
    ids, scores, _ = ShardIndex(
        np.arange(2_000)[::-1], np.tile([0.6, 0.8], (2_000, 1)), SearchConfig()
    ).best(np.array([0.6, 0.8]), 3, 1)
    assert ids.tolist() == [0, 2, 3] and len(set(scores)) == 1


def test_ignores_invalid_rows_and_handles_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1e-200, 0.0]),
        (4, [1.0] * 3),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
        )
    )
    results = nearest_neighbours(df.filter("vec_id NOT IN (2, 3)"), df, 5).collect()
    assert sorted(map(tuple, results)) == [(1, 1, 3, 1e-200), (1, 2, 2, -2.0)]
    assert nearest_neighbours(df, df.limit(0), 5).collect() == []
    assert nearest_neighbours(df.limit(0), df, 5).collect() == []


def test_floats_are_shuffled_as_floats_and_scored_as_doubles(spark):
    vectors = generate_unit_vectors(1_000, 64).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, *vectors[0][1:]],
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    rows = [
        *enumerate(vectors),
        (0, vectors[1]),
        (None, vectors[2]),
        *enumerate(invalid_vectors, -6),
    ]
    float_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    double_df = float_df.selectExpr("vec_id", "CAST(embedding AS array<double>)")

    def search(df):
        results, queries = [], df.filter("vec_id < 8")
        shuffle_bytes = bytes_shuffled(
            spark,
            lambda: results.extend(
                nearest_neighbours(queries, df, 5, SearchConfig(block_rows=2)).collect()
            ),
        )
        return sorted(results), shuffle_bytes

    (float_results, float_bytes), (double_results, double_bytes) = search(
        float_df
    ), search(double_df)
    assert float_results == double_results and len(float_results) == 8 * 5
    assert float_bytes < 0.8 * double_bytes
