"""Test k-means tree search against brute force, on synthetic vectors and on the sample data."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import table, with_conflicting_columns
from tillstream.llm.kmeans_tree import KMeansTree
from tillstream.llm.neighbours import VectorIndex, filter_valid_vectors
from tillstream.llm.queries import nearest_embeddings, read_table

SCHEMA = "vec_id long, embedding array<double>"
FLOAT_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_rows, 1)
        )


def recall(actual, expected):
    expected_pairs = [(row[0], row[2]) for row in expected]
    return len({(row[0], row[2]) for row in actual}.intersection(expected_pairs)) / len(
        expected_pairs
    )


def generate_clustered_vectors(count, seed=0):
    """Generate clustered vectors with varying norms, so that distance and inner product rank them differently."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return points * rng.lognormal(0, 0.3, (count, 1))


def test_traversal_visits_each_leaf_once_in_best_first_order():
    points = generate_clustered_vectors(2000)
    tree = KMeansTree.fit(points, leaf_size=20, branching=4)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins_first(points[0]))
    assert (
        sorted(visit_order) == sorted(set(leaves)) and np.bincount(leaves).max() <= 20
    )
    assert visit_order.index(leaves[np.argmax(points @ points[0])]) < 5


def test_calibrated_recall_generalises_to_other_queries_with_few_leaf_visits(spark):
    vectors = dict(enumerate(generate_clustered_vectors(6000).tolist()))
    index = VectorIndex.build(
        filter_valid_vectors(table(spark, vectors.items(), SCHEMA)),
        32,
        max_sample_values=16 * 2000,
    )
    queries = index.rows.filter("vec_id % 10 = 0")
    loose, strict = (
        index.calibrate(queries, 10, target, sample=100) for target in (0.5, 0.95)
    )
    actual = to_tuples(index.search(queries, 10, strict.leaf_visits))

    assert index.sizes.sum() == 6000 and len(actual) == 6000
    assert loose.leaf_visits < strict.leaf_visits < np.count_nonzero(index.sizes) / 5
    assert (
        strict.recall >= 0.95
        and recall(actual, brute_force_top_k(vectors, range(0, 6000, 10), 10)) >= 0.93
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors_and_small_tiles(
    strained_spark,
):
    points = generate_clustered_vectors(300).round()
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    index = VectorIndex.build(
        filter_valid_vectors(table(strained_spark, vectors.items(), SCHEMA))
    )
    actual = index.search(
        index.rows.filter("vec_id % 5 = 0"), 7, leaf_visits=300, tile_rows=25
    )
    assert sorted(to_tuples(actual)) == list(
        brute_force_top_k(vectors, range(0, 300, 5), 7)
    )


def test_float32_vectors_are_stored_unchanged_and_scored_in_float64(spark):
    vectors = dict(
        enumerate(generate_clustered_vectors(200).astype(np.float32).tolist())
    )
    index = VectorIndex.build(
        filter_valid_vectors(table(spark, vectors.items(), FLOAT_SCHEMA))
    )
    actual = index.search(index.rows.filter("vec_id % 5 = 0"), 7, leaf_visits=200)
    assert dict(index.rows.dtypes)["vector"] == "array<float>"
    assert sorted(to_tuples(actual)) == list(
        brute_force_top_k(vectors, range(0, 200, 5), 7)
    )


@pytest.mark.parametrize("schema", [SCHEMA, FLOAT_SCHEMA], ids=["double", "single"])
def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, root, schema
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, math.inf],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (-20, [3.0]),
        (7, [-1.0, 0.5]),
        (7, [5.0, 5.0]),
    ]
    with_conflicting_columns(
        table(spark, rows, schema), "vector", "leaf", "rank"
    ).write.parquet(f"{root}/embeddings.parquet")
    actual = nearest_embeddings(spark, root).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert_rows_equal(
        actual, [(0, 1, -20, 3.0), (0, 2, 7, 0.0), (-20, 1, 0, 3.0), (-20, 2, 7, -3.0)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, root, rows):
    table(spark, rows, SCHEMA).write.parquet(f"{root}/embeddings.parquet")
    assert nearest_embeddings(spark, root).collect() == []


def test_nearest_embeddings_has_exact_scores_and_high_recall_on_sample_data(
    spark, sample_dir
):
    vectors = dict(
        to_tuples(
            read_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    actual = sorted(to_tuples(nearest_embeddings(spark, sample_dir)))
    scores = defaultdict(list)
    for query_id, rank, vec_id, score, *_ in actual:
        scores[query_id].append(score)
        assert rank == len(scores[query_id])
        assert score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), 1e-12)
    assert all(
        len(query_scores) == 20 and query_scores == sorted(query_scores, reverse=True)
        for query_scores in scores.values()
    )
    assert (
        recall(
            actual, brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
        )
        >= 0.9
    )
