import math
from itertools import product

import numpy as np
import pytest

from shelflens.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shelflens.llm.neighbours import (
    LshConfig,
    build_index,
    find_exact_neighbours,
    compute_recall,
)
from shelflens.sizing import create_local_df
from tests.llm.corpus import with_clashing_columns


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


def brute_force_knn(points, k=10):
    points = points.astype(np.float32).astype(np.float64)
    for query_id in range(0, len(points), 100):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(np.zeros(6), 2, 6, seed=1)
    points = np.random.default_rng(1).normal(size=(20, 6))
    probes = hasher.cells(points, 64)
    assert (probes[:, [0, 64]] == hasher.cells(points * 7)).all() and (
        np.sort(probes) == np.arange(128)
    ).all()


@pytest.mark.parametrize("shape", ["sphere", "clusters"])
def test_recall_against_brute_force(spark, unmerged_partitions, shape):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 48))
    if shape == "sphere":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    else:
        points += (
            100
            + (rng.normal(size=(40, 48)) * rng.uniform(1, 9, (40, 1)))[
                rng.integers(0, 40, 4000)
            ]
        )
        points[::3] = points[0]
    vectors = make_embeddings_df(spark, enumerate(points.tolist()))
    expected = list(brute_force_knn(points))
    queries = vectors.filter("vec_id % 100 = 0")
    index = build_index(vectors)
    approx_df = index.search(queries)
    exact_df = find_exact_neighbours(queries, vectors, 10)

    assert np.array(sorted(exact_df.collect())) == pytest.approx(
        np.array(expected), rel=1e-12
    )
    hits = {(row.query_id, row.vec_id) for row in approx_df.collect()} & {
        (row[0], row[2]) for row in expected
    }
    assert compute_recall(approx_df, exact_df) == pytest.approx(
        len(hits) / len(expected)
    ) and len(hits) >= 0.9 * len(expected)
    tables = index.by_length[48]
    assert (
        approx_df.count() == len(expected)
        and tables.entries.count() == 4000
        and tables.n_probes < 20
    )


def test_multi_pass_search_matches_single_pass(spark):
    vectors = make_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(1500, 32)).tolist())
    )
    queries = vectors.filter("vec_id % 100 = 0")
    index = build_index(vectors)
    multi_pass, single_pass = (
        sorted(index.search(queries, tables_per_pass).collect())
        for tables_per_pass in (3, 8)
    )
    assert len(single_pass) == 150 and multi_pass == single_pass


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (4, [0, -1]),
        (3, [0, 1]),
        (3, [0, 1]),
        (2, [-3e38, 0]),
        (9, [1, 0]),
    ]
    edge_case_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    rows = [*valid_rows, (None, [1, 1]), *zip(range(100, 800, 100), edge_case_vectors)]
    vectors = with_clashing_columns(make_embeddings_df(spark, rows))
    neighbours = sorted(
        build_index(vectors).search(vectors.filter("vec_id % 100 = 0")).collect()
    )
    assert [row[:3] for row in neighbours] == [
        (0, 1, 9),
        (0, 2, 3),
        (0, 3, 4),
        (0, 4, 2),
    ]


def test_queries_with_rare_dimension_match_vectors_of_same_dimension(spark):
    vectors = make_embeddings_df(
        spark, [(0, [1, 0, 0]), (1, [1, 3, 4]), (100, [1, 1]), (2, [1, 2]), (3, [1, 3])]
    )
    neighbours_df = build_index(vectors).search(
        vectors.filter("vec_id % 100 = 0"), tables_per_pass=8
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 5),
        (100, 1, 2, 1),
        (100, 2, 3, 2),
    ]


def test_probes_more_buckets_when_too_few_candidates(spark):
    vectors = make_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(60, 8)).tolist())
    )
    index = build_index(vectors, hashing=LshConfig(n_tables=1, target_recall=0))
    assert index.by_length[8].n_probes == 1
    assert sorted(row[:2] for row in index.search(vectors).collect()) == list(
        product(range(60), range(1, 11))
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        build_index(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows))
        .collect()
        == []
    )
