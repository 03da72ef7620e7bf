"""Test M-tree search against a brute-force inner product reference."""

import math

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.mtree import TopKSearch, build_pages
from quotelake.llm.vector_search import VectorIndex
from tests.builders import make_dataframe
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return make_dataframe(spark, records, "vec_id long, embedding array<double>")


def reference_search(rows, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    max_score = 2**63 - 1
    for query_id, query in quantized.items():
        scores = (
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), max_score),
                    -max_score,
                ),
                vec_id,
            )
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sharded_search_handles_duplicates_ties_and_edge_cases(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 3)) * rng.lognormal(size=(200, 1))
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [1, None, 1],
        [math.nan] * 3,
        [-math.inf] * 3,
    ]
    large_vectors = [[1e7 + 0.5, -3, 1], [3e38, 3e38, 0], [-3e38, 0, 0, 5]]
    embeddings = [
        *points.tolist(),
        *[[0.5, -0.25, 2.0]] * 100,
        *edge_cases,
        *large_vectors,
    ]
    rows = [*enumerate(embeddings, -20), (-20, embeddings[0]), (None, [9.0] * 3)]
    df = with_conflicting_columns(vectors(spark, rows))
    index = VectorIndex.build(df, shard_size=100, page_size=4)
    assert to_multiset(index.search(df, k=5, block_size=150)) == to_multiset(
        reference_search(rows, 5)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    rows = [(n, [-1.0 - n]) for n in range(count)]
    df = vectors(spark, rows)
    assert to_multiset(VectorIndex.build(df).search(df)) == to_multiset(
        reference_search(rows, 10)
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (5000, 16)
    )
    points = np.floor(1024 * rng.permutation(points))
    return points, build_pages(np.arange(len(points)), points, capacity=32)


def test_covering_radii_and_parent_distances_are_correct(clustered):
    points, pages = clustered

    def validate_subtree(page_id, routing_vector):
        page = pages[page_id]
        assert len(page.targets) <= 32
        distances = np.linalg.norm(page.vectors - routing_vector, axis=1)
        np.testing.assert_allclose(page.parent_distances, distances)
        if page.is_leaf:
            return page.targets
        ids_by_child = list(map(validate_subtree, page.targets, page.vectors))
        for ids, vector, radius in zip(ids_by_child, page.vectors, page.radii):
            assert np.linalg.norm(points[ids] - vector, axis=1).max() == pytest.approx(
                radius
            )
        return np.concatenate(ids_by_child)

    assert sorted(validate_subtree(0, points[0])) == list(range(len(points)))


def test_pruning_skips_most_inner_products_on_clustered_vectors(clustered):
    points, pages = clustered
    search = TopKSearch(pages, np.arange(20), points[:20], k=10)
    scores = points[:20] @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()
    assert search.products < 0.25 * scores.size


def test_sample_embeddings_match_sql(spark, sample_dir):
    result = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result, queries.NEAREST_VECTORS_SQL, sample_dir)
