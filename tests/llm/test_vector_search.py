"""Metric tree search matches a brute-force scan and prunes most candidates on clustered vectors."""

import math

import numpy as np
import pytest

from dinemart.llm.metric_tree import MetricTree
from dinemart.llm.queries import nearest_embeddings
from dinemart.llm.vector_search import quantise_embeddings, top_inner_products
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.llm.texts import make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-score, i)
            for i, score in enumerate((vectors @ vectors[query_id]).tolist())
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(
    ("largest", "width"), [(0, 3), (1, 3), (9, 2), (200, 40), (2**29, 4)]
)
def test_tree_search_matches_brute_force_with_ties_and_unequal_norms(largest, width):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (1500, width))
    query_ids = np.arange(0, 1500, 5)
    actual = MetricTree(np.arange(1500), vectors, page_size=8).search(
        query_ids, vectors[query_ids], 5
    )
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(vectors, query_ids, 5)
    ]
    assert list(zip(query_ids[actual.queries], actual.ids, actual.scores)) == expected


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.choice([-100, 100], (40, 32)).repeat(500, axis=0) + rng.integers(
        -5, 6, (20_000, 32)
    )
    tree = MetricTree(np.arange(20_000), vectors)
    query_ids = np.arange(0, 20_000, 50)
    tree.search(query_ids, vectors[query_ids], 5)
    assert tree.products < 0.2 * len(query_ids) * len(vectors)


def test_multi_block_search_matches_brute_force_on_skewed_vectors(spark):
    vectors = np.random.default_rng(2).integers(-50, 50, (600, 7))
    vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>")
    result_df = top_inner_products(
        df.filter("vec_id % 4 = 0"), df, 3, components_per_block=500, page_size=4
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(0, 600, 4), 3))


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 0.0]]
    valid = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantise_embeddings(
        make_df(spark, [*valid, *enumerate(invalid, start=10)], EMBEDDINGS_SCHEMA)
    )
    result_df = top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5)
    assert_same_rows(result_df, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256)])
    assert top_inner_products(
        vectors_df, quantise_embeddings(make_df(spark, [], EMBEDDINGS_SCHEMA)), 5
    ).isEmpty()
    assert top_inner_products(
        quantise_embeddings(make_df(spark, [], EMBEDDINGS_SCHEMA)), vectors_df, 5
    ).isEmpty()


def test_report_matches_reference_sql(spark, medium):
    assert_matches_statement(
        nearest_embeddings(spark, medium), medium, "nearest_embeddings"
    )
