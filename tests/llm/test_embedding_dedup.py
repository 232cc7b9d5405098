"""Tests for the subspace similarity join against a brute-force all-pairs reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components
from touchledger.llm.embedding_dedup import cluster_embeddings
from touchledger.sources.tables import create_local_dataframe

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 64,
    [None] + [1.0] * 63,
    [math.nan] * 64,
    [math.inf] + [1.0] * 63,
]


def vectors():
    """Generate clusters with cosine similarities around 0.9, duplicates and mixed dimensions."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 64)) + 0.3
    loose_clusters = (
        centroids[rng.integers(12, size=300)] + rng.normal(size=(300, 64)) * 0.35
    )
    dense_cluster = centroids[0] + rng.normal(size=(150, 64)) * 0.02
    low_dim_vectors = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.1],
        [-1.0, -2.0, -3.0],
        [5.0],
        [0.25],
    ]
    valid_vectors = [
        *loose_clusters.tolist(),
        *dense_cluster.tolist(),
        *[loose_clusters[0].tolist()] * 5,
        (7 * loose_clusters[1]).tolist(),
    ]
    rows = list(
        enumerate(
            [*valid_vectors, *low_dim_vectors, *INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS]
        )
    )
    return [*rows, rows[2], (None, loose_clusters[3].tolist()), (None, None)]


def expected(rows, threshold):
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / np.linalg.norm(vector)
        return np.zeros(0)

    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = [normalize(vector) for _, vector in rows]

    def is_similar(a, b):
        return (
            len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= threshold
        )

    return Counter(zip(ids, *brute_force_components(ids, is_similar), strict=True))


def collect_clusters(spark, rows, **options):
    df = create_local_dataframe(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    df = df.selectExpr("*", "1 AS node", "2 AS copies", "3 AS code", "4 AS n_links")
    return Counter(map(tuple, cluster_embeddings(df, **options).collect()))


@pytest.mark.parametrize(
    "threshold, block_width, cell_rows", [(0.9, 8, 8192), (0.9, 8, 30), (0.97, 5, 16)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, threshold, block_width, cell_rows
):
    options = {
        "threshold": threshold,
        "block_width": block_width,
        "cell_rows": cell_rows,
    }
    assert collect_clusters(spark, vectors(), **options) == expected(
        vectors(), threshold
    )


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300]), (3, [2.0, -1.0])]
    assert collect_clusters(spark, rows) == Counter([(1, 1, 1), (2, 1, 1), (3, 0, 3)])


def test_handles_empty_input_and_invalid_embeddings(spark):
    assert not collect_clusters(spark, [])
    assert collect_clusters(spark, [(4, None), (5, [0.0])]) == Counter(
        [(4, 0, 4), (5, 0, 5)]
    )
