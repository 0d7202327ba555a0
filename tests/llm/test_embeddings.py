"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import cosine_tiles
from riskloom.llm.components import union_sets
from riskloom.llm.cosine_tiles import RotatedVectors, normalize_vectors
from riskloom.llm.embeddings import cluster_embeddings, principal_axes
from riskloom.llm.queries import embedding_duplicate_groups
from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    row_counts,
    brute_force_component_ids,
    with_conflicting_columns,
)


def make_clustered_vectors(n_vectors, n_dims):
    """Generate vectors with varied norms and many cosine similarities on either side of 0.95."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_vectors // 12, n_dims))
    vectors = rng.choice(centres, n_vectors) + rng.normal(0, 0.25, (n_vectors, n_dims))
    return vectors * np.geomspace(0.2, 3, n_dims) * rng.uniform(0.1, 9, (n_vectors, 1))


def cosine_adjacency_matrix(vectors, threshold=0.95):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= threshold


def table(spark, rows, element_type="DOUBLE"):
    schema = f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


@pytest.mark.parametrize(
    ("n_dims", "threshold"), [(1, 0.95), (3, 0.999), (40, 0.95), (40, -0.2)]
)
def test_tiled_search_finds_all_similar_pairs(monkeypatch, n_dims, threshold):
    monkeypatch.setattr(cosine_tiles, "TILE", 16)
    vectors = make_clustered_vectors(150, n_dims)
    rotated = RotatedVectors(vectors, np.linalg.svd(vectors)[2].T)
    blocks = [
        (range(70), range(70)),
        (range(70), range(70, 150)),
        (range(70, 150), range(70, 150)),
    ]
    tiles = (
        tile for block in blocks for tile in rotated.close_tiles(*block, threshold)
    )
    actual = [pair for tile in tiles for pair in zip(*tile.pairs())]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.triu(cosine_adjacency_matrix(vectors, threshold), 1)))
    )


def test_prunes_dissimilar_vectors_early():
    rotated = RotatedVectors(np.random.default_rng(1).normal(size=(400, 64)), None)
    assert len(rotated.narrow(np.arange(200), np.arange(200, 400), 0.95)[0]) == 0


@pytest.mark.parametrize("n_dims", [2, 7, 64, 1536])
def test_pruning_tolerates_rounding_error_when_bound_is_tight(n_dims):
    """Paired vectors differ only in the first coordinate, so every bound equals their cosine."""
    shared_coords = normalize_vectors(
        np.random.default_rng(1).normal(size=(200, n_dims - 1))
    ) * math.sqrt(0.975)
    sides = [
        np.insert(shared_coords, 0, sign * math.sqrt(0.025), axis=1) for sign in (1, -1)
    ]
    rotated = RotatedVectors(np.concatenate(sides), None)
    rows, columns = rotated.narrow(np.arange(200), np.arange(200, 400), 0.95)
    assert len(rows) == len(columns) == 200


def test_connects_dense_tile_without_enumerating_all_pairs():
    near_duplicates = 1 + np.random.default_rng(1).normal(0, 0.01, (300, 16))
    (tile,) = RotatedVectors(near_duplicates, None).close_tiles(
        range(300), range(300), 0.95
    )
    left, right = tile.first_pairs()
    union_sets(roots := np.arange(300), left, right)
    assert tile.close.sum() == 300 * 299 / 2 and len(left) < 600 and not roots.any()


def test_principal_axes_are_orthonormal_and_ordered_by_variance(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 4)) * [1, 9, 1, 3]
    axes = principal_axes(
        create_small_dataframe(spark, zip(vectors.tolist()), "vector ARRAY<DOUBLE>"), 4
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    assert list(np.abs(axes).argmax(axis=0)[:2]) == [1, 3]


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(500, 24).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[[7] * 250], vectors[:20] * 2]).astype(
        np.float64
    )
    ids = np.random.default_rng(1).permutation(len(vectors)).tolist()
    embeddings_df = table(spark, zip(ids, vectors.tolist()), "FLOAT")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    adjacency = cosine_adjacency_matrix(vectors)
    component_ids = brute_force_component_ids(ids, lambda i, j: adjacency[i, j])
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )
    assert row_counts(embedding_duplicate_groups(spark, str(tmp_path))) == Counter(
        expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        *((i, vector, 0, i, True) for i, vector in enumerate(invalid_vectors)),
        (20, [1e300, 0.0], 3, 20, True),
        (21, [1e-320, -0.0], 3, 20, False),
        (21, [1e-320, 0.0], 3, 20, False),
        (None, [5.0, 0.1], 3, 20, False),
        (None, [0.0, 1.0], 0, None, True),
        (30, [1.0], 0, 30, True),
        # These two vectors have a cosine similarity of exactly 19 / 20.
        (40, [1.0, 0.0, 0.0, 0.0, 0.0], 1, 40, True),
        (41, [19.0, 5.0, 3.0, 2.0, 1.0], 1, 40, False),
    ]
    result_df = cluster_embeddings(
        table(spark, [case[:2] for case in cases]), panel_values=1
    )
    assert row_counts(result_df) == Counter((case[0], *case[2:]) for case in cases)


def test_empty_input(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
