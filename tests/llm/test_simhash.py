"""Tests for SimHash fingerprints, bit-sliced Hamming search and near-duplicate clustering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.llm import bit_planes
from riskloom.llm.queries import near_duplicate_groups
from riskloom.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_hamming_edges,
    cluster_by_simhash,
)
from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_counts,
    brute_force_component_ids,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    return list(zip(ids, fingerprints, component_ids))


def make_clustered_fingerprints(n_samples, n_variable_bits):
    """Generate distinct fingerprints around two centres by flipping up to 8 of the variable bits."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(2)]
    variable_bits = rng.sample(range(64), n_variable_bits)
    flips = (rng.sample(variable_bits, rng.randrange(9)) for _ in range(n_samples))
    masks = (sum(1 << bit for bit in bits) for bits in flips)
    return np.uint64(sorted({rng.choice(centres) ^ mask for mask in masks}))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bit_planes, "PROBES_AT_ONCE", 100)
    fingerprints = np.resize(make_clustered_fingerprints(150, 16), 330)
    bucket_ends = np.repeat([1, 64, 65, 330], [1, 63, 1, 265])
    batches = bit_planes.find_hamming_pairs(fingerprints, bucket_ends, radius)
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    expected = [
        (i, j) for i, j in zip(*np.nonzero(within_radius)) if i < j < bucket_ends[i]
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected != []


def test_prunes_block_when_all_lanes_exceed_radius():
    first_planes = np.full((8, 1), 2**64 - 1, np.uint64)
    probe = np.uint64([0]), np.array([0]), np.uint64([2**64 - 1])
    assert (
        len(bit_planes.filter_lanes_within_radius(first_planes, *probe, radius=4)[0])
        == 0
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(700, 40)
    nodes = fingerprints.view(np.int64).tolist()
    nodes_df = create_small_dataframe(spark, [(node,) for node in nodes], "node BIGINT")
    edges = set(
        map(frozenset, find_hamming_edges(nodes_df, SimHash(max_bucket=100)).collect())
    )
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    component_ids = brute_force_component_ids(
        nodes, lambda i, j: frozenset((nodes[i], nodes[j])) in edges
    )
    assert component_ids == brute_force_component_ids(
        nodes, lambda i, j: within_radius[i, j]
    )
    assert 2 < len(set(component_ids)) < len(nodes)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_groups(corpus)
    ]
    assert row_counts(near_duplicate_groups(spark, corpus_dir)) == Counter(expected)


def test_clusters_edge_case_rows(awkward):
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in cluster_by_simhash(awkward).collect()
    )
    assert actual == Counter(reference_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    expected = (EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 8, 9, 10, 12))
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(nothing):
    assert cluster_by_simhash(nothing).collect() == []
