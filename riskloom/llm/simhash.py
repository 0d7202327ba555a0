"""Cluster near-duplicates by the Hamming distance between their 64-bit SimHash fingerprints."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.batches import find_run_boundaries, rebatch_by_key
from riskloom.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs, pack_bits
from riskloom.llm.components import with_component_min, union_sets
from riskloom.llm.documents import (
    row_key,
    unique_column_name,
    whole_text,
    drop_rows_by_key,
)
from riskloom.session import stage, stage_with_size
from riskloom.sources.tables import create_small_dataframe

HASHES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting parameters and the maximum Hamming distance for a match.

    ``max_bucket`` caps the fingerprints compared per bucket and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    max_bucket: int = 4096

    def __post_init__(self):
        if self.max_distance < 0 or self.max_bucket < 2**self.max_distance:
            raise ValueError("max_distance must lie between 0 and log2(max_bucket).")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits that are set in a strict majority of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count
        each time. A short text forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed))
        bit_votes = np.zeros(BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, HASHES_PER_BATCH), np.uint64)):
            bit_votes += 2 * unpack_bits(batch).sum(axis=0, dtype=np.int32) - len(batch)
        return _to_signed_int64(bit_votes > 0)


def cluster_by_simhash(
    docs: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (as a signed BIGINT) and ``component_id``.

    The component id is the minimum id in the connected component. No matching pair is missed.
    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. Rows with null ids are also clustered, and a component with only
    null ids has a null component id. Other columns are ignored. Empty input produces empty output.
    """
    labelled = _label_components(docs, col(id_column), method, text)
    return labelled.select("member", "node", "least").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then arbitrarily among rows with the same id and text.
    """
    key = struct(
        col(id_column).isNull().alias("no_id"), row_key(id_column, text).alias("row")
    )
    labelled = _label_components(docs, key, method, text)
    canonical_counts = labelled.filter("member = least").groupBy("member").count()
    key_column = unique_column_name(docs, "repeated")
    tied_keys = stage_with_size(
        canonical_counts.filter("count > 1").select(col("member").alias(key_column))
    )
    duplicate_keys = labelled.filter("member <> least").select("member")
    deduplicated = drop_rows_by_key(docs, key, duplicate_keys.union(tied_keys.rows))
    if not tied_keys.n_rows:
        return deduplicated
    tied_rows = docs.join(tied_keys.join_side, key == col(key_column))
    return deduplicated.union(tied_rows.dropDuplicates([key_column]).drop(key_column))


def find_hamming_edges(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return (``node``, ``other``) edges spanning each component of the near-duplicate graph."""

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            nodes = batch["node"].to_numpy()
            boundaries = find_run_boundaries(batch["bucket"].to_numpy())
            bucket_ends = np.repeat(boundaries[1:], np.diff(boundaries))
            roots = np.arange(len(nodes))
            for left, right in find_hamming_pairs(
                nodes.view(np.uint64), bucket_ends, method.max_distance
            ):
                union_sets(roots, left, right)
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )

    buckets = _assign_buckets(stage(fingerprints.select("node").distinct()), method)
    ordered = buckets.repartition("bucket").sortWithinPartitions("bucket", "node")
    return ordered.mapInArrow(find_bucket_edges, "node BIGINT, other BIGINT")


def _label_components(
    docs: DataFrame, member: Column, method: SimHash, text: str
) -> DataFrame:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [method.fingerprint(doc_text.as_py()) for doc_text in texts], pa.int64()
        )

    node = compute_fingerprints(whole_text(text).cast("binary"))
    fingerprints = stage(docs.select(member.alias("member"), node.alias("node")))
    return with_component_min(
        fingerprints, find_hamming_edges(fingerprints, method), "member"
    )


def _assign_buckets(fingerprints: DataFrame, method: SimHash) -> DataFrame:
    """Assign distinct fingerprints to size-capped buckets so every matching pair shares a bucket.

    By the pigeonhole principle, two fingerprints at distance r agree on at least one of r + 1
    disjoint bit sets. Each bucket therefore holds fingerprints that are equal under a mask. A
    bucket that is oversized, due to corpus size or skew from near-duplicates, is split the same
    way on its remaining unmasked bits.
    """
    n_sets = method.max_distance + 1
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    pending = fingerprints.withColumn(
        "masks", lit(_expand_mask(0, n_sets)).cast("ARRAY<BIGINT>")
    )
    assignments = []
    while True:
        members = pending.select("node", explode("masks").alias("mask")).select(
            "*", bucket
        )
        bucket_sizes = members.groupBy("mask", "bucket").count()
        oversized = stage_with_size(
            bucket_sizes.filter(col("count") > method.max_bucket)
        )
        assignments.append(
            members.join(oversized.join_side, ["mask", "bucket"], "left_anti")
        )
        if not oversized.n_rows:
            return reduce(DataFrame.union, assignments).select("bucket", "node")
        # Safe to collect: masks come from a fixed tree whose size is independent of the corpus.
        masks = [row.mask for row in oversized.rows.select("mask").distinct().collect()]
        child_masks = [(mask, _expand_mask(mask, n_sets)) for mask in masks]
        mask_lookup = create_small_dataframe(
            fingerprints.sparkSession, child_masks, "mask BIGINT, masks ARRAY<BIGINT>"
        )
        unassigned = stage(
            members.join(oversized.join_side, ["mask", "bucket"], "left_semi")
        )
        pending = unassigned.join(broadcast(mask_lookup), "mask")


def _expand_mask(mask: int, n_sets: int) -> list[int]:
    """Split the unmasked bits round-robin into sets and return ``mask`` extended by each set."""
    is_masked = unpack_bits(np.array([mask], np.int64))[0] == 1
    free_bits = np.flatnonzero(~is_masked)
    return [
        _to_signed_int64(is_masked | np.isin(np.arange(BITS), free_bits[i::n_sets]))
        for i in range(n_sets)
    ]


def _to_signed_int64(bits: np.ndarray) -> int:
    return int(pack_bits(bits).view("<i8")[0])
