"""Cluster embeddings by exact cosine similarity against a threshold.

Vectors are deduplicated first, then range-partitioned along their first principal axis into panels
(blocks) of bounded size. Each vector is compared only with panels close enough on that axis to
contain a neighbor. A task compares the vectors of two panels with ``RotatedVectors`` and returns
one row per linked vector rather than per pair.

No link is missed, at the cost of work that is quadratic in the number of distinct vectors. The more
their variance is concentrated in a few axes, the more comparisons are pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.components import with_component_min, union_sets
from riskloom.llm.cosine_tiles import RotatedVectors, normalize_vectors
from riskloom.session import stage, stage_with_size

# Range of the jitter added to first-axis projections, so that ties can be split across panels.
_JITTER = 1e-7


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector: str = "embedding",
    panel_values: int = 1 << 23,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct neighbors, ``component_id`` is the minimum id in its connected
    component, and the row with that id is kept. ``panel_values`` bounds the number of vector
    elements per panel.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked;
    nor are vectors of different lengths linked to each other. Identical vectors are always linked,
    and duplicate rows each get an output row. A row with a null id can be linked too, but is kept
    only if all ids in its component are null. Other columns are ignored; empty input returns no
    rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vectors = df.select(col(id_column).alias("id"), col(vector).alias("vector"))
    digest = struct(*(xxhash64(lit(i), "vector").alias(f"hash_{i}") for i in range(2)))
    deduped = (
        vectors.filter(_is_finite_nonzero())
        .groupBy("vector")
        .agg(count("*").alias("n_copies"))
    )
    nodes = stage(
        deduped.withColumns({"node": monotonically_increasing_id(), "digest": digest})
    )

    edges = stage(_find_similar_nodes(nodes, threshold, panel_values))
    degrees = stage_with_size(
        edges.groupBy("node").agg(F.sum("n_partners").alias("n_partners"))
    )
    n_links = col("n_copies") - 1 + coalesce("n_partners", lit(0))
    link_counts = nodes.join(degrees.join_side, "node", "left").withColumn(
        "n_links", n_links
    )
    linked = stage_with_size(
        link_counts.filter("n_links > 0").select("digest", "node", "n_links")
    )

    members = vectors.select("id", when(_is_finite_nonzero(), digest).alias("digest"))
    members = stage(members.join(linked.join_side, "digest", "left").drop("digest"))
    return with_component_min(members, edges, "id").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        col("least").alias("component_id"),
        col("id").eqNullSafe(col("least")).alias("kept"),
    )


def principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the principal axes of the normalized ``vector`` as columns, by descending variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            normalized = normalize_vectors(_to_matrix(batch["vector"], n_dims))
            augmented = np.column_stack([normalized, np.ones(len(normalized))])
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    partial = vectors.select("vector").mapInArrow(
        compute_moments, "cell BIGINT, total DOUBLE"
    )
    cells = (
        partial.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["total"].to_numpy().reshape(n_dims + 1, n_dims + 1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _is_finite_nonzero() -> Column:
    finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return finite & exists("vector", lambda value: value != 0)


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, n_dims)


def _find_similar_nodes(
    nodes: DataFrame, threshold: float, panel_values: int
) -> DataFrame:
    """Return each linked ``node``, its local root ``other`` and ``n_partners``, per panel pair."""
    with_dims = nodes.select(
        "node", "n_copies", "vector", size("vector").alias("n_dims")
    )
    # Rotation is only an optimization, so compute axes for the most common vector length only.
    mode_row = (
        with_dims.groupBy("n_dims").count().orderBy(desc("count"), "n_dims").first()
    )
    n_dims, n_vectors = mode_row or (0, 0)
    axes = (
        {n_dims: principal_axes(with_dims.filter(col("n_dims") == n_dims), n_dims)}
        if mode_row
        else {}
    )

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        projections = np.empty(len(vectors))
        for dim in np.unique(dims):
            normalized = normalize_vectors(_to_matrix(vectors.filter(dims == dim), dim))
            projections[dims == dim] = (
                normalized @ axes[dim][:, 0] if dim in axes else normalized[:, 0]
            )
        return pa.array(projections)

    jitter = xxhash64("node") * (_JITTER / 2**64)
    projected = stage(
        with_dims.withColumn("lead", project_onto_first_axis("vector") + jitter)
    )
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_panels = max(n_vectors * n_dims // panel_values + 1, math.isqrt(4 * n_cores))
    quantiles = [i / n_panels for i in range(1, n_panels)]
    splits = lit(projected.approxQuantile("lead", quantiles, 0.05 / n_panels)).cast(
        "ARRAY<DOUBLE>"
    )

    def get_panel(shift: float) -> Column:
        return size(F.filter(splits, lambda split: split < col("lead") + shift))

    # Unit vectors with cosine t are sqrt(2 - 2t) apart, which bounds their distance on any axis.
    radius = math.sqrt(2 - 2 * threshold) + 10 * _JITTER
    probes = projected.withColumn("home", get_panel(0.0))
    probes = probes.withColumn(
        "visited", explode(sequence(get_panel(-radius), get_panel(radius)))
    )
    panel_pair = {"low": least("home", "visited"), "high": greatest("home", "visited")}
    group_keys = ["n_dims", *panel_pair]
    grouped = (
        probes.withColumns(panel_pair).repartition(*group_keys).groupBy(*group_keys)
    )
    return grouped.applyInArrow(
        lambda group: _compare_panels(group, axes, threshold),
        "node BIGINT, other BIGINT, n_partners BIGINT",
    )


def _compare_panels(
    group: pa.Table, axes: dict[int, np.ndarray], threshold: float
) -> pa.Table:
    n_dims, low, high = (group[name][0].as_py() for name in ("n_dims", "low", "high"))
    group = group.sort_by("lead")
    n_low = int(np.count_nonzero(group["home"].to_numpy() == low))
    left = range(n_low)
    right = range(0 if low == high else n_low, len(group))
    vectors = RotatedVectors(_to_matrix(group["vector"], n_dims), axes.get(n_dims))

    nodes = group["node"].to_numpy()
    n_copies = group["n_copies"].to_numpy()
    roots = np.arange(len(nodes))
    n_neighbors = np.zeros(len(nodes), np.int64)
    for tile in vectors.close_tiles(left, right, threshold):
        n_neighbors[tile.rows] += np.einsum(
            "ij,j->i", tile.close, n_copies[tile.columns]
        )
        n_neighbors[tile.columns] += np.einsum(
            "ij,i->j", tile.close, n_copies[tile.rows]
        )
        # All pairs match in a large near-duplicate cluster, so list only those not yet merged.
        union_sets(roots, *tile.first_pairs())
        union_sets(roots, *tile.pairs(roots[tile.rows, None] != roots[tile.columns]))
    edges = pa.table({"node": nodes, "other": nodes[roots], "n_partners": n_neighbors})
    return edges.filter(n_neighbors > 0)
