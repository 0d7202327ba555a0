"""Score tree ensembles by summing leaf values for each row of a DataFrame.

Generated ``CASE`` expressions do not scale to thousands of nodes, and joining rows to nodes would
shuffle every row once per tree and level. Instead, the trees are sent to the executors as arrays
and traversed per Arrow batch, in one pass and without a shuffle, for batch and streaming input.

Trees are serialised and sized on the executors. Up to ``MAX_BROADCAST_NODES`` nodes are broadcast.
Larger ensembles are staged in shared storage and read by workers one chunk at a time, bypassing
the driver. If Arrow cannot open that storage, all chunks are broadcast as a fallback. A forest
that was packed during training is read from its existing files.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, isnotnull, lit

from riskloom.functions.features import feature_array
from riskloom.models.model import Model
from riskloom.session import cached, stage

# About 12 MB once packed.
MAX_BROADCAST_NODES = 1_000_000
# Up to this tree size, evaluating every split on all rows is faster than top-down traversal.
MAX_SWEPT_NODES = 300
# All trees are reloaded for each batch, so batches are coalesced until they hold this many values.
MIN_BATCH_VALUES = 500_000
# Rows that have reached a leaf leave the active set once at most this fraction is still descending.
MIN_ACTIVE_FRACTION = 0.75

PACKED_SCHEMA = "model_no BIGINT, tree_id BIGINT, n_nodes INT, tree BINARY"
_TRAVERSAL_FIELDS = ("feature", "threshold", "low", "high", "leaf")
_TRUNCATION_FIELDS = ("value", "n_rows")

Tree = dict[str, np.ndarray]
# The ``max_depth`` and ``min_split`` at which traversal stops.
Truncation = tuple[int | None, int]
# Loads a chunk of packed trees on a worker, keyed and sorted by model number and tree id.
TreeLoader = Callable[[], list[tuple[tuple[int, int], bytes]]]


class EnsembleLimits(NamedTuple):
    """Limits that select a sub-ensemble of a fitted model.

    The first ``n_trees`` trees are used, truncated at ``max_depth`` and at nodes with fewer than
    ``min_split`` training rows. Truncation needs the per-node ``value`` and ``n_rows`` from fitting.
    """

    n_trees: int | None = None
    max_depth: int | None = None
    min_split: int = 2


class EnsembleScorer:
    """Sums leaf values for several ensembles. Shared trees are distributed and traversed once."""

    def __init__(self, ensembles: Sequence[tuple[Model, EnsembleLimits]]) -> None:
        models = list(dict.fromkeys(model for model, _ in ensembles))
        needs_truncation = any(
            limits.max_depth or limits.min_split > 2 for _, limits in ensembles
        )
        self._features = list(
            dict.fromkeys(name for model in models for name in model.features)
        )
        sizes, self._loads = _distribute_trees(models, self._features, needs_truncation)

        # Maps tree key -> truncation -> indices of the ensembles that use the result.
        self._walks = defaultdict(lambda: defaultdict(list))
        self.tree_counts = []
        for ensemble_idx, (model, limits) in enumerate(ensembles):
            tree_keys = [size[:2] for size in sizes if models[size.model_no] is model][
                : limits.n_trees
            ]
            if not tree_keys:
                raise ValueError(f"Model {model.name} has no trees.")
            for tree_key in tree_keys:
                self._walks[tree_key][limits.max_depth, limits.min_split].append(
                    ensemble_idx
                )
            self.tree_counts.append(len(tree_keys))

    def add_to(self, rows: DataFrame, column: str) -> DataFrame:
        """Add an array ``column`` with each ensemble's sum. Incomplete rows get arbitrary sums."""
        return rows.withColumn(column, self._sums())

    def _sums(self) -> Column:
        n_features = len(self._features)
        n_ensembles = len(self.tree_counts)
        loaders = self._loads
        traversals_by_tree = dict(self._walks)
        min_rows = MIN_BATCH_VALUES // max(n_features, n_ensembles)

        def sum_batch(vectors: pa.Array) -> pa.Array:
            by_row = (
                vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
            )
            by_feature = np.ascontiguousarray(by_row.T)
            sums = np.zeros((n_ensembles, len(vectors)))
            for tree_key, packed in chain.from_iterable(loader() for loader in loaders):
                if not (traversals := traversals_by_tree.get(tree_key)):
                    continue
                tree = _unpack_tree(packed)
                terminal_nodes = traverse_tree(tree, by_feature, list(traversals))
                for nodes, ensemble_indices in zip(
                    terminal_nodes, traversals.values(), strict=True
                ):
                    values = tree["value"].take(nodes)
                    for ensemble_idx in ensemble_indices:
                        sums[ensemble_idx] += values
            return pa.ListArray.from_arrays(
                range(0, sums.size + 1, n_ensembles), sums.T.ravel()
            )

        @arrow_udf("array<double>")
        def leaf_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(sum_batch, _coalesce_batches(batches, min_rows))

        return leaf_sums(feature_array(self._features))


def _coalesce_batches(batches: Iterator[pa.Array], min_rows: int) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _distribute_trees(
    models: Sequence[Model], features: Sequence[str], needs_truncation: bool
) -> tuple[list[Row], list[TreeLoader]]:
    """Return the tree sizes, sorted by key, and the loaders that fetch the trees on a worker."""
    packing = models[0].packing if len(models) == 1 else None
    if (
        packing
        and packing.trees is models[0].trees
        and packing.features == tuple(features)
    ):
        sizes = sorted(packing.table.withColumn("tree", lit(True)).collect())
        return sizes, _create_loaders(
            packing.table, _split_broadcast_ranges(sizes), is_staged=True
        )
    node_dfs = (
        _select_node_arrays(model, i, needs_truncation)
        for i, model in enumerate(models)
    )
    with cached(
        _packed_trees(reduce(DataFrame.union, node_dfs), features)
    ) as packed_df:
        sizes = sorted(packed_df.withColumn("tree", isnotnull("tree")).collect())
        if not all(size.tree for size in sizes):
            raise ValueError("A tree splits on a feature that its model does not list.")
        return sizes, _create_loaders(packed_df, _split_broadcast_ranges(sizes))


def _select_node_arrays(
    model: Model, model_no: int, needs_truncation: bool
) -> DataFrame:
    fields = _TRAVERSAL_FIELDS + (_TRUNCATION_FIELDS if needs_truncation else ())
    keys = [f"{model_no}L AS model_no", "bigint(tree_id) AS tree_id"]
    return model.trees.selectExpr(*keys, *(f"nodes.{field}" for field in fields))


def _packed_trees(node_arrays: DataFrame, features: Sequence[str]) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_batch(batch, features) for batch in batches)

    return node_arrays.mapInArrow(pack, PACKED_SCHEMA)


def _pack_batch(node_arrays: pa.RecordBatch, features: Sequence[str]) -> pa.RecordBatch:
    trees = [_pack_tree(node_arrays, i, features) for i in range(node_arrays.num_rows)]
    metadata = node_arrays.select([0, 1]).append_column(
        "n_nodes", node_arrays["low"].value_lengths()
    )
    return metadata.append_column("tree", pa.array(trees, pa.binary()))


def pack_fitted_trees(trees: pa.RecordBatch, features: Sequence[str]) -> pa.RecordBatch:
    """Convert a batch of one fitted model's ``trees`` to ``PACKED_SCHEMA``."""
    nodes = trees["nodes"]
    node_arrays = {"model_no": [0] * trees.num_rows, "tree_id": trees["tree_id"]}
    for field in _TRAVERSAL_FIELDS + _TRUNCATION_FIELDS:
        node_arrays[field] = pa.ListArray.from_arrays(
            nodes.offsets, nodes.values.field(field)
        )
    return _pack_batch(pa.record_batch(node_arrays), features)


def _create_loaders(
    packed_df: DataFrame,
    ranges: Sequence[Sequence[tuple[int, int]]],
    is_staged: bool = False,
) -> list[TreeLoader]:
    if len(ranges) > 1:
        keys, staged_df = ("model_no", "tree_id"), packed_df
        if not is_staged:
            staged_df = stage(
                packed_df.repartitionByRange(len(ranges), *keys).sortWithinPartitions(
                    *keys
                )
            )
        with suppress(pa.ArrowException, OSError):
            return [
                partial(_read_packed_trees, *FileSystem.from_uri(uri))
                for uri in sorted(staged_df.inputFiles())
            ]
    return [
        _broadcast(packed_df, first_key, last_key) for first_key, last_key in ranges
    ]


def _read_packed_trees(
    files: FileSystem, path: str
) -> list[tuple[tuple[int, int], bytes]]:
    with pq.ParquetFile(path, filesystem=files) as parquet_file:
        rows = parquet_file.read(
            ["model_no", "tree_id", "tree"], use_threads=False
        ).to_pylist()
    return [((row["model_no"], row["tree_id"]), row["tree"]) for row in rows]


def _broadcast(
    packed_df: DataFrame, first_key: tuple[int, int], last_key: tuple[int, int]
) -> TreeLoader:
    rows = packed_df.filter(
        f"array(model_no, tree_id) BETWEEN array{first_key} AND array{last_key}"
    ).collect()
    broadcast_trees = packed_df.sparkSession.sparkContext.broadcast(
        sorted((row[:2], row.tree) for row in rows)
    )
    return lambda: broadcast_trees.value


def _split_broadcast_ranges(sizes: Sequence[Row]) -> list[list[tuple[int, int]]]:
    """Split the sorted trees into broadcast-sized chunks and return their inclusive key ranges."""
    ranges, remaining_capacity = [], 0
    for model_no, tree_id, n_nodes, _ in sizes:
        if n_nodes > remaining_capacity:
            ranges.append([(model_no, tree_id)] * 2)
            remaining_capacity = MAX_BROADCAST_NODES
        ranges[-1][1] = (model_no, tree_id)
        remaining_capacity -= n_nodes
    return ranges


def _pack_tree(
    node_arrays: pa.RecordBatch, no: int, features: Sequence[str]
) -> bytes | None:
    """Serialise the tree in row ``no``, dictionary-encoding its fields with compact index types.

    Returns None if the tree splits on an unknown feature.
    """
    nodes = {
        field: node_arrays[field][no].values for field in node_arrays.column_names[2:]
    }
    is_leaf = nodes["leaf"].is_valid().to_numpy(zero_copy_only=False)
    feature_indices = pc.if_else(
        is_leaf, 0, pc.index_in(nodes["feature"], pa.array(features))
    )
    if feature_indices.null_count:
        return None
    children = np.column_stack([nodes[side].fill_null(0) for side in ("low", "high")])
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    fields = {
        "feature": feature_indices,
        "threshold": nodes["threshold"],
        "value": nodes.get("value", nodes["leaf"]),
        "n_rows": nodes.get("n_rows", pa.array([], pa.int64())),
    }
    for field, values in fields.items():
        encoded = values.fill_null(0).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        fields[field] = encoded.dictionary.to_numpy(), indices
    return pickle.dumps(
        (children.ravel().astype(np.min_scalar_type(len(children))), fields)
    )


def _unpack_tree(packed: bytes) -> Tree:
    """Deserialise a tree. Node n's children are at 2n and 2n + 1, and a leaf points to itself."""
    children, fields = pickle.loads(packed)
    tree = {field: values.take(indices) for field, (values, indices) in fields.items()}
    return tree | {"children": children.astype(np.intp)}


def traverse_tree(
    tree: Tree, answers: np.ndarray, endings: Sequence[Truncation]
) -> list[np.ndarray]:
    """Return the rows' terminal nodes per truncation. ``answers`` has shape (n_features, n_rows)."""
    traverse = (
        _traverse_bottom_up
        if len(tree["feature"]) <= MAX_SWEPT_NODES
        else _traverse_top_down
    )
    return traverse(tree, answers, endings)


def _traverse_top_down(
    tree: Tree, answers: np.ndarray, endings: Sequence[Truncation]
) -> list[np.ndarray]:
    """Find the terminal nodes for every truncation in one vectorised, level-by-level traversal."""
    active_rows = np.arange(answers.shape[1])
    feature_offsets = tree["feature"] * np.intp(len(active_rows))
    nodes, terminal_nodes = np.zeros((2, len(active_rows)), np.intp)
    depths = [max_depth or len(feature_offsets) for max_depth, _ in endings]
    nodes_by_depth, level = {}, 0
    for depth in sorted(set(depths)):
        while level < depth and len(active_rows):
            values = answers.take(feature_offsets.take(nodes) + active_rows)
            previous = nodes
            nodes = tree["children"].take(
                2 * nodes + (values > tree["threshold"].take(nodes))
            )
            level += 1
            if np.count_nonzero(
                has_moved := nodes != previous
            ) <= MIN_ACTIVE_FRACTION * len(active_rows):
                terminal_nodes[active_rows] = nodes
                still_active = np.flatnonzero(has_moved)
                active_rows = active_rows.take(still_active)
                nodes = nodes.take(still_active)
        terminal_nodes[active_rows] = nodes
        nodes_by_depth[depth] = terminal_nodes.copy()
    truncation_nodes = {
        size: _find_truncation_nodes(tree, size)
        for size in {size for _, size in endings if size > 2}
    }
    return [
        (
            truncation_nodes[min_split].take(nodes_by_depth[depth])
            if min_split in truncation_nodes
            else nodes_by_depth[depth]
        )
        for depth, (_, min_split) in zip(depths, endings, strict=True)
    ]


def _find_truncation_nodes(tree: Tree, min_split: int) -> np.ndarray:
    """Map each node to its highest ancestor with fewer than ``min_split`` rows, or to itself.

    A node never has more rows than its parent, so descendants of such a node are also too small.
    """
    targets = np.arange(len(tree["feature"]))
    children = tree["children"].reshape(-1, 2)
    pruned_splits = np.flatnonzero(
        (tree["n_rows"] < min_split) & (children[:, 0] != targets)
    )
    low, high = children[pruned_splits].T
    while not np.array_equal(targets[low], parent_targets := targets[pruned_splits]):
        targets[low] = targets[high] = parent_targets
    return targets


def _traverse_bottom_up(
    tree: Tree, answers: np.ndarray, endings: Sequence[Truncation]
) -> list[np.ndarray]:
    """Return the same nodes as ``_traverse_top_down`` by evaluating both subtrees of each split."""

    def evaluate_subtree(node: int, depth: int, truncation: Truncation) -> np.ndarray:
        max_depth, min_split = truncation
        low, high = tree["children"][2 * node : 2 * node + 2].tolist()
        is_too_small = min_split > 2 and tree["n_rows"][node] < min_split
        if low == node or depth == max_depth or is_too_small:
            return np.int16(node)
        if_low = evaluate_subtree(low, depth + 1, truncation)
        if_high = evaluate_subtree(high, depth + 1, truncation)
        exceeds_threshold = answers[tree["feature"][node]] > tree["threshold"][node]
        return if_low + exceeds_threshold * (if_high - if_low)

    return [evaluate_subtree(0, 0, truncation) for truncation in endings]
