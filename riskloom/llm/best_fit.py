"""Best-fit decreasing bin packing of chunks within a single task."""

import numpy as np


class CapacitySegmentTree:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    A leaf stores its own index if some window has exactly that capacity, and an internal node
    stores the maximum capacity in its subtree. Insertion and removal are logarithmic in the window
    size, regardless of the number of open windows.
    """

    def __init__(self, window: int):
        self._n_leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._windows = [[] for _ in range(window)]

    def put(self, window_id: int, capacity: int) -> None:
        """Insert a non-empty window with its remaining capacity. Full windows are ignored."""
        if capacity:
            self._windows[capacity].append(window_id)
            self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` as (id, capacity), or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._n_leaves
        window_id = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._n_leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based window id and offset. Equal lengths keep their input order."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= window:
        raise ValueError(f"A piece must hold from 1 to {window} ids.")
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = CapacitySegmentTree(window)
    n_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(
        order.tolist(), lengths[order].tolist(), strict=True
    ):
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows = max(n_windows, window_id + 1)
        window_ids[chunk_index], offsets[chunk_index] = window_id, window - capacity
        open_windows.put(window_id, capacity - length)
    return window_ids, offsets
