"""Exact tiled cosine similarity search between two vector sets, pruned along the principal axes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

TILE = 512
# Fractions of the dimensions after which pairs that cannot reach the threshold are pruned.
PRUNING_FRACTIONS = (0.25, 0.5, 0.75)


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled losslessly so squaring cannot overflow, and their norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm."""
    scaled, norms = rescale_vectors(vectors)
    return scaled / norms[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities of ``left`` and ``right`` in double precision."""
    (left, left_norms), (right, right_norms) = rescale_vectors(left), rescale_vectors(
        right
    )
    return left @ right.T / np.outer(left_norms, right_norms)


class Tile(NamedTuple):
    """Row and column indices of a block of vectors, with a boolean mask of its similar pairs."""

    rows: np.ndarray
    columns: np.ndarray
    close: np.ndarray

    def pairs(self, mask: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the similar pairs selected by ``mask``."""
        left, right = np.nonzero(self.close & mask)
        return self.rows[left], self.columns[right]

    def first_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first similar pair per row and column. These connect most of a dense tile."""
        left = np.concatenate([np.arange(len(self.rows)), self.close.argmax(axis=0)])
        right = np.concatenate(
            [self.close.argmax(axis=1), np.arange(len(self.columns))]
        )
        is_match = self.close[left, right]
        return self.rows[left[is_match]], self.columns[right[is_match]]


class RotatedVectors:
    """Vectors projected onto orthonormal axes, highest variance first, and split into segments.

    The coordinates after a segment add at most the product of their norms to the cosine similarity.
    Each segment therefore also stores the suffix norms at its end and at its start, and the latter
    is negated on one side of the comparison. A single matrix product then updates the upper bound
    from one segment to the next.
    """

    def __init__(self, vectors: np.ndarray, axes: np.ndarray | None):
        self._vectors = vectors
        rotated = np.empty(vectors.shape, np.float32)
        for start in range(0, len(vectors), TILE):
            unit_vectors = normalize_vectors(vectors[start : start + TILE])
            rotated[start : start + TILE] = (
                unit_vectors if axes is None else unit_vectors @ axes
            )
        n_dims = rotated.shape[1]
        boundaries = [
            0,
            *sorted(
                {max(round(n_dims * fraction), 1) for fraction in PRUNING_FRACTIONS}
            ),
        ]
        suffix_norms = {
            stop: np.linalg.norm(rotated[:, stop:], axis=1) for stop in boundaries[1:]
        }
        suffix_norms[0] = np.zeros(len(vectors), np.float32)
        self._runs = [
            np.column_stack(
                [rotated[:, start:stop], suffix_norms[stop], suffix_norms[start]]
            )
            for start, stop in pairwise(boundaries)
        ]
        # Tolerance that exceeds the float32 rounding error of a dot product of this length.
        self._slack = (n_dims + 8 * len(PRUNING_FRACTIONS)) * 2.0**-21

    def close_tiles(
        self, left: range, right: range, threshold: float
    ) -> Iterator[Tile]:
        """Yield tiles marking index pairs i < j in the ranges with similarity >= ``threshold``."""
        for row_start in range(left.start, left.stop, TILE):
            for column_start in range(max(right.start, row_start), right.stop, TILE):
                rows = np.arange(row_start, min(row_start + TILE, left.stop))
                columns = np.arange(column_start, min(column_start + TILE, right.stop))
                rows, columns = self.narrow(rows, columns, threshold)
                if len(rows):
                    similarities = cosine_similarities(
                        self._vectors[rows], self._vectors[columns]
                    )
                    yield Tile(
                        rows,
                        columns,
                        (similarities >= threshold) & (rows[:, None] < columns),
                    )

    def narrow(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune a tile to the rows and columns in which a pair can still reach the threshold."""
        cutoff = threshold - self._slack
        previous_bound = None
        for segment in self._runs:
            left = segment[rows]
            left[:, -1] *= -1
            upper_bound = left @ segment[columns].T
            if previous_bound is not None:
                upper_bound += previous_bound
            is_candidate = upper_bound.max(axis=1) >= cutoff
            rows = rows[is_candidate]
            upper_bound = upper_bound[is_candidate]
            is_candidate = upper_bound.max(axis=0, initial=-np.inf) >= cutoff
            columns = columns[is_candidate]
            previous_bound = upper_bound.compress(is_candidate, axis=1)
            if not len(rows):
                break
        return rows, columns
