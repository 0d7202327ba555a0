"""A factorization machine over hashed terms: feature extraction, scoring and gradients.

    margin = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The inner products model pairwise term interactions, even for pairs that never co-occur in the
training data (Rendle, "Factorization Machines", 2010).
"""

from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from riskloom.llm.batches import enumerate_parts, sizes_to_offsets
from riskloom.llm.terms import find_terms, count_term_occurrences

HASH_SEED = 42


class Bags(NamedTuple):
    """A CSR matrix: row r has the ``columns`` and ``values`` from offsets[r] to offsets[r + 1]."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "Bags":
        """Select rows by index."""
        sizes = np.diff(self.offsets)[rows]
        row_indices, positions = enumerate_parts(sizes)
        entries = self.offsets[rows][row_indices] + positions
        return Bags(
            sizes_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def keep(self, mask: np.ndarray) -> "Bags":
        """Filter entries with a boolean mask."""
        return Bags(
            sizes_to_offsets(mask)[self.offsets], self.columns[mask], self.values[mask]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row, where the last axis of ``values`` indexes the entries."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
        sums[..., non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], axis=-1
        )
        return sums


def hash_terms(texts: pa.Array, n_slots: int) -> Bags:
    """Hash each text's terms into slots, weighted by the square root of relative term frequency."""
    rows, codes, terms = find_terms(texts)
    hashes = np.fromiter(
        map(xxh64_intdigest, map(str.encode, terms), repeat(HASH_SEED)), np.uint64
    )
    row_indices, slots, counts = count_term_occurrences(
        rows, (hashes % n_slots).astype(np.int64)[codes]
    )
    values = np.sqrt(counts / np.bincount(rows)[row_indices], dtype=np.float32)
    return Bags(
        sizes_to_offsets(np.bincount(row_indices, minlength=len(texts))), slots, values
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters and a mapping from hash slot to column (-1 if unseen in training).

    ``factors`` has one row per latent factor and covers only the leading columns of ``weights``.
    """

    columns: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @property
    def parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The trainable parameters."""
        return self.bias, self.weights, self.factors

    def known(self, hashed_terms: Bags) -> Bags:
        """Map hash slots to model columns, dropping slots unseen in training."""
        bags = hashed_terms._replace(
            columns=self.columns[hashed_terms.columns].astype(np.intp)
        )
        return bags.keep(bags.columns >= 0)

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the probability of label 1 for each row of ``known`` terms."""
        return self._forward(bags)[0]

    def gradients(self, bags: Bags, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss with respect to the ``parameters``."""
        probabilities, factor_bags, embeddings, factor_sums = self._forward(bags)
        errors = (probabilities - labels) / len(labels)
        entry_grads = errors[bags.owners()] * bags.values
        weight_grads = np.bincount(bags.columns, entry_grads, len(self.weights))
        row_indices = factor_bags.owners()
        entry_grads = errors[row_indices] * factor_bags.values
        factor_grads = np.empty(self.factors.shape)
        for i, (component, factor_sum) in enumerate(
            zip(embeddings, factor_sums, strict=True)
        ):
            others_sum = factor_sum[row_indices] - component
            factor_grads[i] = np.bincount(
                factor_bags.columns, entry_grads * others_sum, self.factors.shape[1]
            )
        return errors.sum(keepdims=True), weight_grads, factor_grads

    def _forward(self, bags: Bags) -> tuple[np.ndarray, Bags, np.ndarray, np.ndarray]:
        """Run the forward pass in linear time, using (square of sum - sum of squares) / 2."""
        factor_bags = bags.keep(bags.columns < self.factors.shape[1])
        embeddings = self.factors.take(factor_bags.columns, axis=1) * factor_bags.values
        factor_sums = factor_bags.row_sums(embeddings)
        pairwise = (factor_sums**2 - factor_bags.row_sums(embeddings**2)).sum(
            axis=0, dtype=np.float64
        ) / 2
        margins = (
            self.bias
            + bags.row_sums(self.weights[bags.columns] * bags.values)
            + pairwise
        )
        return np.exp(-np.logaddexp(0, -margins)), factor_bags, embeddings, factor_sums
