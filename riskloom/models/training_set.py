"""Labelled training data, partitioned and materialised for repeated fitting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from riskloom.functions.features import feature_vector
from riskloom.operators.ordering import flag_first_rows
from riskloom.operators.splits import with_copy_id, random_order
from riskloom.schema import FEATURES, to_column_names
from riskloom.session import checkpoint, stage

WEIGHTINGS = ("none", "balanced", "ratio")

# A fit runs hundreds of short jobs; with fewer rows, task startup overhead exceeds the run time.
ROWS_PER_TASK = 25_000
MIN_TASKS = 2
# Larger tables already have enough partitions and are not repartitioned.
MAX_DEALT_ROWS = 2_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Valid training rows and their class counts, computed once and reused across fits.

    ``rows`` holds the feature columns, ``label``, ``fold`` and the optional ``key`` columns that
    uniquely identify a row. ``counts`` maps each ``(fold, label)`` pair to its row count.
    """

    rows: DataFrame
    features: tuple[str, ...]
    counts: Mapping[tuple[int, int], int]
    key: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        valid_df: DataFrame,
        features: Sequence[str] = FEATURES,
        is_stored: bool = False,
        key: Sequence[str] = (),
    ) -> Self:
        """Build a training set from rows with a ``label`` of 0 or 1. ``fold`` defaults to 0.

        The rows are written to shared storage. MLlib matches them to its internal state by
        position, so partitions recomputed after an executor failure must keep their row order.
        A large table that is already backed by files (``is_stored``) is used as is.
        """
        if "fold" not in valid_df.columns:
            valid_df = valid_df.withColumn("fold", lit(0))
        df = valid_df.select(*to_column_names(features), "label", "fold", *key)
        training_set = cls(
            df, tuple(features), _count_by_fold_and_label(df), tuple(key)
        )
        if training_set.n_rows <= MAX_DEALT_ROWS:
            return training_set.dealt(
                max(MIN_TASKS, math.ceil(training_set.n_rows / ROWS_PER_TASK))
            )
        return training_set if is_stored else replace(training_set, rows=stage(df))

    def dealt(self, n_partitions: int) -> Self:
        """Return a copy that is repartitioned and sorted deterministically by row content."""
        order = random_order(self.rows.columns, "layout")
        df = self.rows.repartition(n_partitions, order[0]).sortWithinPartitions(*order)
        return replace(self, rows=checkpoint(df))

    def sampled(self, max_rows_per_label: int, seed: int = 0) -> Self:
        """Return a stratified sample capped at ``max_rows_per_label``, using a seeded hash.

        With a key, sampling needs no shuffle; without one, a single shuffle numbers the duplicates.
        """
        if max(self.class_sizes) <= max_rows_per_label:
            return self
        keyed_df = self.rows if self.key else with_copy_id(self.rows)
        order = random_order(self.key or ["copy_id"], f"sample/{seed}")
        sample_sizes = {"is_chosen": least("n_rows", lit(max_rows_per_label))}
        sampled_df = flag_first_rows(keyed_df, "label", order, sample_sizes).filter(
            "is_chosen"
        )
        staged_df = stage(sampled_df.select(self.rows.columns))
        return replace(self, rows=staged_df, counts=_count_by_fold_and_label(staged_df))

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.counts.values())

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The row counts of the negative and positive classes."""
        n_positive = sum(count for (_, label), count in self.counts.items() if label)
        return self.n_rows - n_positive, n_positive

    def without_fold(self, fold: int) -> Self:
        """Return the training set with ``fold`` excluded."""
        counts = {key: count for key, count in self.counts.items() if key[0] != fold}
        return replace(self, rows=self.rows.filter(f"fold != {fold}"), counts=counts)

    def only_fold(self, fold: int) -> DataFrame:
        """Return one fold's rows, coalescing partitions because each task reloads the models."""
        n_rows = sum(
            count for (fold_id, _), count in self.counts.items() if fold_id == fold
        )
        n_partitions = max(MIN_TASKS, math.ceil(n_rows / ROWS_PER_TASK))
        return self.rows.filter(f"fold = {fold}").coalesce(n_partitions)

    def class_weights(self, weighting: str) -> tuple[float, float]:
        """Return the negative and positive class weights for one of ``WEIGHTINGS``.

        ``balanced`` and ``ratio`` both give the classes equal total weight. ``balanced`` keeps the
        sum of weights equal to the row count; ``ratio`` keeps the negative weight at 1.
        """
        n_negative, n_positive = self.class_sizes
        if not (n_negative and n_positive):
            raise ValueError("Fitting needs rows of both labels.")
        return {
            "none": (1.0, 1.0),
            "balanced": (
                self.n_rows / (2 * n_negative),
                self.n_rows / (2 * n_positive),
            ),
            "ratio": (1.0, n_negative / n_positive),
        }[weighting]

    def total_weight(self, weighting: str) -> float:
        """Return the sum of all row weights."""
        weights_and_sizes = zip(
            self.class_weights(weighting), self.class_sizes, strict=True
        )
        return sum(weight * size for weight, size in weights_and_sizes)

    def weighted(self, weighting: str) -> DataFrame:
        """Return the MLlib input columns ``features``, ``label`` and ``weight``."""
        negative_weight, positive_weight = self.class_weights(weighting)
        return self.rows.select(
            feature_vector(self.features).alias("features"),
            expr("double(label) AS label"),
            expr(
                f"if(label = 1, {positive_weight!r}D, {negative_weight!r}D) AS weight"
            ),
        )


def _count_by_fold_and_label(df: DataFrame) -> dict[tuple[int, int], int]:
    return {row[:2]: row[2] for row in df.groupBy("fold", "label").count().collect()}
