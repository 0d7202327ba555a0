"""Common representation for binary classifiers, whether trained here or imported."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.schema import FEATURES, to_column_names

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

# In order of preference: ties are broken in favour of the simpler family.
FAMILIES = (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES)


class PackedTrees(NamedTuple):
    """``trees`` packed for traversal during scoring, with feature indices into ``features``.

    ``table`` is staged in tree order, in files that are small enough to be read in full.
    """

    trees: DataFrame
    features: tuple[str, ...]
    table: DataFrame


@dataclass(frozen=True, eq=False)
class Model:
    """A binary classifier that resolves features by name, independent of column order.

    =================== =================================== =============== ================
    family              score                               probability     predicts 1 above
    =================== =================================== =============== ================
    logistic_regression intercept + coefficients . features sigmoid(score)  0
    random_forest       mean of leaf values                 score           0.5
    boosted_trees       intercept + sum of leaf values      sigmoid(score)  0
    =================== =================================== =============== ================

    ``trees`` has the columns ``tree_id`` and ``nodes``, an array of structs of ``feature``,
    ``threshold``, ``low``, ``high`` and ``leaf``. Traversal starts at node 0 and follows ``low`` if
    the feature value is at most the threshold, otherwise ``high``, until ``leaf`` is not null.

    ``n_rows`` is the number of training rows, if known.
    ``packing`` caches the packed trees for scoring; it is ignored if ``trees`` is replaced.
    """

    name: str
    family: str
    features: tuple[str, ...]
    intercept: float = 0.0
    coefficients: tuple[float, ...] = ()
    trees: DataFrame | None = None
    n_rows: int | None = None
    packing: PackedTrees | None = None

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(f"Model {self.name} has the unknown family {self.family}.")
        if self.family == LOGISTIC_REGRESSION:
            if len(self.coefficients) != len(self.features):
                raise ValueError(
                    f"Model {self.name} needs one coefficient per feature."
                )
        elif self.trees is None:
            raise ValueError(f"Model {self.name} needs trees.")

    @property
    def cutoff(self) -> float:
        """The decision threshold: the model predicts 1 for scores above it."""
        return 0.5 if self.family == RANDOM_FOREST else 0.0

    @property
    def fields(self) -> tuple[str, ...]:
        """Feature names in file and message order; the survey feature set uses survey order."""
        return FEATURES if set(self.features) == set(FEATURES) else self.features

    def terms(self) -> list[tuple[str, float]]:
        """Return a logistic model's coefficients by column name, and its ``intercept``."""
        named_coefficients = zip(
            to_column_names(self.features), self.coefficients, strict=True
        )
        return [*named_coefficients, ("intercept", self.intercept)]
