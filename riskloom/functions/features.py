"""Expressions over a row's feature columns."""

from collections.abc import Sequence
from itertools import batched

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import identifier, is_finite
from riskloom.schema import FEATURES, to_column_names

_VALUES_PER_SUM = 7


def _cast_to_doubles(features: Sequence[str]) -> list[str]:
    return [f"double({identifier(column)})" for column in to_column_names(features)]


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Check that no feature is null, NaN or infinite. The result is never null.

    A 64-bit sum of 32-bit values is finite if and only if every value is, and is faster to compile
    and run than per-column checks. The sums are short because Catalyst's constraint propagation
    takes exponential time when many columns of a single filter term are renamed later.
    """
    sums = (
        " + ".join(terms)
        for terms in batched(_cast_to_doubles(features), _VALUES_PER_SUM)
    )
    return expr(" AND ".join(map(is_finite, sums)))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the features as a dense array of doubles, in the given order."""
    return expr(f"array({', '.join(_cast_to_doubles(features))})")


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Return the features as a dense MLlib vector, in the given order."""
    return array_to_vector(feature_array(features))


def weighted_sum(features: Sequence[str], weights: str) -> str:
    """Build SQL for the double-precision dot product of the features and the ``weights`` array."""
    indexed_values = enumerate(_cast_to_doubles(features))
    return " + ".join(f"get({weights}, {i}) * {value}" for i, value in indexed_values)
