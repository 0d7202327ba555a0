"""Positive-class classification metrics, computed from ``label`` and ``prediction`` columns.

MLlib's ``f1`` averages over both classes, which overstates performance when the positive class is
rare. These metrics cover label 1 only and are never weighted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Numerator and denominator of each metric, in terms of the confusion matrix counts.
RATIO_METRICS = {
    "precision_1": ("tp", "tp + fp"),
    "recall_1": ("tp", "tp + fn"),
    "false_alarm_rate": ("fp", "fp + tn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def confusion_counts() -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with a null input."""
    return [
        expr("count_if(prediction = 1 AND label = 1) AS tp"),
        expr("count_if(prediction = 1 AND label = 0) AS fp"),
        expr("count_if(prediction = 0 AND label = 1) AS fn"),
        expr("count_if(prediction = 0 AND label = 0) AS tn"),
    ]


def ratio(name: str) -> Column:
    """Return a metric from ``RATIO_METRICS``, aliased as ``name``. A zero denominator yields 0."""
    numerator, denominator = RATIO_METRICS[name]
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)").alias(name)


def ratio_metrics(*names: str) -> list[Column]:
    """Return a column for each named metric in ``RATIO_METRICS``."""
    return [ratio(name) for name in names]
