"""Drift detection by comparing feature distributions between tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode_outer

from riskloom.functions.features import feature_array
from riskloom.functions.sql_text import literal_array
from riskloom.schema import FEATURES, to_column_names
from riskloom.session import checkpoint


def histograms(
    complete_df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count rows by ``feature`` and ``bucket``, the floor of the feature value."""
    values_df = complete_df.select(
        *by, posexplode_outer(feature_array(features)).alias("feature_no", "value")
    )
    # floor() returns a BIGINT. Values that would overflow it are already integers.
    bucket = expr("if(abs(value) < 1e18, double(floor(value)), value) AS bucket")
    counts_df = values_df.groupBy(*by, "feature_no", bucket).count()
    feature_name = f"{literal_array(to_column_names(features))}[feature_no] AS feature"
    return counts_df.selectExpr(*by, feature_name, "bucket", "count")


def distance_from_baseline(
    observed_df: DataFrame, baseline_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and the total variation ``distance`` (0 to 1) per observed histogram.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of positive
    differences, which needs only the observed buckets. The distance is null for an empty baseline.
    """
    baseline_df = checkpoint(baseline_df)
    expected_df = _with_proportions(baseline_df, ["feature"])
    proportions_df = _with_proportions(observed_df, [*by, "feature"]).join(
        expected_df.selectExpr("feature", "bucket", "share AS expected"),
        ["feature", "bucket"],
        "left",
    )
    total_variation = "least(sum(greatest(share - ifnull(expected, 0), 0)), 1)"
    distance = "double(NULL)" if baseline_df.isEmpty() else total_variation
    return proportions_df.groupBy(*by, "feature", "n_rows").agg(
        expr(distance).alias("distance")
    )


def _with_proportions(counts_df: DataFrame, group_keys: list[str]) -> DataFrame:
    totals_df = counts_df.groupBy(*group_keys).agg(F.sum("count").alias("n_rows"))
    return counts_df.join(totals_df, group_keys).withColumn(
        "share", expr("count / n_rows")
    )
