"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from riskloom.functions.sql_text import identifier

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Number of intermediate merge groups, so that no single task has to merge every task's sketch.
MERGE_GROUPS = 256


def percentile_cutoffs(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return exact ``n_rows`` and an observed value as ``cutoff`` per group and percentile."""
    quantiles = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY).alias("cutoffs"),
    )
    return group_stats.selectExpr("*", "posexplode(cutoffs) AS (place, cutoff)").select(
        group_col,
        lit(list(percentiles))[col("place")].alias("percent_below"),
        "n_rows",
        "cutoff",
    )


def distinct_over_time(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count rows per period, and estimate per-period and cumulative distinct ``columns`` values."""
    sketches = df.groupBy(period_col).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(*columns), DISTINCT_PRECISION).alias("sketch"),
    )
    # The unpartitioned window processes only one sketch per period.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(period_col))
    return sketches.select(
        period_col,
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_distinct"),
        hll_sketch_estimate(cumulative_sketch).alias("n_distinct_so_far"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find value combinations of finite float ``columns`` in at least ``min_support`` of the rows.

    False positives may appear, with frequencies down to ``0.75 * min_support``. The error in
    ``n_estimated`` is less than ``0.1 * min_support`` times the total row count.
    """
    # The sketch's count error is at most 3.5 * n_rows / max_tracked.
    max_tracked = math.ceil(40 / min_support)
    top_k = math.ceil(2 / min_support)
    # Adding 0 normalizes -0.0 to 0.0.
    item_sql = f"concat_ws(',', {', '.join(f'{identifier(column)} + 0F' for column in columns)})"
    partial_sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr("count(*) AS n_rows"),
        expr(f"approx_top_k_accumulate({item_sql}, {max_tracked}) AS sketch"),
    )
    # Group by a constant because an ungrouped merge fails in tasks with no input sketches.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr("sum(n_rows) AS n_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    items = merged_sketch.selectExpr(
        "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    value_exprs = (
        f"float(split(item, ',')[{i}]) AS {column}"
        for i, column in enumerate(map(identifier, columns))
    )
    frequent_items = items.filter(col("count") >= 0.85 * min_support * col("n_rows"))
    return frequent_items.selectExpr(*value_exprs, "count AS n_estimated")
