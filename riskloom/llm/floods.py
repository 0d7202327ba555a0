"""Mitigate data skew by salting hot keys, such as those from null ids or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from riskloom.session import stage, stage_with_size

MAX_ROWS_PER_HASH = 100


def salt_skewed_hashes(
    df: DataFrame, column: str, weight: Column
) -> tuple[DataFrame, int]:
    """Add a per-row salt to hashes in ``column`` shared by more than ``MAX_ROWS_PER_HASH`` rows.

    The pass that detects hot keys also sums ``weight``, and the total is returned with the rows.
    Salted hashes depend on each row's position in the input, so they are staged to shared storage
    to stay stable across task retries. All other rows are unchanged.
    """
    key_stats = df.groupBy(column).agg(
        count("*").alias("n_rows"), F.sum(weight).alias("weight")
    )
    hot_key = when(col("n_rows") > MAX_ROWS_PER_HASH, col(column)).alias(column)
    hot_keys = stage_with_size(
        key_stats.groupBy(hot_key).agg(F.sum("weight").alias("weight"))
    )
    n_hot_keys, total_weight = hot_keys.rows.agg(count(column), F.sum("weight")).first()
    if not n_hot_keys:
        return df, total_weight or 0
    skewed, unskewed = (
        df.join(hot_keys.join_side, column, how) for how in ("left_semi", "left_anti")
    )
    salted = stage(
        skewed.withColumn(column, xxhash64(column, monotonically_increasing_id()))
    )
    return unskewed.union(salted), total_weight
