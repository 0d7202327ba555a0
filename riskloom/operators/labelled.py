"""Validation, profiling and class weighting for labelled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_divide

from riskloom.functions.features import is_complete
from riskloom.operators.lookups import LookupTable
from riskloom.schema import FEATURES, LABEL_COLUMN
from riskloom.sources.tables import create_small_dataframe


def filter_usable_rows(
    df: DataFrame, label_column: str = LABEL_COLUMN, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep rows with finite features and a label of 0 or 1, returned as the integer ``label``."""
    valid_df = df.filter(col(label_column).isin(0, 1) & is_complete(features))
    return valid_df.withColumnRenamed(label_column, "label").withColumn(
        "label", expr("int(label = 1)")
    )


def with_balanced_weights(df: DataFrame, label_column: str = "label") -> DataFrame:
    """Add a ``weight`` column with mean 1 that gives every class the same total weight."""
    # The unpartitioned window only processes one row per class.
    window = Window.partitionBy()
    class_weight = F.sum("count").over(window) / (
        count("*").over(window) * col("count")
    )
    weights_df = (
        df.groupBy(label_column)
        .count()
        .select(label_column, class_weight.alias("weight"))
    )
    return LookupTable(weights_df).attach(
        df, [label_column], spread_by=struct(*df.columns)
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Return both class counts and the positive class weight that balances them."""
    counts_df = df.selectExpr(
        "count_if(label = 0) AS n_negative", "count_if(label = 1) AS n_positive"
    )
    return counts_df.withColumn(
        "positive_weight", try_divide("n_negative", "n_positive")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile numeric columns in one scan: null, NaN and infinite counts and finite-value stats."""
    values_df = df.unpivot([], df.columns, "column_name", "value")
    frequencies_df = values_df.groupBy(
        "column_name", expr("double(value) AS value")
    ).count()
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        [(column, None, 0) for column in df.columns],
        "column_name STRING, value DOUBLE, count BIGINT",
    )
    return (
        frequencies_df.union(zero_counts_df)
        .withColumn("finite", expr("if(abs(value) < double('inf'), value, NULL)"))
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            expr("sum(if(isnan(value), count, 0)) AS n_nan"),
            expr("sum(if(abs(value) = double('inf'), count, 0)) AS n_infinite"),
            expr("sum(if(finite IS NULL, 0, count)) AS n_finite"),
            expr("count(finite) AS n_distinct"),
            expr("min(finite) AS min_value"),
            expr("max(finite) AS max_value"),
            expr("sum(finite * count) AS total"),
        )
        .withColumn("mean_value", try_divide("total", "n_finite"))
        .drop("total")
    )
