"""Feature medians and imputation for messages with a few missing fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, expr, posexplode

from riskloom.functions import json_text
from riskloom.functions.features import feature_array
from riskloom.functions.sql_text import (
    expand_struct_once,
    identifier,
    is_finite,
    let,
    literal,
    literal_array,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.schema import FEATURES, column_of

MAX_MISSING_FIELDS = 3


def compute_feature_medians(
    complete_df: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Return each feature's exact lower median, or an empty dict if there are no rows.

    A single scan aggregates counts by value, so low-cardinality features shuffle very little data.
    """
    values_df = complete_df.select(
        posexplode(feature_array(features)).alias("feature_no", "value")
    )
    counts_df = values_df.groupBy("feature_no", "value").agg(count("*").alias("n"))
    cumulative_df = with_running_totals(
        counts_df, "value", ["n"], within=["feature_no"]
    )
    medians_df = cumulative_df.filter(
        "(n_total + 1) DIV 2 BETWEEN n_so_far - n + 1 AND n_so_far"
    )
    return {
        features[i]: value
        for i, value in sorted(medians_df[values_df.columns].collect())
    }


def find_missing_fields(
    parsed_df: DataFrame,
    fields: Sequence[str],
    fill_values: Mapping[str, float],
    max_missing: int = MAX_MISSING_FIELDS,
) -> DataFrame:
    """Add ``unanswered`` (the missing fields) and ``fillable`` (whether they can be imputed).

    A field is missing if it is absent, null or an unquoted NaN. A message is fillable if at most
    ``max_missing`` fields are missing, each has a fill value, and all others are finite numbers.
    """
    member = "members[name]"
    is_number = f"{member}.kind = 'number'"
    is_missing = f"{member} IS NULL OR {member}.kind = 'null' OR {is_number} AND isnan({member}.value)"
    is_valid = f"{is_number} AND {is_finite(f'{member}.value')}"
    field_summary = f"""named_struct(
        'unanswered', filter({literal_array(fields)}, name -> {is_missing}),
        'n_answered', size(filter({literal_array(fields)}, name -> {is_valid})))"""
    members = json_text.parse_object_members("string(payload)")
    n_imputable = f"size(array_intersect(unanswered, {literal_array(fill_values)}))"
    is_fillable = f"readable AND {n_imputable} <= {max_missing} AND n_answered + {n_imputable} = {len(fields)}"
    with_summary_df = parsed_df.selectExpr(
        "*", expand_struct_once(let("members", members, field_summary))
    )
    return with_summary_df.withColumn("fillable", expr(is_fillable)).drop("n_answered")


def impute_missing_fields(
    fillable_df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Impute the ``unanswered`` fields from ``fill_values`` and list them in ``filled_names``."""
    imputed_columns = {
        column_of(name): expr(
            f"if(array_contains(unanswered, {literal(name)}), float({value!r}D), "
            f"{identifier(column_of(name))})"
        )
        for name, value in fill_values.items()
    }
    return fillable_df.withColumns(
        {**imputed_columns, "filled_names": array_join("unanswered", ",")}
    )
