"""Parsing CSV exports with varying schemas, given as ``file_name``, ``line_no`` and ``line_text``.

Line 1 of a file is its header. Later lines are data lines unless they are empty or only spaces.
Lines are processed in their existing partitions, so one very large file is no slower than many
small ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions import csv_text
from riskloom.functions.sql_text import (
    expand_struct_once,
    identifier,
    is_finite,
    let,
    literal,
    literal_array,
)
from riskloom.operators.lookups import LookupTable
from riskloom.schema import EXPORT_LABEL, FEATURES, LABEL_COLUMN, to_column_names

LINE_KEY = ("file_name", "line_no")

_LINE_CONTENT = csv_text.without_line_end("line_text")
_IS_DATA_LINE = f"line_no > 1 AND trim({_LINE_CONTENT}) != ''"


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    column_names = csv_text.split_fields(
        csv_text.without_byte_order_mark(_LINE_CONTENT)
    )
    return lines_df.filter("line_no = 1").selectExpr(
        "file_name", f"{column_names} AS names"
    )


def parse_exports(
    lines_df: DataFrame, label: str = EXPORT_LABEL, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each data line using its file's header, and add a validation ``status``.

    The status is the first match among ``bad_header`` (the label or a feature column is missing),
    ``too_many_fields``, ``bad_feature`` (not a finite number), ``bad_label`` (not 0 or 1) and
    ``ok``. The features and the label (renamed to ``LABEL_COLUMN``) are floats on ``ok`` lines and
    null otherwise. Only rejected lines keep their ``line_text``.
    """
    required_columns = literal_array([label, *features])
    layouts_df = _parse_headers(lines_df).selectExpr(
        "file_name",
        "size(names) AS width",
        f"transform({required_columns}, name -> int(array_position(names, name)) - 1) AS places",
    )
    layouts_df = layouts_df.filter("NOT array_contains(places, -1)")
    joined_df = LookupTable(layouts_df).attach(
        lines_df, ["file_name"], spread_by="line_no", how="left"
    )

    status = f"""CASE
        WHEN places IS NULL THEN 'bad_header'
        WHEN size(fields) > width THEN 'too_many_fields'
        WHEN NOT forall(slice(numbers, 2, {len(features)}), answer -> {is_finite("answer")})
            THEN 'bad_feature'
        WHEN numbers[0] = 0 OR numbers[0] = 1 THEN 'ok'
        ELSE 'bad_label' END"""
    numbers = csv_text.numbers_at("line_text", "fields", "places")
    parse_result = let(
        "numbers", numbers, f"named_struct('status', {status}, 'numbers', numbers)"
    )
    parsed_df = joined_df.filter(_IS_DATA_LINE).selectExpr(
        *LINE_KEY,
        "line_text",
        expand_struct_once(
            let("fields", csv_text.split_fields(_LINE_CONTENT), parse_result)
        ),
    )
    value_exprs = (
        f"get(if(status = 'ok', numbers, NULL), {i}) AS {identifier(column)}"
        for i, column in enumerate([LABEL_COLUMN, *to_column_names(features)])
    )
    rejected_text = "if(status = 'ok', NULL, line_text) AS line_text"
    return parsed_df.selectExpr(*LINE_KEY, "status", *value_exprs, rejected_text)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer ``bigint``, ``double`` or ``string`` for each column of each file from all its values.

    Absent and empty values, ``NA`` and ``NaN`` count as missing, and any missing value widens an
    integer column to ``double``. Lines with more fields than their header are ignored.
    """
    data_lines_df = lines_df.filter(_IS_DATA_LINE)
    fields_df = data_lines_df.withColumn(
        "fields", expr(csv_text.split_fields(_LINE_CONTENT))
    )
    values_df = fields_df.selectExpr(
        "file_name",
        "size(fields) AS width",
        "posexplode_outer(fields) AS (place, value)",
    )
    is_integer = (
        f"NOT contains(value, '.') AND value RLIKE {literal(csv_text.WHOLE_NUMBER)}"
    )
    # Group by field count so that lines with too many fields can be excluded after aggregation.
    counts_by_width_df = values_df.groupBy("file_name", "place", "width").agg(
        expr("count(*) AS n_values"),
        expr("count_if(trim(value) NOT IN ('', 'NA', 'NaN')) AS n_present"),
        expr(f"count_if(value RLIKE {literal(csv_text.NUMBER)}) AS n_numbers"),
        expr(f"count_if({is_integer}) AS n_whole"),
    )
    columns_df = _parse_headers(lines_df).selectExpr(
        "file_name",
        "size(names) AS header_width",
        "posexplode_outer(names) AS (place, column_name)",
    )
    sum_exprs = (
        expr(f"sum(if(width <= header_width, {count_column}, 0)) AS {count_column}")
        for count_column in ("n_values", "n_present", "n_numbers", "n_whole")
    )
    counts_df = (
        columns_df.join(counts_by_width_df, ["file_name", "place"], "left")
        .groupBy("file_name", "place", "column_name")
        .agg(*sum_exprs)
        .withColumn("n_lines", F.max("n_values").over(Window.partitionBy("file_name")))
    )
    return counts_df.selectExpr(
        "file_name",
        "place + 1 AS column_no",
        "column_name",
        "n_lines - n_present AS n_missing",
        """CASE WHEN n_lines = 0 OR n_numbers < n_present THEN 'string'
                WHEN n_whole = n_lines THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
    )


def compare_headers(
    lines_df: DataFrame, features: Sequence[str], label: str = EXPORT_LABEL
) -> DataFrame:
    """Report how each file's header differs from the ordered list ``features``."""
    files_df = lines_df.groupBy("file_name").agg(
        expr(f"count_if({_IS_DATA_LINE}) AS n_lines")
    )
    headers_df = files_df.join(_parse_headers(lines_df), "file_name", "left")
    expected = literal_array(features)
    actual = f"array_remove(names, {literal(label)})"
    return headers_df.withColumn("names", expr("ifnull(names, array())")).selectExpr(
        "file_name",
        "n_lines",
        f"array_contains(names, {literal(label)}) AS has_label",
        f"array_join(array_except({expected}, names), ',') AS missing_names",
        f"""array_join(filter({actual}, name -> NOT array_contains({expected}, name)), ',')
            AS extra_names""",
        f"{actual} = {expected} AS same_order",
    )
