"""Jobs that ingest, validate and split the labelled CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.store import load_catalogue_model
from riskloom.operators.exports import (
    LINE_KEY,
    compare_headers,
    infer_column_types,
    parse_exports,
)
from riskloom.operators.splits import OFFLINE_ONLINE, stratified_split
from riskloom.schema import (
    EXPORT_LABEL,
    FEATURE_COLUMNS,
    FEATURES,
    LABEL,
    LABEL_COLUMN,
    column_of,
)
from riskloom.session import scratch_path, stage
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.folders import overwrite_table
from riskloom.sources.tables import read_table


def _filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'ok'").drop("status", "line_text")


def _filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status != 'ok'").select(*LINE_KEY, "status", "line_text")


def ingest_exports(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to a typed table and quarantine the rest with their raw text and reason.

    Overwrites both directories and returns the two tables as written.
    """
    parsed_df = stage(parse_exports(lines))
    valid_df = overwrite_table(_filter_accepted(parsed_df), table_path)
    return valid_df, overwrite_table(_filter_rejected(parsed_df), quarantine_path)


def offline_label(label: str) -> str:
    """Return the label name used in the offline files. Only the survey export label is renamed."""
    return LABEL if label == EXPORT_LABEL else label


def split_exports(
    lines: DataFrame,
    offline_path: str,
    online_path: str,
    quarantine_path: str,
    seed: int = 0,
    label: str = EXPORT_LABEL,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write a stratified 80/20 split of the valid lines to two CSV directories.

    The offline output includes the label for training; the online output omits it for scoring.
    Invalid lines are quarantined. All three directories are overwritten. Returns the valid lines
    as typed rows with their split name in ``side``.
    """
    parsed_df = stage(parse_exports(lines, label, features))
    overwrite_table(_filter_rejected(parsed_df), quarantine_path)
    split_df = stratified_split(
        _filter_accepted(parsed_df), LINE_KEY, OFFLINE_ONLINE, LABEL_COLUMN, seed=seed
    )
    label_name = offline_label(label)
    offline_df = split_df.filter("side = 'offline'").withColumnRenamed(
        LABEL_COLUMN, column_of(label_name)
    )
    write_csv(offline_df, offline_path, [label_name, *features])
    write_csv(split_df.filter("side = 'online'"), online_path, features)
    return split_df


def split_survey_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``survey_lines`` into offline and online CSV directories and return their contents."""
    output_dir = scratch_path(spark, "split")
    lines = read_table(spark, data_dir, "survey_lines")
    split_exports(
        lines,
        f"{output_dir}/offline",
        f"{output_dir}/online",
        f"{output_dir}/quarantine",
    )
    offline_df = read_csv(spark, f"{output_dir}/offline", [LABEL, *FEATURES])
    online_df = read_csv(spark, f"{output_dir}/online", FEATURES)
    return offline_df.selectExpr("'offline' AS side", "*").unionByName(
        online_df.selectExpr("'online' AS side", "*"), allowMissingColumns=True
    )


def ingest_survey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``survey_lines`` and return each data line's status, with parsed values if valid."""
    output_dir = scratch_path(spark, "ingest")
    lines = read_table(spark, data_dir, "survey_lines")
    valid_df, rejected_df = ingest_exports(
        lines, f"{output_dir}/rows", f"{output_dir}/quarantine"
    )
    combined_df = valid_df.selectExpr("*", "'ok' AS status").unionByName(
        rejected_df, allowMissingColumns=True
    )
    return combined_df.select(*LINE_KEY, "status", LABEL_COLUMN, *FEATURE_COLUMNS)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each export, and count its missing values."""
    return infer_column_types(read_table(spark, data_dir, "survey_lines"))


def check_csv_feature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export's columns match the deployed model's features by position."""
    features = load_catalogue_model(spark, data_dir).features
    return compare_headers(read_table(spark, data_dir, "survey_lines"), features)
