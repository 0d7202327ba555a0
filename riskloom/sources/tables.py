"""The standard tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import (
    EXPORT_LABEL_COLUMN,
    FEATURE_COLUMNS,
    INPUT_TOPIC,
    LABEL_COLUMN,
    MESSAGE_SCHEMA,
    PAST_RESULT_TOPIC,
)
from riskloom.sources.folders import create_file_stream_reader
from riskloom.sources.topics import FolderTopic

NODES_TYPE = (
    "ARRAY<STRUCT<feature STRING, threshold DOUBLE, low INT, high INT, leaf DOUBLE>>"
)
_FEATURES_DDL = ", ".join(f"{column} FLOAT" for column in FEATURE_COLUMNS)

# Read schema for each table, limited to the columns that jobs use.
TABLE_SCHEMAS = {
    "survey_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "survey_rows": f"{EXPORT_LABEL_COLUMN} FLOAT, {_FEATURES_DDL}",
    "offline_rows": f"row_id BIGINT, {LABEL_COLUMN} FLOAT, {_FEATURES_DDL}",
    "online_rows": _FEATURES_DDL,
    "input_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "reader_offsets": (
        "reader_name STRING, topic STRING, partition_no BIGINT, next_offset BIGINT, "
        "saved_at TIMESTAMP"
    ),
    "saved_models": (
        "model_name STRING, family STRING, features ARRAY<STRING>, intercept DOUBLE, "
        "coefficients ARRAY<DOUBLE>"
    ),
    "model_trees": f"tree_id BIGINT, model_name STRING, nodes {NODES_TYPE}",
    "embeddings": "vec_id BIGINT, label INT",
    "events": "event_id BIGINT, props STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a file stream."""
    reader = create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name), recursiveFileLookup=True)


def input_topic(data_dir: str) -> FolderTopic:
    """Return the topic of input messages to score."""
    return FolderTopic(INPUT_TOPIC, table_path(data_dir, "input_messages"))


def past_result_topic(data_dir: str) -> FolderTopic:
    """Return the topic of results published by a previous deployment."""
    return FolderTopic(PAST_RESULT_TOPIC, table_path(data_dir, "result_messages"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
