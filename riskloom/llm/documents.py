"""Shared helpers for operators on document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from riskloom.session import stage_with_size


def whole_text(text: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key(id_column: str, text: str) -> Column:
    """Return an (id, text hash) join key that distinguishes rows with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(
    docs: DataFrame, key: Column, keys_to_drop: DataFrame
) -> DataFrame:
    """Drop the rows whose ``key`` appears in the single-column DataFrame ``keys_to_drop``."""
    key_column = unique_column_name(docs, "unwanted")
    keys = stage_with_size(keys_to_drop.toDF(key_column))
    return docs.join(keys.join_side, key == col(key_column), "left_anti")
