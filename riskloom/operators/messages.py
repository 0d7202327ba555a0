"""Decoding, validating and encoding messages.

A message is *readable* if its payload is a single JSON object in valid UTF-8. It is *scorable* if
every expected field also holds a number that is finite as a 32-bit float. Field names are
case-sensitive, and quoted numbers are rejected. All functions except ``profile_message_fields``
support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, try_validate_utf8

from riskloom.functions import json_text
from riskloom.functions.features import is_complete
from riskloom.functions.sql_text import (
    expand_struct_once,
    identifier,
    is_finite,
    literal,
)
from riskloom.schema import FEATURES, column_of, to_column_names
from riskloom.session import checkpoint
from riskloom.sources.tables import create_small_dataframe

MESSAGE_KEY = ("partition_no", "offset_no")


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``no_payload`` or ``not_utf8``) and, if ok, ``message_text``."""
    text = try_validate_utf8(col("payload").cast("string"))
    status = """CASE WHEN payload IS NULL THEN 'no_payload'
                     WHEN message_text IS NULL THEN 'not_utf8' ELSE 'ok' END"""
    return messages_df.withColumn("message_text", text).withColumn(
        "status", expr(status)
    )


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a float column per field (null unless numeric), plus ``readable`` and ``scorable``."""
    columns = ", ".join(map(identifier, to_column_names(fields)))
    parsed_fields = f"{expand_struct_once(json_text.parse_numeric_fields('payload', fields))} AS ({columns}, _damage)"
    checks = {"readable": expr("_damage IS NULL"), "scorable": is_complete(fields)}
    return (
        messages_df.selectExpr("*", parsed_fields).withColumns(checks).drop("_damage")
    )


def filter_scorable_messages(
    messages_df: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep the scorable messages, with a float column for each field."""
    return (
        parse_messages(messages_df, fields)
        .filter("scorable")
        .drop("readable", "scorable")
    )


def parse_results(
    messages_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse result messages, marking scorable ones with a prediction of 0 or 1 as ``valid``."""
    parsed_df = parse_messages(messages_df, [*features, "prediction"])
    return parsed_df.withColumn("valid", expr("scorable AND prediction IN (0, 1)"))


def with_identifiers(messages_df: DataFrame, schema: str) -> DataFrame:
    """Add a column for each payload field in ``schema``, such as ``"form_id STRING"``."""
    identifiers = from_json(col("payload").cast("string"), schema)
    return messages_df.withColumn("_members", identifiers).select(
        *messages_df.columns, "_members.*"
    )


def explain_rejects(
    parsed_df: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the source metadata, raw payload and ``reason`` for parsed, unscorable messages.

    The reason is ``empty``, ``malformed`` or ``bad_field``. For ``bad_field``, ``bad_feature``
    names the first field that is not a finite number.
    """
    when_clauses = " ".join(
        f"WHEN NOT {is_finite(identifier(column_of(field)))} THEN {literal(field)}"
        for field in fields
    )
    return parsed_df.selectExpr(
        "topic",
        *MESSAGE_KEY,
        "sent_at",
        "msg_key",
        "payload",
        """CASE WHEN readable THEN 'bad_field'
                WHEN length(payload) > 0 THEN 'malformed' ELSE 'empty' END AS reason""",
        f"CASE WHEN NOT readable THEN NULL {when_clauses} END AS bad_feature",
    )


def encode_inputs(
    df: DataFrame, features: Sequence[str] = FEATURES, identifiers: Sequence[str] = ()
) -> DataFrame:
    """Serialise rows, including incomplete ones, as JSON payloads for the input topic."""
    return df.select(
        json_text.to_numeric_json_object(features, identifiers).alias("payload")
    )


def encode_results(
    scored_df: DataFrame,
    features: Sequence[str] = FEATURES,
    identifiers: Sequence[str] = (),
) -> DataFrame:
    """Serialise each scored row's features, ``prediction`` and any ``identifiers`` as JSON."""
    payload = json_text.to_json_object([*features, "prediction", *identifiers])
    return scored_df.select(payload.alias("payload"))


def profile_message_fields(
    messages_df: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Count values by category for each expected or extra top-level field in readable messages."""
    # Fast path: a scorable message with one colon per field contains exactly the expected fields,
    # so it needs no further parsing.
    matches_schema = f"scorable AND regexp_count(string(payload), ':') = {len(fields)}"
    members = f"if({matches_schema}, NULL, {json_text.parse_object_members('string(payload)')}) AS members"
    readable_df = (
        parse_messages(messages_df, fields).filter("readable").selectExpr(members)
    )
    exploded_df = readable_df.selectExpr(
        "members IS NULL AS is_regular",
        "posexplode_outer(members) AS (place, member_name, member)",
    )
    metrics = {
        "n_finite": f"member.kind = 'number' AND {is_finite('member.value')}",
        "n_not_finite": f"member.kind = 'number' AND NOT {is_finite('member.value')}",
        "n_null": "member.kind = 'null'",
        "n_wrong_type": "member.kind = 'other'",
    }
    counts_df = checkpoint(
        exploded_df.groupBy("member_name").agg(
            *(
                expr(f"count_if({condition}) AS {metric}")
                for metric, condition in metrics.items()
            ),
            expr("count_if(ifnull(place, 0) = 0) AS n_messages"),
            expr("count_if(is_regular) AS n_regular"),
        )
    )
    n_readable, n_conforming = (
        counts_df.groupBy().sum("n_messages", "n_regular").fillna(0).first()
    )
    conforming_counts_df = create_small_dataframe(
        messages_df.sparkSession,
        [(field, n_conforming) for field in fields],
        "member_name STRING, n_finite BIGINT",
    )
    totals_df = (
        counts_df.filter("member_name IS NOT NULL")
        .unionByName(conforming_counts_df, allowMissingColumns=True)
        .groupBy("member_name")
        .agg(*(expr(f"ifnull(sum({metric}), 0) AS {metric}") for metric in metrics))
    )
    return totals_df.select(
        "member_name",
        col("member_name").isin(*fields).alias("is_feature"),
        expr(f"{n_readable} - {' - '.join(metrics)} AS n_absent"),
        *metrics,
    )
