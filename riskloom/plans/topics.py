"""Batch jobs that publish to, read and audit message topics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.operators import progress
from riskloom.operators.messages import (
    MESSAGE_KEY,
    decode_messages,
    encode_inputs,
    profile_message_fields,
    parse_messages,
    parse_results,
    filter_scorable_messages,
)
from riskloom.schema import FEATURE_COLUMNS, FEATURES, SCORING_CONSUMER, to_column_names
from riskloom.session import scratch_path, stage
from riskloom.sources.csv_files import read_aligned_csv, read_header
from riskloom.sources.folders import overwrite_table
from riskloom.sources.tables import input_topic, past_result_topic, read_table
from riskloom.sources.topics import Topic


def publish_csv(
    spark: SparkSession,
    online_path: str,
    topic: Topic,
    quarantine_path: str | None = None,
    features: Sequence[str] | None = None,
) -> None:
    """Publish every row of the online CSV files, complete or not, as one JSON message.

    Each message contains ``features``, which defaults to all CSV columns. Lines with too many
    fields are not published; see ``read_aligned_csv``.
    """
    features = features or read_header(spark, online_path)
    online_df = read_aligned_csv(spark, online_path, features, quarantine_path)
    topic.publish(encode_inputs(online_df, features))


def read_as_text(spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
    """Read topics as text from the earliest offset, without committing consumer offsets."""
    messages = decode_messages(
        reduce(DataFrame.union, (topic.read(spark) for topic in topics))
    )
    return messages.select("topic", *MESSAGE_KEY, "status", "message_text")


def write_results_table(
    results: DataFrame,
    table_path: str,
    quarantine_path: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write and return a typed table of valid results, and quarantine invalid ones unchanged.

    Both directories are overwritten, so the job is idempotent.
    """
    columns = [*MESSAGE_KEY, "sent_at", *to_column_names(features), "prediction"]
    invalid_payload = expr("if(valid, NULL, payload)")
    parsed_df = stage(
        parse_results(results, features).withColumn("payload", invalid_payload)
    )
    overwrite_table(
        parsed_df.filter("NOT valid").select(*results.columns), quarantine_path
    )
    return overwrite_table(parsed_df.filter("valid").select(*columns), table_path)


def reconcile(inputs: DataFrame, results: DataFrame) -> DataFrame:
    """Return feature vectors whose valid result count differs from their scorable input count.

    Messages have no correlation ID, so both sides are grouped by feature values. Aggregating their
    union needs one shuffle and no join, and duplicates are pre-aggregated before the shuffle.
    """
    scorable_df = filter_scorable_messages(inputs).selectExpr(
        *FEATURE_COLUMNS, "true AS asked"
    )
    valid_df = (
        parse_results(results)
        .filter("valid")
        .selectExpr(*FEATURE_COLUMNS, "false AS asked")
    )
    counts = (
        scorable_df.union(valid_df)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            expr("count_if(asked) AS n_inputs"),
            expr("count_if(NOT asked) AS n_results"),
        )
    )
    finding_sql = """CASE WHEN n_inputs = 0 THEN 'unexpected'
                      WHEN n_results < n_inputs THEN 'lost' ELSE 'doubled' END"""
    return counts.filter("n_inputs != n_results").withColumn(
        "finding", expr(finding_sql)
    )


def read_input_with_consumed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input topic, adding an ``is_read`` flag for messages the scorer has consumed."""
    saved_offsets = read_table(spark, data_dir, "reader_offsets")
    return progress.mark_read(
        input_topic(data_dir).read(spark), saved_offsets, SCORING_CONSUMER
    )


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the input and past result topics as text."""
    return read_as_text(spark, [input_topic(data_dir), past_result_topic(data_dir)])


def read_prediction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the past result topic into a table of features and predictions."""
    output_dir = scratch_path(spark, "results")
    results = past_result_topic(data_dir).read(spark)
    return write_results_table(
        results, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def parse_input_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all input messages, including unscorable ones, into feature columns."""
    parsed_df = parse_messages(input_topic(data_dir).read(spark))
    return parsed_df.select(*MESSAGE_KEY, *FEATURE_COLUMNS, "scorable")


def message_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile input message fields for schema violations and extra fields added by producers."""
    return profile_message_fields(input_topic(data_dir).read(spark))


def reconcile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unexpected results for messages the scorer has consumed."""
    inputs = read_input_with_consumed_flag(spark, data_dir).filter("is_read")
    return reconcile(inputs, past_result_topic(data_dir).read(spark))


def reader_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag per partition of the input topics."""
    messages = read_table(spark, data_dir, "input_messages")
    return progress.compute_consumer_lag(
        messages, read_table(spark, data_dir, "reader_offsets")
    )


def find_blocking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the poison message in each partition that would stop a strict scorer after a restart."""
    return progress.blocking_messages(
        read_input_with_consumed_flag(spark, data_dir).filter("NOT is_read")
    )
