"""Clean messages with any numeric schema and forward them to another topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.json_text import to_json_object
from riskloom.functions.sql_text import identifier
from riskloom.operators.messages import parse_messages, with_identifiers
from riskloom.schema import to_column_names
from riskloom.session import scratch_path
from riskloom.sources.tables import stream_table
from riskloom.sources.topics import Topic, open_topic
from riskloom.streaming.batches import start_foreach_batch


def start_relay(
    messages: DataFrame,
    fields: Sequence[str],
    passthrough_columns: Sequence[str],
    topic: Topic,
    progress_path: str,
    follow: bool = False,
) -> StreamingQuery:
    """Publish one JSON message per input message, even if the input is malformed.

    Each output contains ``passthrough_columns`` and any ``fields`` with a finite numeric value.
    """
    finite_exprs = (
        f"if(abs({column}) < float('inf'), {column}, NULL) AS {column}"
        for column in map(identifier, to_column_names(fields))
    )
    cleaned_df = parse_messages(messages, fields).selectExpr(
        *map(identifier, passthrough_columns), *finite_exprs
    )
    payloads_df = cleaned_df.select(
        to_json_object([*passthrough_columns, *fields]).alias("payload")
    )
    return start_foreach_batch(payloads_df, topic.publish, progress_path, follow)


def stream_parse_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ``event_id`` with the numeric ``k`` from ``props``, then read the topic back."""
    scratch_dir = scratch_path(spark, "relay")
    topic = open_topic(f"{scratch_dir}/topics", "event_numbers")
    events_df = stream_table(spark, data_dir, "events").withColumnRenamed(
        "props", "payload"
    )
    start_relay(
        events_df, ["k"], ["event_id"], topic, f"{scratch_dir}/progress"
    ).awaitTermination()
    return with_identifiers(topic.read(spark), "event_id BIGINT, k FLOAT").select(
        "event_id", "k"
    )
