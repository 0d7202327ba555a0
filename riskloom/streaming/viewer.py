"""Topic viewer that writes each message once to the terminal or an output directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.lookups import LookupTable
from riskloom.operators.messages import MESSAGE_KEY, decode_messages
from riskloom.operators.ordering import with_running_totals
from riskloom.session import scratch_path
from riskloom.sources.folders import Batch, append_batch
from riskloom.sources.tables import create_small_dataframe
from riskloom.sources.terminal import print_rows
from riskloom.sources.topics import Topic
from riskloom.streaming.batches import BatchSink, start_foreach_batch

_PARTITION_KEY = ["topic", "partition_no"]


def to_terminal(texts: DataFrame, _: Batch) -> None:
    """Print every message in a micro-batch, ordered by topic, partition and offset."""
    print_rows(texts, order=["topic", *MESSAGE_KEY])


def make_transcript_sink(spark: SparkSession, path: str) -> BatchSink:
    """Create a sink that writes one run's messages to ``path``, for topics too busy to print.

    ``shown_no`` is a 1-based sequence number per partition that matches the terminal output order.
    """
    partition_counts = LookupTable(
        create_small_dataframe(
            spark, [], "topic STRING, partition_no BIGINT, n_shown BIGINT"
        )
    )

    def write_batch(texts: DataFrame, batch: Batch) -> None:
        nonlocal partition_counts
        running_counts_df = with_running_totals(
            texts.withColumn("n", lit(1)), "offset_no", ["n"], _PARTITION_KEY
        )
        joined_df = partition_counts.attach(
            running_counts_df, _PARTITION_KEY, spread_by="offset_no", how="left"
        )
        numbered_df = joined_df.selectExpr(
            *texts.columns, "ifnull(n_shown, 0) + n_so_far AS shown_no"
        )
        append_batch(numbered_df, path, batch)
        by_partition = partition_counts.table.union(
            running_counts_df.select(*_PARTITION_KEY, "n")
        ).groupBy(_PARTITION_KEY)
        partition_counts = LookupTable(
            by_partition.agg(F.sum("n_shown").alias("n_shown"))
        )

    return write_batch


def start_viewing(
    spark: SparkSession,
    topics: Sequence[Topic],
    sink: BatchSink = to_terminal,
    follow: bool = False,
) -> StreamingQuery:
    """Write the full text of every message to ``sink``. With ``follow``, keep tailing the topics.

    Consumer offsets are unaffected, and every run starts from the earliest offset.
    """
    messages = reduce(DataFrame.union, (topic.stream(spark) for topic in topics))
    decoded_df = decode_messages(messages).select(
        "topic", *MESSAGE_KEY, "status", "message_text"
    )
    return start_foreach_batch(decoded_df, sink, scratch_path(spark, "viewer"), follow)
