"""Consumer offsets, consumer lag and blocking messages for a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from riskloom.operators.lookups import LookupTable
from riskloom.operators.messages import parse_messages

_PARTITION = ["topic", "partition_no"]


def get_latest_offsets(saved_offsets: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` per consumer and partition, taking the highest on ties."""
    latest_offset = expr(
        "max_by(next_offset, struct(saved_at, next_offset)) AS next_offset"
    )
    return saved_offsets.groupBy("reader_name", *_PARTITION).agg(latest_offset)


def mark_read(
    messages: DataFrame, saved_offsets: DataFrame, consumer: str
) -> DataFrame:
    """Add ``is_read``, which is true for messages below the consumer's latest saved offset."""
    offsets = get_latest_offsets(saved_offsets.filter(col("reader_name") == consumer))
    joined = LookupTable(offsets).attach(
        messages, _PARTITION, spread_by="offset_no", how="left"
    )
    return joined.selectExpr(
        *messages.columns, "(offset_no < next_offset) IS TRUE AS is_read"
    )


def compute_consumer_lag(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Count the unread messages in each partition for every consumer of its topic.

    Offsets have gaps, so lag is a message count, not an offset difference. Payloads are not read.
    """
    offsets = get_latest_offsets(saved_offsets)
    boundaries = offsets.groupBy(*_PARTITION).agg(
        collect_set("next_offset").alias("positions")
    )
    joined = LookupTable(boundaries).attach(
        messages, _PARTITION, spread_by="offset_no", how="left"
    )
    # Consumer offsets divide a partition into ranges that each consumer has read either fully or
    # not at all. Pre-aggregating by range avoids duplicating messages per consumer in the join.
    range_index = expr("size(filter(positions, position -> position <= offset_no))")
    range_stats = joined.groupBy(*_PARTITION, range_index).agg(
        expr("count(*) AS n_messages"),
        expr("max(offset_no) AS last_offset"),
        expr("min(sent_at) AS oldest"),
    )
    is_unread = "(last_offset < next_offset) IS NOT TRUE"
    return (
        range_stats.join(
            saved_offsets.select("reader_name", "topic").distinct(), "topic"
        )
        .join(offsets, ["reader_name", *_PARTITION], "left")
        .groupBy("reader_name", *_PARTITION, "next_offset")
        .agg(
            expr("max(last_offset) AS last_offset"),
            expr(f"sum(if({is_unread}, n_messages, 0)) AS n_unread"),
            expr(f"min(if({is_unread}, oldest, NULL)) AS oldest_unread_at"),
        )
    )


def blocking_messages(unread: DataFrame) -> DataFrame:
    """Find each partition's first unscorable message and count the preceding and blocked messages.

    Payloads are parsed once and the second scan reads only offsets. Every message before the
    blocking offset is scorable, so the blocked count is ``n_scorable - n_before``.
    """
    partition_stats = (
        parse_messages(unread)
        .groupBy("partition_no")
        .agg(
            expr("min(if(scorable, NULL, offset_no)) AS blocking_offset"),
            expr("count_if(scorable) AS n_scorable"),
        )
    )
    return (
        LookupTable(partition_stats)
        .attach(unread, ["partition_no"], spread_by="offset_no")
        .groupBy(*partition_stats.columns)
        .agg(expr("count_if((offset_no >= blocking_offset) IS NOT TRUE) AS n_before"))
        .selectExpr(
            "partition_no",
            "blocking_offset",
            "n_before",
            "n_scorable - n_before AS n_blocked",
        )
    )
