"""Helpers for running checkpointed streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.session import SHUFFLE_PARTITIONS, settings
from riskloom.sources.folders import Batch
from riskloom.sources.keyed_table import KeyedTable

BatchSink = Callable[[DataFrame, Batch], None]

# Low key cardinality and map-side partial aggregation let a few state stores handle any input rate.
AGGREGATION_STATE_PARTITIONS = 4
# Each micro-batch creates a new version of the target table, so trigger infrequently.
AGGREGATION_TRIGGER_INTERVAL = "1 minute"


def start_foreach_batch(
    stream_df: DataFrame,
    sink: BatchSink,
    progress_path: str,
    follow: bool = False,
    output_mode: str = "append",
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Pass each micro-batch to ``sink``, resuming from the checkpoint at ``progress_path``.

    A batch replayed after a failure has the same rows and name as the original. By default, the
    query stops after processing all available data. With ``follow``, it triggers every ``interval``
    until stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, Batch(f"batch-{query_id}-{batch_id:010d}"))

    trigger = {"processingTime": interval} if follow else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=progress_path)


def start_aggregate_upserts(
    aggregates_df: DataFrame,
    table: KeyedTable,
    progress_path: str,
    follow: bool = False,
    state_partitions: int = AGGREGATION_STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into ``table``.

    The state store holds the running aggregates, and each micro-batch upserts those that changed.
    Values are totals rather than deltas, so replays are idempotent. There is no watermark, so late
    rows are always counted. ``state_partitions`` cannot be changed after the first run.
    """

    def upsert_batch(updates_df: DataFrame, _: Batch) -> None:
        table.upsert(updates_df)

    with settings(
        aggregates_df.sparkSession, {SHUFFLE_PARTITIONS: str(state_partitions)}
    ):
        return start_foreach_batch(
            aggregates_df,
            upsert_batch,
            progress_path,
            follow,
            "update",
            AGGREGATION_TRIGGER_INTERVAL,
        )
