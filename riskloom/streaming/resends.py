"""Streaming scoring that deduplicates messages resent by the producer."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.model import Model
from riskloom.models.scoring import score
from riskloom.models.store import load_catalogue_model
from riskloom.operators.messages import MESSAGE_KEY, filter_scorable_messages
from riskloom.session import SHUFFLE_PARTITIONS, scratch_path, settings
from riskloom.sources.folders import Batch, append_batch, read_batches
from riskloom.sources.tables import input_topic
from riskloom.streaming.batches import start_foreach_batch

_DEDUP_KEY = ["partition_no", "sent_at", "digest"]

# Duplicates can arrive arbitrarily late, so the state store keeps an entry for every message.
# RocksDB holds that state on disk rather than on the heap and checkpoints only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_deduplicated_scoring(
    messages: DataFrame,
    model: Model,
    output_path: str,
    progress_path: str,
    state_partitions: int | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Score messages, deduplicating on partition, send time and payload bytes.

    Different respondents with identical answers differ in one of these, so they are not merged.
    Unlike ``dropDuplicates``, which keeps an arbitrary row, this keeps the lowest offset.

    ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
    after the first run.
    """
    scored_df = score(model, filter_scorable_messages(messages, model.fields))
    deduplicated_df = (
        scored_df.withColumn("digest", expr("unhex(sha2(payload, 256))"))
        .withColumn("scored_at", current_timestamp())
        .groupBy(*_DEDUP_KEY)
        .agg(
            expr("min(offset_no) AS offset_no"),
            expr("min_by(prediction, offset_no) AS prediction"),
            expr("min_by(scored_at, offset_no) AS scored_at"),
        )
    )
    # In a stream, current_timestamp() is the micro-batch timestamp. A key that only received a
    # higher-offset duplicate keeps its earlier timestamp and is not written again.
    new_records_df = deduplicated_df.filter("scored_at = current_timestamp()")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Rewrite replayed batches instead of skipping them: state is saved only if the batch runs.
        append_batch(batch_df, output_path, replace(batch, final=False))

    partition_conf = (
        {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
    )
    with settings(messages.sparkSession, {**_ROCKSDB_STATE_CONF, **partition_conf}):
        return start_foreach_batch(
            new_records_df, write_batch, progress_path, follow, "update"
        )


def read_deduplicated_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output of ``start_deduplicated_scoring``, keeping the lowest offset per key.

    A key is written more than once only if its duplicates arrived out of offset order.
    """
    grouped = read_batches(spark, output_path).groupBy(*_DEDUP_KEY)
    deduplicated_df = grouped.agg(
        expr("min(offset_no) AS offset_no"),
        expr("min_by(prediction, offset_no) AS prediction"),
    )
    return deduplicated_df.select(*MESSAGE_KEY, "sent_at", "prediction")


def stream_score_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input topic with the deployed model and return deduplicated predictions."""
    scratch_dir = scratch_path(spark, "resends")
    topic = input_topic(data_dir)
    model = load_catalogue_model(spark, data_dir)
    # Each state partition opens a RocksDB instance, so avoid over-partitioning a small backlog.
    parallelism = max(
        topic.read(spark).rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    state_partitions = min(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    start_deduplicated_scoring(
        topic.stream(spark),
        model,
        f"{scratch_dir}/scored",
        f"{scratch_dir}/progress",
        state_partitions,
    ).awaitTermination()
    return read_deduplicated_predictions(spark, f"{scratch_dir}/scored")
