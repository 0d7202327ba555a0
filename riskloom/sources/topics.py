"""Message topics backed by Kafka or by a directory.

Both backends are read as rows of ``schema.MESSAGE_SCHEMA`` and written from a ``payload`` column,
so jobs can use them interchangeably.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from riskloom.schema import MESSAGE_SCHEMA
from riskloom.sources.folders import (
    Batch,
    append_batch,
    allocate_sequence_number,
    create_file_stream_reader,
)

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_BATCH = 10_000_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_OFFSETS_PER_WRITE = 1 << 33


class Topic(Protocol):
    """A named, append-only sequence of messages."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages from the earliest offset, without committing offsets."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a stream that starts at the earliest offset."""

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Publish each row's ``payload`` without a key, blocking until all are delivered."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery on batch retries. Requires Spark's Kafka connector.

    ``client_settings``, such as ``security.protocol``, are passed to Kafka consumers and producers.
    """

    name: str
    servers: str
    messages_per_batch: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the connector's options for reading. Spark commits no offsets to the broker."""
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a Kafka partition with a large backlog across multiple tasks.
            "maxRecordsPerPartition": "1000000",
        }

    def stream_options(self) -> dict[str, str]:
        """Return the connector's options for streaming."""
        max_offsets = self.messages_per_batch or MESSAGES_PER_BATCH
        return {**self.read_options(), "maxOffsetsPerTrigger": str(max_offsets)}

    def write_options(self) -> dict[str, str]:
        """Return the connector's options for writing."""
        return {"kafka.acks": "all", **self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, str]:
        client_config = {**self.client_settings, "bootstrap.servers": self.servers}
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.stream_options())
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        records = messages.selectExpr("binary(payload) AS value")
        records.write.save(format="kafka", mode="append", **self.write_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_no",
        "`offset` AS offset_no",
        "`timestamp` AS sent_at",
        "key AS msg_key",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Batch retries are idempotent.

    The files may also contain other topics. Assumes a single writer per directory at a time.
    """

    name: str
    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(create_file_stream_reader(spark, self.files_per_batch))

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        batch = batch or Batch(uuid.uuid4().hex)
        # Number writes sequentially so offsets increase monotonically. A retry leaves a gap.
        write_no = allocate_sequence_number(
            messages.sparkSession, f"{self.path}/_writes"
        )
        row_index = monotonically_increasing_id() % _OFFSETS_PER_WRITE
        records = messages.select(
            lit(self.name).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (row_index + write_no * _OFFSETS_PER_WRITE).alias("offset_no"),
            current_timestamp().alias("sent_at"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary"),
        )
        append_batch(records, self.path, batch)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages = reader.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.filter(col("topic") == self.name)


def open_topic(
    broker: str,
    name: str,
    batch_size: int | None = None,
    client_settings: Mapping[str, str] | None = None,
) -> Topic:
    """Open a topic on ``broker``: ``kafka://host:port``, or a directory of topic subdirectories.

    ``batch_size`` overrides the default micro-batch limit, in messages for Kafka and in files for
    a directory. ``client_settings`` applies only to Kafka.
    """
    if broker.startswith(KAFKA_SCHEME):
        servers = broker.removeprefix(KAFKA_SCHEME)
        return KafkaTopic(name, servers, batch_size, client_settings or {})
    return FolderTopic(name, f"{broker}/{name}", batch_size)
