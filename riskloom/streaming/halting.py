"""Checkpointing for micro-batches that a strict stream only partially processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from riskloom.operators.lookups import LookupTable
from riskloom.sources.folders import Batch, append_batch, is_committed, mark_committed
from riskloom.streaming.batches import BatchSink

_PARTITION_KEY = ["topic", "partition_no"]


class HaltCheckpoint:
    """Track the offset at which each topic partition halted within a micro-batch.

    Spark commits only whole batches, so it replays a halted batch on every restart. The blocking
    offsets are therefore stored alongside Spark's checkpoint, and the messages before them are
    written once as a separate batch.
    """

    def __init__(self, messages: DataFrame, batch: Batch, progress_path: str) -> None:
        self._messages = messages
        self._spark = messages.sparkSession
        self._head = Batch(f"{batch.name}-head")
        self._folder = f"{progress_path}/halts/{batch.name}"

    def is_recorded(self) -> bool:
        """Return whether any run has halted in this batch."""
        return is_committed(self._spark, f"{self._folder}/blockers")

    def record(self, rejected_df: DataFrame) -> None:
        """Save each partition's lowest-offset rejected message as its blocker."""
        first_reject = min_by(struct(*rejected_df.columns), "offset_no").alias("first")
        blockers_df = (
            rejected_df.groupBy(_PARTITION_KEY).agg(first_reject).select("first.*")
        )
        append_batch(blockers_df, self._folder, Batch("blockers"))

    def blockers(self) -> DataFrame:
        """Return the blocking message for each halted partition."""
        return self._spark.read.parquet(f"{self._folder}/blockers")

    def settle(self, sink: BatchSink, quarantine_path: str | None) -> None:
        """Idempotently write unblocked messages to ``sink`` and optionally quarantine blockers."""
        if not is_committed(self._spark, f"{self._folder}/sent"):
            sink(self._rows_where("_stop IS NULL OR offset_no < _stop"), self._head)
            mark_committed(self._spark, f"{self._folder}/sent")
        if quarantine_path is not None:
            append_batch(self.blockers(), quarantine_path, self._head)

    def rows_behind(self) -> DataFrame:
        """Return the pending messages after each partition's blocking offset."""
        return self._rows_where("offset_no > _stop")

    def _rows_where(self, condition: str) -> DataFrame:
        blocking_offsets = LookupTable(
            self.blockers().selectExpr(*_PARTITION_KEY, "offset_no AS _stop")
        )
        joined_df = blocking_offsets.attach(
            self._messages, _PARTITION_KEY, spread_by="offset_no", how="left"
        )
        return joined_df.filter(condition).select(self._messages.columns)
