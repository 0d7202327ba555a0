"""Streaming jobs and sinks for scoring JSON messages."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.model import Model
from riskloom.models.rules import SCREENING_RULE
from riskloom.models.scoring import (
    resolve_features,
    get_prediction_features,
    build_prediction_step,
)
from riskloom.models.store import load_catalogue_model
from riskloom.operators.messages import (
    MESSAGE_KEY,
    encode_results,
    explain_rejects,
    parse_messages,
    parse_results,
    filter_scorable_messages,
)
from riskloom.schema import FEATURE_COLUMNS, RESULT_TOPIC
from riskloom.session import cached, checkpoint, scratch_path
from riskloom.sources.folders import Batch, append_batch, read_batches
from riskloom.sources.tables import input_topic
from riskloom.sources.topics import Topic, open_topic
from riskloom.streaming.batches import BatchSink, start_foreach_batch
from riskloom.streaming.halting import HaltCheckpoint


class BadMessageError(RuntimeError):
    """Raised when a strict stream encounters an unscorable message."""


def make_topic_sink(
    topic: Topic, features: Sequence[str] | None = None, identifiers: Sequence[str] = ()
) -> BatchSink:
    """Create a sink that publishes each row's features, prediction and any identifiers as JSON.

    ``features`` defaults to the features used to make the prediction.
    """

    def publish_batch(scored_df: DataFrame, batch: Batch) -> None:
        fields = features or get_prediction_features(scored_df)
        topic.publish(encode_results(scored_df, fields, identifiers), batch)

    return publish_batch


def make_table_sink(path: str, *columns: Column | str) -> BatchSink:
    """Create a sink that appends ``columns`` to a Parquet directory readable by ``read_batches``."""
    return lambda scored_df, batch: append_batch(
        scored_df.select(*columns), path, batch
    )


def start_scoring(
    messages: DataFrame,
    model: Model | object,
    deliver: BatchSink,
    progress_path: str,
    quarantine_path: str | None = None,
    features: Sequence[str] | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Score messages and write them to the ``deliver`` sink. Bad messages never fail the query.

    ``model`` is either a ``Model``, whose features are required by default, or any predictor
    accepted by ``apply_predictor``. The checkpoint at ``progress_path`` is independent of the
    model, so the model can change between restarts. Unscorable messages are written unchanged to
    ``quarantine_path`` with a rejection reason, or skipped if no path is given.
    """
    fields = resolve_features(model, features)
    predict = build_prediction_step(model, features)

    def score_and_write(batch_df: DataFrame, batch: Batch) -> None:
        deliver(predict(filter_scorable_messages(batch_df, fields)), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        halt_checkpoint = HaltCheckpoint(batch_df, batch, progress_path)
        if halt_checkpoint.is_recorded():
            halt_checkpoint.settle(score_and_write, quarantine_path)
            batch_df = halt_checkpoint.rows_behind()
        if quarantine_path is None:
            score_and_write(batch_df, batch)
            return
        with cached(_parse_for_routing(batch_df, fields)) as parsed_df:
            deliver(predict(parsed_df.filter("scorable")), batch)
            rejected_df = explain_rejects(parsed_df.filter("NOT scorable"), fields)
            append_batch(rejected_df, quarantine_path, batch)

    return start_foreach_batch(messages, process_batch, progress_path, follow)


def start_strict_scoring(
    messages: DataFrame,
    model: Model | object,
    deliver: BatchSink,
    progress_path: str,
    blockers_path: str,
    features: Sequence[str] | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Score each partition up to its first unscorable message, then fail with ``BadMessageError``.

    Blocking messages are written to ``blockers_path``. The batch remains uncommitted, so a restart
    fails at the same offsets without writing more results. Running ``start_scoring`` from the same
    checkpoint processes only the remaining messages.
    """
    fields = resolve_features(model, features)
    predict = build_prediction_step(model, features)

    def score_and_write(batch_df: DataFrame, batch: Batch) -> None:
        deliver(predict(filter_scorable_messages(batch_df, fields)), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        halt_checkpoint = HaltCheckpoint(batch_df, batch, progress_path)
        if not halt_checkpoint.is_recorded():
            with cached(_parse_for_routing(batch_df, fields)) as parsed_df:
                rejected_df = explain_rejects(parsed_df.filter("NOT scorable"), fields)
                if rejected_df.isEmpty():
                    deliver(predict(parsed_df), batch)
                    append_batch(rejected_df, blockers_path, batch)
                    return
                halt_checkpoint.record(rejected_df)
        halt_checkpoint.settle(score_and_write, blockers_path)
        blocker = halt_checkpoint.blockers().orderBy("partition_no").first()
        raise BadMessageError(
            f"Offset {blocker.offset_no} of partition {blocker.partition_no} cannot be scored: "
            f"{blocker.reason} {blocker.bad_feature or ''}"
        )

    return start_foreach_batch(messages, process_batch, progress_path, follow)


def await_halt_status(query: StreamingQuery) -> bool:
    """Wait for a strict query to terminate and return whether it halted on a bad message."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if f"{BadMessageError.__name__}:" not in str(error):
            raise
        return True
    return False


def _parse_for_routing(messages: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse messages and null out the payload of scorable rows, since it dominates row size."""
    parsed_df = parse_messages(messages, features)
    return parsed_df.withColumn("payload", expr("if(scorable, NULL, payload)"))


def _score_into_topic(
    spark: SparkSession, data_dir: str, model: Model | object
) -> DataFrame:
    scratch_dir = scratch_path(spark, "scoring")
    result_topic = open_topic(f"{scratch_dir}/topics", RESULT_TOPIC)
    start_scoring(
        input_topic(data_dir).stream(spark),
        model,
        make_topic_sink(result_topic),
        f"{scratch_dir}/progress",
        f"{scratch_dir}/quarantine",
    ).awaitTermination()
    return parse_results(result_topic.read(spark)).select(
        *FEATURE_COLUMNS, "prediction"
    )


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input topic, publish to a new result topic and return the parsed results."""
    return _score_into_topic(spark, data_dir, load_catalogue_model(spark, data_dir))


def stream_custom_predictor(
    spark: SparkSession, data_dir: str, predictor: object = SCREENING_RULE
) -> DataFrame:
    """Run the same job as ``score_message_stream`` with a user-supplied predictor."""
    return _score_into_topic(spark, data_dir, predictor)


def stream_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input topic and return the quarantined messages with their rejection reasons."""
    scratch_dir = scratch_path(spark, "scoring")
    start_scoring(
        input_topic(data_dir).stream(spark),
        load_catalogue_model(spark, data_dir),
        make_table_sink(
            f"{scratch_dir}/scored", *MESSAGE_KEY, *FEATURE_COLUMNS, "prediction"
        ),
        f"{scratch_dir}/progress",
        f"{scratch_dir}/quarantine",
    ).awaitTermination()
    quarantined_df = read_batches(spark, f"{scratch_dir}/quarantine")
    return quarantined_df.select(*MESSAGE_KEY, "payload", "reason", "bad_feature")


def stream_halt_on_bad_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input topic in strict mode, restart once, and report partition status per run.

    Each row contains the ``run_no``, whether that run ``halted``, the partition's cumulative
    scoring counts, and the offset and rejection reason of its blocking message, if any.
    """
    scratch_dir = scratch_path(spark, "strict")
    model = load_catalogue_model(spark, data_dir)
    scored_path = f"{scratch_dir}/scored"
    blockers_path = f"{scratch_dir}/blockers"

    def run_strict_scoring(run_no: int) -> DataFrame:
        sink = make_table_sink(scored_path, *MESSAGE_KEY, "prediction")
        messages = input_topic(data_dir).stream(spark)
        halted = await_halt_status(
            start_strict_scoring(
                messages, model, sink, f"{scratch_dir}/progress", blockers_path
            )
        )
        blockers_df = read_batches(spark, blockers_path).selectExpr(
            "partition_no", "offset_no AS blocking_offset", "reason", "bad_feature"
        )
        by_partition = read_batches(spark, scored_path).groupBy("partition_no")
        stats_df = by_partition.agg(
            expr("count(*) AS n_scored"),
            expr("count_if(prediction = 1) AS n_flagged"),
            expr("max(offset_no) AS last_scored_offset"),
        )
        status_df = stats_df.join(blockers_df, "partition_no", "full").fillna(
            0, ["n_scored", "n_flagged"]
        )
        return checkpoint(
            status_df.selectExpr(f"{run_no} AS run_no", f"{halted} AS halted", "*")
        )

    return run_strict_scoring(1).union(run_strict_scoring(2))
