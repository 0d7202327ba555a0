"""Impute and score messages that were rejected for having a few missing features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.model import Model
from riskloom.models.scoring import build_prediction_step
from riskloom.models.store import load_catalogue_model
from riskloom.operators.gaps import (
    MAX_MISSING_FIELDS,
    impute_missing_fields,
    find_missing_fields,
    compute_feature_medians,
)
from riskloom.operators.labelled import filter_usable_rows
from riskloom.operators.messages import (
    MESSAGE_KEY,
    explain_rejects,
    parse_messages,
    parse_results,
    with_identifiers,
)
from riskloom.schema import FEATURE_COLUMNS, RESULT_TOPIC
from riskloom.session import cached, scratch_path
from riskloom.sources.folders import Batch, append_batch
from riskloom.sources.tables import input_topic, read_table
from riskloom.sources.topics import Topic, open_topic
from riskloom.streaming.batches import start_foreach_batch
from riskloom.streaming.scoring import make_topic_sink

_LINEAGE_COLUMNS = (*MESSAGE_KEY, "filled_names")
_LINEAGE_SCHEMA = "partition_no BIGINT, offset_no BIGINT, filled_names STRING"


def start_recovery(
    messages: DataFrame,
    model: Model,
    fill_values: Mapping[str, float],
    result_topic: Topic,
    progress_path: str,
    quarantine_path: str,
    max_missing_fields: int = MAX_MISSING_FIELDS,
    follow: bool = False,
) -> StreamingQuery:
    """Impute up to ``max_missing_fields`` features per message from ``fill_values``, then score.

    ``messages`` is the input topic, or a scoring stream's quarantine read as a folder topic.
    Messages that are already scorable are left to the scoring stream. Each result includes the
    source message key and the imputed features in ``filled_names``. Unrecoverable messages are
    written unchanged to ``quarantine_path``. Rerunning from the same checkpoint publishes no
    duplicates.
    """
    predict = build_prediction_step(model)
    sink = make_topic_sink(result_topic, identifiers=_LINEAGE_COLUMNS)
    fill_values = {
        name: fill_values[name] for name in model.fields if name in fill_values
    }

    def recover_batch(batch_df: DataFrame, batch: Batch) -> None:
        unscorable_df = parse_messages(batch_df, model.fields).filter("NOT scorable")
        with cached(
            find_missing_fields(
                unscorable_df, model.fields, fill_values, max_missing_fields
            )
        ) as candidates_df:
            sink(
                predict(
                    impute_missing_fields(candidates_df.filter("fillable"), fill_values)
                ),
                batch,
            )
            rejected_df = explain_rejects(
                candidates_df.filter("NOT fillable"), model.fields
            )
            append_batch(rejected_df, quarantine_path, batch)

    return start_foreach_batch(messages, recover_batch, progress_path, follow)


def recover_incomplete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover input messages using the offline table's medians and return the published results."""
    scratch_dir = scratch_path(spark, "recovery")
    result_topic = open_topic(f"{scratch_dir}/topics", RESULT_TOPIC)
    start_recovery(
        input_topic(data_dir).stream(spark),
        load_catalogue_model(spark, data_dir),
        compute_feature_medians(
            filter_usable_rows(read_table(spark, data_dir, "offline_rows"))
        ),
        result_topic,
        f"{scratch_dir}/progress",
        f"{scratch_dir}/quarantine",
    ).awaitTermination()
    results_df = parse_results(
        with_identifiers(result_topic.read(spark).select("payload"), _LINEAGE_SCHEMA)
    )
    return results_df.select(*_LINEAGE_COLUMNS, *FEATURE_COLUMNS, "prediction")
