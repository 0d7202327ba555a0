"""Batch scoring jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.clock import utc_date
from riskloom.functions.features import is_complete
from riskloom.models.model import Model
from riskloom.models.rules import SCREENING_RULE
from riskloom.models.scoring import Scorer, apply_predictor, score
from riskloom.models.store import load_catalogue_model, load_catalogue_models
from riskloom.operators.messages import (
    MESSAGE_KEY,
    encode_results,
    parse_results,
    filter_scorable_messages,
)
from riskloom.plans.topics import read_input_with_consumed_flag
from riskloom.schema import CORRECTION_TOPIC, DEPLOYED_MODEL, to_column_names
from riskloom.session import scratch_path, stage
from riskloom.sources.csv_files import read_aligned_csv
from riskloom.sources.folders import overwrite_table
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import input_topic, past_result_topic, read_table
from riskloom.sources.topics import Topic, open_topic


def score_table(model: Model, df: DataFrame, path: str) -> DataFrame:
    """Score ``df`` and overwrite the table at ``path``. Incomplete rows get a null prediction."""
    return overwrite_table(score(model, df).drop("score", "probability"), path)


def score_csv(
    spark: SparkSession,
    model: Model,
    online_path: str,
    table_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Apply ``score_table`` to CSV files, skipping lines rejected by ``read_aligned_csv``."""
    online_df = read_aligned_csv(spark, online_path, model.fields, quarantine_path)
    return score_table(model, online_df, table_path)


def prediction_table(path: str) -> KeyedTable:
    """Return the date-partitioned table at ``path`` with the latest prediction per message."""
    schema = "partition_no BIGINT, offset_no BIGINT, sent_date DATE, model_name STRING, prediction FLOAT"
    return KeyedTable(path, schema, MESSAGE_KEY, date_column="sent_date")


def merge_predictions(model: Model, messages: DataFrame, table: KeyedTable) -> None:
    """Score messages and upsert into a ``prediction_table``, rewriting only affected partitions."""
    predictions = score(model, filter_scorable_messages(messages, model.fields)).select(
        *MESSAGE_KEY,
        utc_date("sent_at").alias("sent_date"),
        lit(model.name).alias("model_name"),
        "prediction",
    )
    table.upsert(predictions)


def filter_by_sent_time(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return messages sent between ``start`` (inclusive) and ``end`` (exclusive)."""
    return messages.filter((col("sent_at") >= start) & (col("sent_at") < end))


def publish_corrections(
    model: Model, results: DataFrame, correction_topic: Topic
) -> DataFrame:
    """Rescore valid results with ``model``, then publish and return the changed predictions."""
    valid_df = parse_results(results, model.fields).filter("valid")
    old_prediction = col("prediction").alias("old_prediction")
    previous_df = valid_df.select(
        *MESSAGE_KEY, *to_column_names(model.fields), old_prediction
    )
    changed_df = stage(score(model, previous_df).filter("prediction != old_prediction"))
    correction_topic.publish(encode_results(changed_df, model.fields))
    return changed_df.selectExpr(
        *MESSAGE_KEY, "old_prediction", "prediction AS new_prediction", "probability"
    )


def score_online_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the online table with the deployed model, and return the written table."""
    df = read_table(spark, data_dir, "online_rows")
    return score_table(
        load_catalogue_model(spark, data_dir), df, scratch_path(spark, "scored")
    )


def score_with_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete offline row with every saved forest and boosted model, in one scan."""
    models = [
        model
        for model in load_catalogue_models(spark, data_dir)
        if model.trees is not None
    ]
    complete_df = read_table(spark, data_dir, "offline_rows").filter(is_complete())
    scored_df = Scorer(*models).score_each(complete_df)
    return scored_df.select("row_id", "model_name", "probability", "prediction")


def score_with_custom_predictor(
    spark: SparkSession, data_dir: str, predictor: object = SCREENING_RULE
) -> DataFrame:
    """Classify the complete online rows with any predictor that ``apply_predictor`` accepts."""
    return apply_predictor(predictor, read_table(spark, data_dir, "online_rows"))


def backfill_prediction_table(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "boosted_1",
    start: datetime = datetime(2025, 3, 10, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 3, 17, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the prediction table from consumed messages and backfill a range with another model."""
    deployed_model, backfill_model = load_catalogue_models(
        spark, data_dir, DEPLOYED_MODEL, model_name
    )
    table = prediction_table(scratch_path(spark, "predictions"))
    merge_predictions(
        deployed_model,
        read_input_with_consumed_flag(spark, data_dir).filter("is_read"),
        table,
    )
    merge_predictions(
        backfill_model,
        filter_by_sent_time(input_topic(data_dir).read(spark), start, end),
        table,
    )
    return table.read(spark).select(
        *MESSAGE_KEY, "sent_date", "model_name", "prediction"
    )


def rescore_past_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past results with the deployed model and publish corrections where they differ."""
    correction_topic = open_topic(scratch_path(spark, "topics"), CORRECTION_TOPIC)
    results = past_result_topic(data_dir).read(spark)
    return publish_corrections(
        load_catalogue_model(spark, data_dir), results, correction_topic
    )
