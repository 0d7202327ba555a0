"""Aggregations for monitoring the input topic.

Each aggregation accepts a batch or streaming DataFrame of messages. Use
``batches.start_aggregate_upserts`` to materialize a streaming aggregation as a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.clock import utc_date, utc_hour
from riskloom.models.model import Model
from riskloom.models.scoring import Scorer, score
from riskloom.models.store import load_catalogue_model, load_catalogue_models
from riskloom.operators.drift import distance_from_baseline, histograms
from riskloom.operators.labelled import filter_usable_rows
from riskloom.operators.messages import parse_messages, filter_scorable_messages
from riskloom.schema import DEPLOYED_MODEL
from riskloom.session import scratch_path
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import input_topic, read_table
from riskloom.streaming.batches import start_aggregate_upserts


def hourly_totals(messages: DataFrame, model: Model) -> DataFrame:
    """Compute total, unscorable and flagged message counts and the flag rate by ``hour_start``."""
    counts_df = (
        score(model, parse_messages(messages, model.fields))
        .groupBy(utc_hour("sent_at").alias("hour_start"))
        .agg(
            expr("count(*) AS n_messages"),
            expr("count_if(NOT scorable) AS n_unscorable"),
            expr("count_if(prediction = 1) AS n_flagged"),
        )
    )
    return counts_df.selectExpr(
        "*", "try_divide(n_flagged, n_messages - n_unscorable) AS flag_rate"
    )


def flag_totals(
    messages: DataFrame, model: Model, by: Sequence[str] = ("age", "sex")
) -> DataFrame:
    """Compute scored and flagged counts and the latest send time, grouped by model features."""
    return (
        score(model, filter_scorable_messages(messages, model.fields))
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_scored"),
            expr("count_if(prediction = 1) AS n_flagged"),
            expr("max(sent_at) AS last_sent_at"),
        )
    )


def aggregate_model_agreement(
    messages: DataFrame, deployed: Model, challenger: Model
) -> DataFrame:
    """Compute agreement counts and rate for two models on scorable messages, by ``sent_date``."""
    scorer = Scorer(deployed, challenger)
    fields = list(dict.fromkeys([*deployed.fields, *challenger.fields]))
    flags_df = scorer.flag(
        filter_scorable_messages(messages, fields), ["deployed", "challenger"]
    )
    return flags_df.groupBy(utc_date("sent_at").alias("sent_date")).agg(
        expr("count_if(deployed AND challenger) AS n_both"),
        expr("count_if(deployed AND NOT challenger) AS n_deployed_only"),
        expr("count_if(challenger AND NOT deployed) AS n_challenger_only"),
        expr("count_if(NOT deployed AND NOT challenger) AS n_neither"),
        expr("count_if(deployed = challenger) / count(*) AS agreement"),
    )


def aggregate_feature_histograms(messages: DataFrame) -> DataFrame:
    """Count feature values in scorable messages by ``sent_date``, ``feature`` and ``bucket``."""
    scorable_df = filter_scorable_messages(messages).withColumn(
        "sent_date", utc_date("sent_at")
    )
    return histograms(scorable_df, by=["sent_date"])


def _run_streaming_aggregation(
    aggregates_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Run a streaming aggregation over all available data and return the resulting table."""
    scratch_dir = scratch_path(aggregates_df.sparkSession, "totals")
    table = KeyedTable(
        f"{scratch_dir}/table", aggregates_df.schema.toDDL(), key_columns
    )
    start_aggregate_upserts(
        aggregates_df, table, f"{scratch_dir}/progress"
    ).awaitTermination()
    return table.read(aggregates_df.sparkSession)


def stream_hourly_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input topic's message volume, unscorable count and flag rate by UTC hour."""
    messages = input_topic(data_dir).stream(spark)
    return _run_streaming_aggregation(
        hourly_totals(messages, load_catalogue_model(spark, data_dir)), "hour_start"
    )


def stream_shadow_scoring(
    spark: SparkSession, data_dir: str, challenger_name: str = "boosted_2"
) -> DataFrame:
    """Run a challenger in shadow mode and report its daily agreement with the deployed model."""
    models = load_catalogue_models(spark, data_dir, DEPLOYED_MODEL, challenger_name)
    return _run_streaming_aggregation(
        aggregate_model_agreement(input_topic(data_dir).stream(spark), *models),
        "sent_date",
    )


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift against the training data distribution."""
    histograms_df = aggregate_feature_histograms(input_topic(data_dir).stream(spark))
    daily_df = _run_streaming_aggregation(
        histograms_df, "sent_date", "feature", "bucket"
    )
    baseline_df = histograms(
        filter_usable_rows(read_table(spark, data_dir, "offline_rows"))
    )
    drift_df = distance_from_baseline(daily_df, baseline_df, by=["sent_date"])
    return drift_df.withColumnRenamed("n_rows", "n_messages")
