"""Reports on scorable messages in the input topic. Each report parses the topic once per model."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from riskloom.functions.clock import utc_date
from riskloom.models.reasons import top_reasons
from riskloom.models.scoring import score
from riskloom.models.store import load_catalogue_model, load_catalogue_models
from riskloom.operators.gaps import compute_feature_medians
from riskloom.operators.labelled import filter_usable_rows
from riskloom.operators.messages import MESSAGE_KEY, filter_scorable_messages
from riskloom.operators.sketches import (
    distinct_over_time,
    find_frequent_values,
    percentile_cutoffs,
)
from riskloom.schema import DEPLOYED_MODEL, FEATURE_COLUMNS
from riskloom.sources.tables import input_topic, read_table


def _read_messages_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = filter_scorable_messages(input_topic(data_dir).read(spark))
    return messages.withColumn("sent_date", utc_date("sent_at"))


def _score_input_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        load_catalogue_model(spark, data_dir), _read_messages_with_date(spark, data_dir)
    )


def top_risk_messages(
    spark: SparkSession, data_dir: str, daily_limit: int = 100
) -> DataFrame:
    """List each day's highest-scoring respondents for follow-up.

    Spark applies window group limits of up to 1,000 in each task before the shuffle, so a
    high-volume day never sends all its rows to a single partition.
    """
    rank_window = Window.partitionBy("sent_date").orderBy(desc("score"), *MESSAGE_KEY)
    ranked_df = _score_input_messages(spark, data_dir).select(
        "sent_date",
        row_number().over(rank_window).alias("risk_rank"),
        *MESSAGE_KEY,
        "score"
    )
    return ranked_df.filter(col("risk_rank") <= daily_limit)


def explain_flagged_messages(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = (DEPLOYED_MODEL, "forest_1"),
) -> DataFrame:
    """Return each model's top three reason codes per flagged message, against offline medians."""
    medians = compute_feature_medians(
        filter_usable_rows(read_table(spark, data_dir, "offline_rows"))
    )
    messages = filter_scorable_messages(input_topic(data_dir).read(spark))
    models = load_catalogue_models(spark, data_dir, *model_names)
    reason_dfs = (
        top_reasons(model, messages, MESSAGE_KEY, medians) for model in models
    )
    return reduce(DataFrame.union, reason_dfs)


def approx_score_cutoffs(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily score percentiles, by default the cutoffs for the top 50%, 10% and 1%."""
    cutoffs = percentile_cutoffs(
        _score_input_messages(spark, data_dir), "sent_date", "score", percentiles
    )
    return cutoffs.withColumnRenamed("n_rows", "n_messages")


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct feature vectors."""
    counts = distinct_over_time(
        _read_messages_with_date(spark, data_dir), "sent_date", FEATURE_COLUMNS
    )
    return counts.toDF(
        "sent_date", "n_messages", "distinct_that_day", "distinct_so_far"
    )


def approx_frequent_answers(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Find and score frequent feature vectors (heavy hitters), such as unedited default forms."""
    frequent_df = find_frequent_values(
        _read_messages_with_date(spark, data_dir), FEATURE_COLUMNS, support
    )
    return score(load_catalogue_model(spark, data_dir), frequent_df).drop(
        "score", "probability"
    )
