"""End-to-end pipeline, from raw exports to predictions consumed from the result topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from riskloom.models.families import Family
from riskloom.models.scoring import score
from riskloom.models.store import load_model
from riskloom.models.tuning import DEFAULT_FAMILIES, DEFAULT_FOLDS, select_model
from riskloom.operators.exports import LINE_KEY
from riskloom.operators.labelled import filter_usable_rows
from riskloom.operators.messages import encode_inputs, parse_results, with_identifiers
from riskloom.operators.splits import stratified_split
from riskloom.plans.exports import offline_label, split_exports
from riskloom.plans.selection import read_train_test
from riskloom.plans.topics import publish_csv
from riskloom.schema import (
    EXPORT_LABEL,
    FEATURES,
    INPUT_TOPIC,
    RESULT_TOPIC,
    to_column_names,
    get_feature_names,
)
from riskloom.session import scratch_path
from riskloom.sources.csv_files import read_header, read_lines
from riskloom.sources.folders import list_names
from riskloom.sources.tables import read_table
from riskloom.sources.topics import Topic, open_topic
from riskloom.streaming.scoring import start_scoring, make_topic_sink

_LINE_SCHEMA = "file_name STRING, line_no BIGINT"


def run_pipeline(
    lines: DataFrame,
    work_dir: str,
    topics: tuple[Topic, Topic] | None = None,
    families: Sequence[Family] = DEFAULT_FAMILIES,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = 0,
    label: str = EXPORT_LABEL,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Split the exports, select a model, publish and score the online rows, and read the results.

    Each stage writes to ``work_dir``, which also holds the input and result topics unless
    ``topics`` is provided. Returns each valid line's ``label``, its ``side`` (train, test or
    online), the selected model ``family`` and, for online lines, the published ``prediction``.
    """
    spark = lines.sparkSession
    paths = [f"{work_dir}/{name}" for name in ("offline", "online", "rejected_lines")]
    valid_df = filter_usable_rows(
        split_exports(lines, *paths, seed, label, features), features=features
    )
    online_df = valid_df.filter("side = 'online'")
    offline_df = stratified_split(
        valid_df.filter("side = 'offline'"), LINE_KEY, seed=seed
    )

    select_model(
        offline_df, LINE_KEY, f"{work_dir}/model", families, n_folds, features, seed
    )
    model = load_model(spark, f"{work_dir}/model")

    input_topic, result_topic = topics or _open_topics(f"{work_dir}/topics")
    input_topic.publish(encode_inputs(online_df, features, LINE_KEY))
    start_scoring(
        with_identifiers(input_topic.stream(spark), _LINE_SCHEMA),
        model,
        make_topic_sink(result_topic, identifiers=LINE_KEY),
        f"{work_dir}/progress",
        quarantine_path=f"{work_dir}/rejected_messages",
    ).awaitTermination()

    # Pipeline reruns and broker redeliveries can duplicate results. Keep the latest for each line.
    predictions = (
        with_identifiers(result_topic.read(spark), f"{_LINE_SCHEMA}, prediction FLOAT")
        .groupBy(*LINE_KEY)
        .agg(max_by("prediction", "sent_at").alias("prediction"))
    )
    scored_online_df = online_df.join(predictions, list(LINE_KEY), "left")
    return scored_online_df.unionByName(offline_df, allowMissingColumns=True).select(
        *LINE_KEY, "label", "side", lit(model.family).alias("family"), "prediction"
    )


def run_pipeline_on_csv(
    spark: SparkSession,
    csv_path: str,
    label: str,
    work_dir: str,
    families: Sequence[Family] = DEFAULT_FAMILIES,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Run the pipeline on any labelled CSV files, treating every non-label column as a feature.

    Files and messages keep the header's column names and get no row identifier, so ``work_dir``
    must be new. Returns each model family's scores, and each valid row with its ``side``, its
    ``label`` (null for online rows) and the selected model's ``prediction``. Online rows are read
    from the result topic.
    """
    offline_path, online_path, topics_dir = (
        f"{work_dir}/{name}" for name in ("offline", "online", "topics")
    )
    if list_names(spark, topics_dir):
        raise FileExistsError(
            f"{topics_dir} holds the messages of an earlier run. Use another folder."
        )
    features = get_feature_names(label, read_header(spark, csv_path))
    lines = read_lines(spark, csv_path)
    split_exports(
        lines,
        offline_path,
        online_path,
        f"{work_dir}/rejected_lines",
        seed,
        label,
        features,
    )

    split_df = read_train_test(
        spark, offline_path, offline_label(label), features, seed
    )
    leaderboard = select_model(
        split_df, ["copy_id"], f"{work_dir}/model", families, n_folds, features, seed
    )
    model = load_model(spark, f"{work_dir}/model")

    input_topic, result_topic = _open_topics(topics_dir)
    publish_csv(spark, online_path, input_topic)
    paths = f"{work_dir}/progress", f"{work_dir}/rejected_messages"
    start_scoring(
        input_topic.stream(spark), model, make_topic_sink(result_topic), *paths
    ).awaitTermination()

    scored_online_df = parse_results(result_topic.read(spark), features).withColumn(
        "side", lit("online")
    )
    scored_df = score(model, split_df).unionByName(
        scored_online_df, allowMissingColumns=True
    )
    return leaderboard, scored_df.select(
        "side", "label", *to_column_names(features), "prediction"
    )


def _open_topics(topics_dir: str) -> tuple[Topic, Topic]:
    return open_topic(topics_dir, INPUT_TOPIC), open_topic(topics_dir, RESULT_TOPIC)


def survey_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on ``survey_lines``."""
    return run_pipeline(
        read_table(spark, data_dir, "survey_lines"), scratch_path(spark, "chain")
    )
