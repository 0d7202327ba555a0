"""Command-line interface. See ``python -m riskloom <command> --help``."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.families import Boosted, Family, Forest, Logistic
from riskloom.models.scoring import resolve_features
from riskloom.models.store import load_catalogue_model, load_model, save_model
from riskloom.models.tuning import DEFAULT_FAMILIES, DEFAULT_FOLDS
from riskloom.operators.gaps import MAX_MISSING_FIELDS, compute_feature_medians
from riskloom.operators.labelled import filter_usable_rows
from riskloom.plans.chain import run_pipeline
from riskloom.plans.exports import ingest_exports, split_exports
from riskloom.plans.scoring import score_csv
from riskloom.plans.selection import train_from_csv
from riskloom.plans.topics import publish_csv, read_as_text, write_results_table
from riskloom.schema import (
    DEPLOYED_MODEL,
    EXPORT_LABEL,
    FEATURES,
    INPUT_TOPIC,
    LABEL,
    RESULT_TOPIC,
    column_of,
    get_feature_names,
)
from riskloom.session import open_session
from riskloom.sources.csv_files import read_csv, read_header, read_lines, stream_csv
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.terminal import print_rows
from riskloom.sources.topics import FolderTopic, Topic, open_topic
from riskloom.streaming.batches import start_aggregate_upserts
from riskloom.streaming.files import start_row_scoring
from riskloom.streaming.monitors import flag_totals, hourly_totals
from riskloom.streaming.recovery import start_recovery
from riskloom.streaming.scoring import (
    start_scoring,
    start_strict_scoring,
    make_topic_sink,
)
from riskloom.streaming.viewer import start_viewing

Args = argparse.Namespace

FAMILY_CLASSES = {family.name: family for family in (Logistic, Forest, Boosted)}
MONITORS = {
    "hour": (hourly_totals, ["hour_start"]),
    "age-sex": (flag_totals, ["age", "sex"]),
}

# Options for all commands. Those without a default are required unless marked "?" in COMMANDS.
OPTIONS = {
    "exports": {"help": "labelled CSV exports: a file, folder or glob"},
    "offline": {"help": "folder of labelled CSV files for training"},
    "online": {"help": "folder of unlabelled CSV files for scoring"},
    "table": {"help": "folder of the Parquet table to write"},
    "quarantine": {"help": "folder for the input that cannot be used"},
    "set-aside": {"help": "quarantine folder of the scoring stream"},
    "label": {
        "default": None,
        "help": "name of the label; every other column is then a feature",
    },
    "features": {
        "nargs": "+",
        "default": None,
        "help": "names of the features, in order",
    },
    "model": {"help": "model folder"},
    "predictor": {"type": resolve_name, "help": "module:object with a predict method"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "work-dir": {"help": "folder for the output of every stage"},
    "data-dir": {"help": "folder of the standard tables"},
    "job": {"help": "module and function, such as plans.evaluation.saved_model_f1"},
    "name": {"default": DEPLOYED_MODEL, "help": "name in the table saved_models"},
    "broker": {
        "help": "kafka://host:port, or a folder that holds one folder per topic"
    },
    "kafka-setting": {
        "type": lambda setting: setting.split("=", 1),
        "action": "append",
        "default": [],
        "help": "client setting such as security.protocol=SSL; may be repeated",
    },
    "input-topic": {"default": INPUT_TOPIC, "help": "topic of the messages to score"},
    "result-topic": {"default": RESULT_TOPIC, "help": "topic of the scored messages"},
    "topics": {"nargs": "+", "default": [RESULT_TOPIC], "help": "topics to read"},
    "by": {
        "choices": list(MONITORS),
        "default": "hour",
        "help": "what to keep totals by",
    },
    "families": {
        "nargs": "+",
        "choices": list(FAMILY_CLASSES),
        "default": [family.name for family in DEFAULT_FAMILIES],
        "help": "families to tune; the earlier wins a tie",
    },
    "grids": {
        "type": json.loads,
        "default": {},
        "help": 'changes to the grids, such as {"random_forest": {"n_trees": [50]}}',
    },
    "folds": {"type": int, "default": DEFAULT_FOLDS, "help": "cross-validation folds"},
    "seed": {"type": int, "default": 0, "help": "seed of the splits"},
    "batch-size": {
        "type": int,
        "default": None,
        "help": "most Kafka messages or files per batch",
    },
    "max-gaps": {
        "type": int,
        "default": MAX_MISSING_FIELDS,
        "help": "most unanswered features to fill",
    },
    "strict": {
        "action": "store_true",
        "default": False,
        "help": "stop at a bad message",
    },
    "follow": {
        "action": "store_true",
        "default": False,
        "help": "go on after the backlog",
    },
    "output": {"default": None, "help": "new Parquet folder for the whole result"},
    "show": {"type": int, "default": None, "help": "print only so many rows"},
}


def ingest(spark: SparkSession, args: Args) -> None:
    """Ingest CSV exports with different schemas into one typed table."""
    ingest_exports(read_lines(spark, args.exports), args.table, args.quarantine)


def split(spark: SparkSession, args: Args) -> None:
    """Split labelled exports into offline and online CSV folders."""
    lines_df = read_lines(spark, args.exports)
    output_dirs = args.offline, args.online, args.quarantine
    split_exports(
        lines_df, *output_dirs, args.seed, *_resolve_export_columns(spark, args)
    )


def train(spark: SparkSession, args: Args) -> DataFrame:
    """Tune model families on the offline folder and save the best."""
    tuning_args = _build_families(args), args.folds, args.seed
    columns = args.label or LABEL, args.features
    return train_from_csv(spark, args.offline, args.model, *tuning_args, *columns)


def deploy(spark: SparkSession, args: Args) -> None:
    """Deploy an externally trained model to a model folder."""
    save_model(spark, load_catalogue_model(spark, args.data_dir, args.name), args.model)


def publish(spark: SparkSession, args: Args) -> None:
    """Publish the online folder to the input topic."""
    publish_csv(
        spark,
        args.online,
        _open_topic_from_args(args, args.input_topic),
        args.quarantine,
        args.features,
    )


def score(spark: SparkSession, args: Args) -> None:
    """Score the input topic into the result topic, with a saved model or another predictor."""
    if (args.model is None) == (args.predictor is None):
        raise ValueError("Give either --model or --predictor.")
    start_query = start_strict_scoring if args.strict else start_scoring
    messages_df = _open_topic_from_args(args, args.input_topic).stream(spark)
    model = load_model(spark, args.model) if args.model else args.predictor
    sink = make_topic_sink(_open_topic_from_args(args, args.result_topic))
    dirs = (args.progress, args.quarantine)
    start_query(
        messages_df, model, sink, *dirs, args.features, args.follow
    ).awaitTermination()


def recover(spark: SparkSession, args: Args) -> None:
    """Score quarantined messages with a few missing features by imputing the offline medians."""
    model = load_model(spark, args.model)
    label = args.label or LABEL
    offline_df = read_csv(spark, args.offline, [label, *model.fields])
    medians = compute_feature_medians(
        filter_usable_rows(offline_df, column_of(label), model.fields), model.fields
    )
    start_recovery(
        FolderTopic(args.input_topic, args.set_aside).stream(spark),
        model,
        medians,
        _open_topic_from_args(args, args.result_topic),
        args.progress,
        args.quarantine,
        args.max_gaps,
        args.follow,
    ).awaitTermination()


def score_batch(spark: SparkSession, args: Args) -> None:
    """Score the online folder as a batch job and write the results to a table."""
    score_csv(
        spark, load_model(spark, args.model), args.online, args.table, args.quarantine
    )


def score_files(spark: SparkSession, args: Args) -> None:
    """Score each CSV file that lands in the online folder, once."""
    model = load_model(spark, args.model)
    stream_df = stream_csv(spark, args.online, model.fields, args.batch_size)
    query = start_row_scoring(
        stream_df, model, args.table, args.quarantine, args.progress, args.follow
    )
    query.awaitTermination()


def monitor(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert running prediction totals for the input topic into a table."""
    aggregate, key_columns = MONITORS[args.by]
    messages_df = _open_topic_from_args(args, args.input_topic).stream(spark)
    totals_df = aggregate(messages_df, load_model(spark, args.model))
    table = KeyedTable(args.table, totals_df.schema.toDDL(), key_columns)
    start_aggregate_upserts(
        totals_df, table, args.progress, args.follow
    ).awaitTermination()
    return table.read(spark)


def read(spark: SparkSession, args: Args) -> DataFrame:
    """Read topics as text from the earliest offset."""
    return read_as_text(
        spark, [_open_topic_from_args(args, name) for name in args.topics]
    )


def watch(spark: SparkSession, args: Args) -> None:
    """Stream the given topics to the console, starting from the earliest offset."""
    topics = [_open_topic_from_args(args, name) for name in args.topics]
    start_viewing(spark, topics, follow=args.follow).awaitTermination()


def results(spark: SparkSession, args: Args) -> None:
    """Write the result topic to a typed table using the survey, model or specified features."""
    messages_df = _open_topic_from_args(args, args.result_topic).read(spark)
    model = load_model(spark, args.model) if args.model else None
    write_results_table(
        messages_df, args.table, args.quarantine, resolve_features(model, args.features)
    )


def run(spark: SparkSession, args: Args) -> DataFrame:
    """Run the pipeline end to end: split, train, publish, score and read the results."""
    lines_df = read_lines(spark, args.exports)
    topics = _open_topic_from_args(args, args.input_topic), _open_topic_from_args(
        args, args.result_topic
    )
    tuning_args = _build_families(args), args.folds, args.seed
    return run_pipeline(
        lines_df,
        args.work_dir,
        topics,
        *tuning_args,
        *_resolve_export_columns(spark, args),
    )


def report(spark: SparkSession, args: Args) -> DataFrame:
    """Run any job that takes a folder of the standard tables."""
    module, _, function = args.job.rpartition(".")
    return getattr(importlib.import_module(f"riskloom.{module}"), function)(
        spark, args.data_dir
    )


_BROKER_OPTIONS = "broker kafka-setting"
_TOPIC_OPTIONS = f"{_BROKER_OPTIONS} input-topic result-topic"
_SEARCH_OPTIONS = "label features families grids folds seed"

# Maps each command to the options it accepts.
COMMANDS: dict[Callable[[SparkSession, Args], DataFrame | None], str] = {
    ingest: "exports table quarantine",
    split: "exports offline online quarantine label features seed",
    train: f"offline model {_SEARCH_OPTIONS} output show",
    deploy: "data-dir name model",
    publish: f"online features quarantine? {_BROKER_OPTIONS} input-topic",
    score: f"model? predictor? features {_TOPIC_OPTIONS} progress quarantine batch-size strict follow",
    recover: f"model set-aside offline label max-gaps {_TOPIC_OPTIONS} progress quarantine follow",
    score_batch: "model online table quarantine?",
    score_files: "model online table quarantine progress batch-size follow",
    monitor: f"model {_BROKER_OPTIONS} input-topic by table progress batch-size follow output show",
    read: f"{_BROKER_OPTIONS} topics output show",
    watch: f"{_BROKER_OPTIONS} topics batch-size follow",
    results: f"{_BROKER_OPTIONS} result-topic model? features table quarantine",
    run: f"exports work-dir {_TOPIC_OPTIONS} {_SEARCH_OPTIONS} output show",
    report: "job data-dir output show",
}


def _open_topic_from_args(args: Args, name: str) -> Topic:
    return open_topic(
        args.broker, name, vars(args).get("batch_size"), dict(args.kafka_setting)
    )


def _resolve_export_columns(
    spark: SparkSession, args: Args
) -> tuple[str, Sequence[str]]:
    """Return the label and feature names for the exports, defaulting to the survey schema."""
    if args.label and not args.features:
        return args.label, get_feature_names(
            args.label, read_header(spark, args.exports)
        )
    return args.label or EXPORT_LABEL, args.features or FEATURES


def _build_families(args: Args) -> list[Family]:
    if unused_grids := args.grids.keys() - set(args.families):
        raise ValueError(
            f"--grids names {', '.join(sorted(unused_grids))}, but --families does not."
        )
    return [FAMILY_CLASSES[name](**args.grids.get(name, {})) for name in args.families]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            spec = OPTIONS[flag := option.removesuffix("?")]
            required = flag == option and "default" not in spec
            subparser.add_argument(f"--{flag}", required=required, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = args.command(open_session(f"riskloom {args.command.__name__}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print_rows(result_df if args.show is None else result_df.limit(args.show))
