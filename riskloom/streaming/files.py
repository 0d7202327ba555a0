"""Streaming jobs that score and evaluate incoming CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.features import is_complete
from riskloom.functions.metrics import confusion_counts, ratio
from riskloom.models.model import Model
from riskloom.models.scoring import Scorer
from riskloom.operators.exports import parse_exports
from riskloom.schema import LABEL_COLUMN
from riskloom.session import cached
from riskloom.sources.folders import Batch, append_batch, read_batches
from riskloom.streaming.batches import start_foreach_batch


class FragmentedExportError(RuntimeError):
    """Raised when an export's lines span more than one micro-batch."""


def start_row_scoring(
    stream_df: DataFrame,
    model: Model,
    scored_path: str,
    incomplete_path: str,
    progress_path: str,
    follow: bool = False,
) -> StreamingQuery:
    """Score complete rows into ``scored_path`` and quarantine the rest in ``incomplete_path``.

    ``stream_df`` comes from ``csv_files.stream_csv``, so each new file is scored exactly once.
    Scored rows gain a ``prediction`` column. Quarantined rows keep their ``fault`` and
    ``line_text``, with ``fault`` defaulting to ``incomplete``.
    """
    scorer = Scorer(model)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        has_all_features = is_complete(model.features)
        with cached(batch_df):
            scored_df = scorer.score(
                batch_df.filter(has_all_features).drop("fault", "line_text")
            )
            append_batch(scored_df.drop("score", "probability"), scored_path, batch)
            incomplete_df = batch_df.filter(~has_all_features).fillna(
                {"fault": "incomplete"}
            )
            append_batch(incomplete_df, incomplete_path, batch)

    return start_foreach_batch(stream_df, score_batch, progress_path, follow)


def evaluate_exports(lines_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Count data lines and usable lines per export, and compute the model's F1 on usable lines."""
    parsed_df = parse_exports(lines_df, features=scorer.models[0].fields)
    scored_df = scorer.score(parsed_df).withColumnRenamed(LABEL_COLUMN, "label")
    counts_df = scored_df.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(status = 'ok') AS n_usable"),
        *confusion_counts(),
    )
    return counts_df.select("*", ratio("f1")).drop("tn")


def start_export_evaluation(
    exports_df: DataFrame,
    model: Model,
    metrics_path: str,
    progress_path: str,
    to_lines: Callable[[DataFrame], DataFrame] | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Append one row of evaluation metrics to ``metrics_path`` for each incoming labelled export.

    ``exports_df`` is either a whole-file stream from ``csv_files.stream_text``, with
    ``csv_files.number_lines`` as ``to_lines``, or a stream of numbered lines. In the latter case,
    the job fails with ``FragmentedExportError`` if an export spans multiple micro-batches.
    """
    scorer = Scorer(model)

    def evaluate_batch(batch_df: DataFrame, batch: Batch) -> None:
        if to_lines is None:
            _check_exports_not_fragmented(batch_df, batch, f"{progress_path}/exports")
        lines_df = to_lines(batch_df) if to_lines else batch_df
        append_batch(evaluate_exports(lines_df, scorer), metrics_path, batch)

    return start_foreach_batch(exports_df, evaluate_batch, progress_path, follow)


def _check_exports_not_fragmented(
    lines_df: DataFrame, batch: Batch, seen_files_path: str
) -> None:
    append_batch(lines_df.select("file_name").distinct(), seen_files_path, batch)
    batch_counts_df = (
        read_batches(lines_df.sparkSession, seen_files_path)
        .groupBy("file_name")
        .count()
    )
    if fragmented_export := batch_counts_df.filter("count > 1").first():
        raise FragmentedExportError(
            f"{fragmented_export.file_name} did not arrive whole."
        )
