"""Streaming jobs that split labelled rows and retrain models on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.families import fit_logistic
from riskloom.models.store import save_model
from riskloom.models.training_set import TrainingSet
from riskloom.operators.labelled import filter_usable_rows
from riskloom.operators.splits import hash_split_side
from riskloom.session import cached, scratch_path
from riskloom.sources.folders import Batch, append_batch, read_batches
from riskloom.sources.tables import stream_table
from riskloom.streaming.batches import start_foreach_batch


def start_splitting(
    labelled_df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    progress_path: str,
    seed: int = 0,
    follow: bool = False,
) -> StreamingQuery:
    """Split usable rows roughly 80/20 into offline and online sets with a stateless hash split.

    Under ``output_dir``, ``offline`` holds labelled rows and ``online`` holds unlabelled rows. The
    held-out labels are written to ``online_labels`` so predictions can be evaluated later.
    """

    def split_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            split = hash_split_side(key_columns, seed=seed)
            online_df = batch_df.filter(split == "online")
            append_batch(
                batch_df.filter(split == "offline"), f"{output_dir}/offline", batch
            )
            append_batch(online_df.drop("label"), f"{output_dir}/online", batch)
            append_batch(
                online_df.select(*key_columns, "label"),
                f"{output_dir}/online_labels",
                batch,
            )

    return start_foreach_batch(
        filter_usable_rows(labelled_df), split_batch, progress_path, follow
    )


def start_refitting(
    labelled_df: DataFrame,
    history_path: str,
    model_path: str,
    progress_path: str,
    follow: bool = False,
    interval: str = "1 hour",
) -> StreamingQuery:
    """Refit and save a class-balanced logistic regression model after each micro-batch.

    New rows change the class weights of existing rows, so the model is retrained from scratch on
    all usable rows accumulated in ``history_path``. No model is saved until both classes are
    present. With ``follow``, ``interval`` is the trigger interval between fits.
    """
    spark = labelled_df.sparkSession

    def refit_model(batch_df: DataFrame, batch: Batch) -> None:
        append_batch(batch_df, history_path, batch)
        training_set = TrainingSet.of(read_batches(spark, history_path), is_stored=True)
        if all(training_set.class_sizes):
            save_model(spark, fit_logistic(training_set), model_path)

    return start_foreach_batch(
        filter_usable_rows(labelled_df),
        refit_model,
        progress_path,
        follow,
        interval=interval,
    )


def stream_split_offline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ``offline_rows`` stream and return each usable row's split assignment."""
    scratch_dir = scratch_path(spark, "arrivals")
    labelled_df = stream_table(spark, data_dir, "offline_rows")
    start_splitting(
        labelled_df, ["row_id"], scratch_dir, f"{scratch_dir}/progress"
    ).awaitTermination()
    offline_df = read_batches(spark, f"{scratch_dir}/offline")
    online_df = read_batches(spark, f"{scratch_dir}/online_labels")
    return offline_df.selectExpr("row_id", "label", "'offline' AS side").union(
        online_df.selectExpr("row_id", "label", "'online' AS side")
    )
