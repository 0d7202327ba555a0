"""Evaluate models on valid rows: those with finite features and a ``label`` of 0 or 1."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, arrow_udf, col, desc, expr, row_number

from riskloom.functions.metrics import confusion_counts, ratio, ratio_metrics
from riskloom.models.scoring import Scorer
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.tables import create_small_dataframe


def confusion_by_model(
    scorer: Scorer, valid_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for all of a scorer's models in one scan.

    Each row has ``model_no``, ``model_name``, ``family`` and the ``group_by`` columns. Every model
    gets a row even if ``valid_df`` is empty.
    """
    counts = (
        scorer.score_each(valid_df)
        .groupBy("model_no", *group_by)
        .agg(*confusion_counts())
    )
    return _join_to_models(scorer, counts).fillna(0, ["tp", "fp", "fn", "tn"])


def _join_to_models(scorer: Scorer, results_df: DataFrame) -> DataFrame:
    models_df = create_small_dataframe(
        results_df.sparkSession,
        [(i, model.name, model.family) for i, model in enumerate(scorer.models)],
        "model_no INT, model_name STRING, family STRING",
    )
    return models_df.join(results_df, "model_no", "left")


def fold_scores(
    confusion_df: DataFrame, candidate_keys: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute each candidate's ``f1_fold_<n>`` and ``mean_f1`` from confusion counts by ``fold``."""
    fold_columns = [f"f1_fold_{fold}" for fold in range(n_folds)]
    f1_exprs = (
        expr(f"max(if(fold = {fold}, f1, 0)) AS {name}")
        for fold, name in enumerate(fold_columns)
    )
    pivoted_df = (
        confusion_df.withColumn("f1", ratio("f1"))
        .groupBy(*candidate_keys)
        .agg(*f1_exprs)
    )
    return pivoted_df.withColumn(
        "mean_f1", expr(f"({' + '.join(fold_columns)}) / {n_folds}")
    )


def is_best_in_family(tie_break: str) -> Column:
    """Flag the candidate with each family's top ``mean_f1``; the lowest ``tie_break`` wins ties."""
    window = Window.partitionBy("family").orderBy(desc("mean_f1"), tie_break)
    return row_number().over(window) == 1


def _cumulative_label_counts(
    scored_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute running label counts by ascending score, aggregating first so ties add no work."""
    counts = scored_df.groupBy(*partition_by, "score").agg(
        expr("count_if(label = 1) AS positive"), expr("count_if(label = 0) AS negative")
    )
    return with_running_totals(counts, "score", ["positive", "negative"], partition_by)


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Evaluate each distinct ``score`` as a threshold; ``best`` flags the highest with the top F1."""
    counts = _cumulative_label_counts(scored_df).selectExpr(
        "score AS threshold",
        "positive_total - positive_so_far + positive AS tp",
        "negative_total - negative_so_far + negative AS fp",
        "positive_so_far - positive AS fn",
    )
    curve = counts.select("*", *ratio_metrics("precision_1", "recall_1", "f1"))
    best = [
        row.threshold for row in curve.orderBy(desc("f1"), desc("threshold")).take(1)
    ]
    return curve.withColumn("best", col("threshold").isin(best))


def area_under_roc(scorer: Scorer, valid_df: DataFrame) -> DataFrame:
    """Compute each model's exact ``auc``: the probability that a positive outscores a negative.

    Ties count as half. MLlib's evaluator bins the scores and needs a scan per model. Here the pairs
    are counted from running totals, using decimals to avoid BIGINT overflow.
    """
    half_wins_sql = "CAST(positive AS DECIMAL(17)) * (2 * negative_so_far - negative)"
    totals = (
        _cumulative_label_counts(scorer.score_each(valid_df), ["model_no"])
        .groupBy("model_no")
        .agg(
            expr("sum(positive) AS n_positive"),
            expr("sum(negative) AS n_negative"),
            expr(f"double(sum({half_wins_sql})) AS half_wins"),
        )
    )
    return _join_to_models(scorer, totals).selectExpr(
        "model_name",
        "ifnull(n_positive, 0) AS n_positive",
        "ifnull(n_negative, 0) AS n_negative",
        "try_divide(half_wins, 2D * n_positive * n_negative) AS auc",
    )


def calibration(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare ``probability`` with the observed positive rate in equal-width bins."""
    bin_no = expr(f"int(least(floor({n_bins} * probability), {n_bins - 1})) AS bin_no")
    return scored_df.groupBy(bin_no).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(label = 1) AS n_positive"),
        expr("avg(probability) AS mean_probability"),
        expr("avg(label) AS positive_share"),
        expr("avg((probability - label) * (probability - label)) AS brier"),
    )


def subgroup_scores(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate predictions for each distinct value of each column in ``columns``, in one scan."""
    unpivoted_df = scored_df.unpivot(
        ["label", "prediction"], list(columns), "feature", "group_value"
    )
    counts = unpivoted_df.groupBy("feature", "group_value").agg(*confusion_counts())
    return counts.select("*", *ratio_metrics("recall_1", "false_alarm_rate", "f1"))


def with_f1_interval(
    confusion_df: DataFrame,
    n_resamples: int = 20_000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Add the bootstrap percentile interval ``f1_low`` to ``f1_high`` to rows of confusion counts.

    F1 depends on a resample only through its four counts, which are multinomial. Sampling them
    directly is equivalent to resampling the rows, at a cost independent of the table size.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def bootstrap_interval(counts: np.ndarray) -> np.ndarray:
        if counts[0] == 0:
            return np.zeros(2)
        rng = np.random.default_rng(seed)
        tp, fp, fn, _ = rng.multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        ).T
        return np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), quantiles)

    @arrow_udf("array<double>")
    def compute_intervals(counts: pa.Array) -> pa.Array:
        count_matrix = counts.flatten().to_numpy().reshape(-1, 4)
        return pa.array(map(bootstrap_interval, count_matrix), pa.list_(pa.float64()))

    bounds_df = confusion_df.withColumn(
        "ends", compute_intervals(array("tp", "fp", "fn", "tn"))
    )
    return bounds_df.selectExpr(
        *confusion_df.columns, "ends[0] AS f1_low", "ends[1] AS f1_high"
    )
