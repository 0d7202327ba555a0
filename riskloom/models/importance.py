"""Permutation and impurity-based feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
)

from riskloom.functions.features import feature_array
from riskloom.functions.metrics import confusion_counts, ratio
from riskloom.functions.sql_text import identifier
from riskloom.models.model import Model
from riskloom.models.scoring import Scorer
from riskloom.operators.splits import random_order
from riskloom.schema import to_column_names
from riskloom.sources.tables import create_small_dataframe

ROWS_PER_RING = 500


def compute_permutation_importance(
    model: Model,
    valid_df: DataFrame,
    key_columns: Sequence[str],
    n_shuffles: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return ``base_f1`` and, per ``feature``, the mean ``f1_drop`` when its values are permuted."""
    scorer = Scorer(model)
    scored_df = scorer.score(valid_df)
    base_counts = scored_df.agg(*confusion_counts())
    base_f1, n_rows = base_counts.select(ratio("f1"), expr("tp + fp + fn + tn")).first()

    vectors_df = scored_df.select(
        *key_columns, "label", "score", feature_array(model.features).alias("answers")
    )
    permuted_df = with_permuted_values(
        vectors_df,
        key_columns,
        "answers",
        n_rows // ROWS_PER_RING + 1,
        n_shuffles,
        seed,
    )
    variants_df = permuted_df.selectExpr(
        "*", "posexplode_outer(donated) AS (feature_no, swapped_in)"
    )
    mean_f1_df = (
        _predict_variants(scorer, variants_df)
        .groupBy("feature_no", "shuffle_no")
        .agg(*confusion_counts())
        .groupBy("feature_no")
        .agg(avg(ratio("f1")).alias("shuffled_f1"))
    )
    features_df = create_small_dataframe(
        valid_df.sparkSession,
        [
            (i, column, base_f1)
            for i, column in enumerate(to_column_names(model.features))
        ],
        "feature_no INT, feature STRING, base_f1 DOUBLE",
    )
    return features_df.join(mean_f1_df, "feature_no", "left").selectExpr(
        "feature", "base_f1", "base_f1 - ifnull(shuffled_f1, 0) AS f1_drop"
    )


def with_permuted_values(
    df: DataFrame,
    key_columns: Sequence[str],
    column: str,
    n_rings: int,
    n_shuffles: int,
    seed: int,
) -> DataFrame:
    """Repeat each row per ``shuffle_no``, adding a randomly permuted ``column`` as ``donated``.

    Rows are randomly assigned to ``n_rings`` buckets, and repeat n cyclically shifts the values in
    each bucket by n positions. Every repeat is therefore a permutation, and all share one exchange.
    """
    bucket_hash, sort_key = random_order(key_columns, f"shuffle/{seed}")
    sorted_rows = sort_array(collect_list(struct(sort_key.alias("place"), *df.columns)))
    buckets_df = df.groupBy(pmod(bucket_hash, lit(n_rings))).agg(
        sorted_rows.alias("ring")
    )
    return (
        buckets_df.selectExpr("ring", "posexplode_outer(ring) AS (seat, own)")
        .withColumn("shuffle_no", expr(f"explode(sequence(1, {n_shuffles}))"))
        .withColumn("donated", expr("ring[(seat + shuffle_no) % size(ring)]")[column])
        .select("own.*", "shuffle_no", "donated")
        .drop("place")
    )


def _predict_variants(scorer: Scorer, variants_df: DataFrame) -> DataFrame:
    """Predict each row with the feature at index ``feature_no`` replaced by ``swapped_in``."""
    (model,) = scorer.models
    if model.trees is None:
        coefficient = lit(list(model.coefficients))[col("feature_no")]
        permuted_score = col("score") + coefficient * expr(
            "swapped_in - answers[feature_no]"
        )
        return variants_df.withColumn(
            "prediction", (permuted_score > model.cutoff).cast("float")
        )
    feature_exprs = (
        f"if(feature_no = {i}, swapped_in, answers[{i}]) AS {identifier(column)}"
        for i, column in enumerate(to_column_names(model.features))
    )
    return scorer.score_each(
        variants_df.selectExpr("shuffle_no", "feature_no", "label", *feature_exprs)
    )


def impurity_importance(model: Model) -> DataFrame:
    """Rank the features of a freshly fitted tree model by mean decrease in impurity.

    Trees are weighted equally, and ``importance`` sums to 1 unless no tree has a split.
    """
    splits = model.trees.selectExpr("tree_id", "inline(nodes)").filter("leaf IS NULL")
    splits = splits.replace(model.features, to_column_names(model.features), "feature")
    gains_by_tree = splits.groupBy("tree_id", "feature").agg(
        expr("sum(gain) AS gain"), expr("count(*) AS n_splits")
    )
    gain_shares = gains_by_tree.selectExpr(
        "feature",
        "try_divide(gain, sum(gain) OVER (PARTITION BY tree_id)) AS share",
        "n_splits",
    )
    zero_shares = create_small_dataframe(
        splits.sparkSession,
        [(column, 0.0, 0) for column in to_column_names(model.features)],
        "feature STRING, share DOUBLE, n_splits BIGINT",
    )
    totals = (
        gain_shares.union(zero_shares)
        .groupBy("feature")
        .sum()
        .toDF(*gain_shares.columns)
    )
    return totals.selectExpr(
        "row_number() OVER (ORDER BY share DESC, feature) AS importance_rank",
        "feature",
        "ifnull(try_divide(share, sum(share) OVER ()), 0) AS importance",
        "n_splits",
    )
