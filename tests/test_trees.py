"""Tests for fitting random forests and gradient-boosted trees, including parity with MLlib scoring."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from riskloom.functions.features import feature_vector
from riskloom.models import ensembles, families
from riskloom.models.ensembles import EnsembleLimits
from riskloom.models.scoring import Scorer, score
from riskloom.models.training_set import TrainingSet
from riskloom.plans.preparation import read_valid_offline_rows
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return TrainingSet.of(read_valid_offline_rows(spark, data_dir))


@pytest.mark.parametrize(
    ("fit", "params"),
    [(families.fit_forest, {"n_trees": 6}), (families.fit_boosted, {"n_rounds": 4})],
)
def test_converted_trees_match_mllib_probabilities(examples, monkeypatch, fit, params):
    mllib_models = []
    original_saved_nodes = families._saved_nodes

    def capture_model(spark, mllib_model):
        mllib_models.append(mllib_model)
        return original_saved_nodes(spark, mllib_model)

    monkeypatch.setattr(families, "_saved_nodes", capture_model)
    scored_df = score(fit(examples, **params), examples.rows)
    comparison_df = mllib_models[0].transform(
        scored_df.select(feature_vector(), "probability").toDF("features", "p")
    )
    probabilities = np.array(
        collect_sorted_rows(
            comparison_df.select("p", vector_to_array("probability")[1])
        )
    )
    np.testing.assert_allclose(probabilities[:, 0], probabilities[:, 1], atol=1e-12)


def traverse_tree(nodes, row, limits):
    node, depth = nodes[0], 0
    while (
        node.leaf is None
        and depth != limits.max_depth
        and node.n_rows >= limits.min_split
    ):
        go_left = row[node.feature.lower()] <= node.threshold
        node = nodes[node.low if go_left else node.high]
        depth = depth + 1
    return node.value


@pytest.mark.parametrize(
    "swept", [ensembles.MAX_SWEPT_NODES, 0], ids=["swept", "walked"]
)
def test_scoring_with_limits_matches_pruned_forests(examples, monkeypatch, swept):
    monkeypatch.setattr(ensembles, "MAX_SWEPT_NODES", swept)
    forest = families.fit_forest(examples, max_depth=6, n_trees=3)
    trees = [row.nodes for row in forest.trees.orderBy("tree_id").collect()]
    assert len({str(tree) for tree in trees}) == 3

    model_limits = [
        EnsembleLimits(),
        EnsembleLimits(n_trees=2, max_depth=3),
        EnsembleLimits(min_split=200),
    ]
    pruned_forest = families.fit_forest(examples, max_depth=6, min_split=200, n_trees=3)
    scorer = Scorer(
        forest, forest, forest, pruned_forest, limits=[*model_limits, EnsembleLimits()]
    )
    for row in scorer.score_each(examples.rows.limit(300)).collect():
        limits = model_limits[min(row.model_no, 2)]
        leaf_values = [
            traverse_tree(nodes, row, limits) for nodes in trees[: limits.n_trees]
        ]
        assert row.score == pytest.approx(np.mean(leaf_values))


def test_forest_fitted_in_batches_has_contiguous_tree_ids(examples):
    forest = families.fit_forest(examples, max_depth=1, n_trees=130)
    assert sorted(row.tree_id for row in forest.trees.collect()) == list(range(130))


def test_forest_isolates_single_row_in_large_dataset(spark):
    """Among rows with A = 1, the single negative (B = 1) is outweighed by the positives unless the tree splits on B."""
    column_exprs = [
        "float(id < 9) AS a",
        "float(id = 0) AS b",
        "int(id BETWEEN 1 AND 8) AS label",
    ]
    df = spark.range(300_000).selectExpr(*column_exprs)
    forest = families.fit_forest(
        TrainingSet.of(df, ["A", "B"]), max_depth=None, n_trees=25
    )
    assert score(forest, df.filter("b = 1")).first().prediction == 0


@pytest.mark.parametrize("key", [["row_id"], []])
def test_forest_trains_on_bounded_sample_per_label(spark, data_dir, key):
    df = read_valid_offline_rows(spark, data_dir)
    full_set = TrainingSet.of(df, key=key)
    sample = full_set.sampled(1000)
    assert sample.class_sizes == (1000, full_set.class_sizes[1])
    assert sample.rows.exceptAll(full_set.rows).isEmpty()
    repartitioned_sample = TrainingSet.of(df.repartition(5), key=key).sampled(1000)
    assert collect_sorted_rows(repartitioned_sample.rows) == collect_sorted_rows(
        sample.rows
    )

    family = families.Forest(
        max_label_rows=100, max_depth=[2], min_split=[2], n_trees=[4]
    )
    avg_root_size_df = family.fit(full_set, *family.candidates()).trees.selectExpr(
        "avg(nodes[0].n_rows)"
    )
    assert avg_root_size_df.first()[0] == pytest.approx(200, rel=0.15)


def test_forest_fit_is_independent_of_input_partitioning_and_uses_multiple_partitions(
    examples, monkeypatch
):
    def fit_with_partition_check(
        estimator, df, original_fit=families.RandomForestClassifier.fit
    ):
        assert df.rdd.getNumPartitions() > 1
        return original_fit(estimator, df)

    monkeypatch.setattr(
        families.RandomForestClassifier, "fit", fit_with_partition_check
    )
    repartitioned_set = replace(examples, rows=examples.rows.repartition(7))
    baseline_scores_df, repartitioned_scores_df = (
        score(
            families.fit_forest(training_set, max_depth=None, n_trees=3), examples.rows
        )
        for training_set in (examples, repartitioned_set)
    )
    assert collect_sorted_rows(baseline_scores_df) == collect_sorted_rows(
        repartitioned_scores_df
    )


def test_truncated_boosted_model_matches_model_fitted_with_fewer_rounds(examples):
    family = families.Boosted(learning_rate=[0.1], max_depth=[2], n_rounds=[2, 5])
    (full_model, prefix_limits), _ = family.fit_candidates(examples)
    two_round_model = family.fit(examples, family.candidates()[0])
    scores_df = Scorer(
        full_model, two_round_model, limits=[prefix_limits, EnsembleLimits()]
    ).score_each(examples.rows)
    actual, expected = (
        collect_sorted_rows(scores_df.filter(f"model_no = {model_no}").select("score"))
        for model_no in (0, 1)
    )
    np.testing.assert_allclose(actual, expected)
