"""Tests for random forests on large datasets, where subtrees are trained on the executors."""

from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import ensembles, families
from riskloom.models.evaluation import confusion_by_model
from riskloom.models.scoring import Scorer, score
from riskloom.models.training_set import TrainingSet
from riskloom.session import settings
from tests.support import compute_auc


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(24_000).selectExpr(
        "float(pmod(hash(id, 1), 300)) AS a",
        "float(pmod(hash(id, 2), 5)) AS b",
        "float(pmod(hash(id, 3), 2)) AS c",
        "float(pmod(hash(id, 4), 9)) AS d",
        "int(pmod(hash(id, 5), 1200) < a + 200 * b * c) AS label",
        "int(id % 2) AS fold",
    )
    return TrainingSet.of(df, ["A", "B", "C", "D"])


def test_large_forest_fit_is_distributed_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.delattr(families, "RandomForestClassifier")
    trees, repartitioned_trees = (
        sorted(
            families.fit_forest(
                training_set, max_depth=9, min_split=40, n_trees=3
            ).trees.collect()
        )
        for training_set in (
            examples,
            replace(examples, rows=examples.rows.repartition(7)),
        )
    )
    assert trees == repartitioned_trees and [row.tree_id for row in trees] == [0, 1, 2]

    def validate_and_get_depths(nodes, node_id):
        node = nodes[node_id]
        if node.leaf is not None:
            return [0]
        left, right = nodes[node.low], nodes[node.high]
        assert node.n_rows == left.n_rows + right.n_rows >= 40 and node.gain > 0
        assert min(left.value, right.value) < node.value < max(left.value, right.value)
        return [
            0,
            *(
                1 + depth
                for depth in validate_and_get_depths(nodes, node.low)
                + validate_and_get_depths(nodes, node.high)
            ),
        ]

    for _, nodes in trees:
        assert nodes[0].n_rows == pytest.approx(examples.n_rows, rel=0.03)
        assert (
            len(validate_and_get_depths(nodes, 0)),
            max(validate_and_get_depths(nodes, 0)),
        ) == (len(nodes), 9)


def test_large_forest_matches_mllib_tree_size_and_auc(examples, monkeypatch):
    def fit_and_evaluate():
        forest = families.fit_forest(examples.without_fold(0), max_depth=12, n_trees=25)
        scored_pdf = score(forest, examples.rows.where("fold = 0")).toPandas()
        avg_nodes = forest.trees.selectExpr("avg(size(nodes))").first()[0]
        return avg_nodes, compute_auc(scored_pdf.label, scored_pdf.probability)

    avg_nodes, auc = fit_and_evaluate()
    monkeypatch.setattr(families, "MAX_SMALL_FIT_ROWS", np.inf)
    expected_avg_nodes, expected_auc = fit_and_evaluate()
    assert avg_nodes == pytest.approx(expected_avg_nodes, rel=0.35)
    assert auc == pytest.approx(expected_auc, abs=0.015)


@pytest.mark.parametrize(("answer", "n_nodes"), [("id % 2", 3), ("1", 1)])
def test_keeps_trees_that_terminate_before_subtree_training(spark, answer, n_nodes):
    df = spark.range(12_000).selectExpr(f"float({answer}) AS a", "int(id % 2) AS label")
    forest = families.fit_forest(TrainingSet.of(df, ["A"]), n_trees=2)
    assert [len(row.nodes) for row in forest.trees.collect()] == [n_nodes] * 2


def collect_scores(model, df, limits):
    scored_df = Scorer(*[model] * len(limits), limits=limits).score_each(df)
    return sorted(scored_df.select("model_no", "a", "b", "c", "d", "score").collect())


def test_newly_fitted_forest_gives_same_scores_without_repacking(examples, monkeypatch):
    forest = families.fit_forest(examples, max_depth=None, n_trees=3)
    df = examples.rows.where("a < 10")
    limits = [
        ensembles.EnsembleLimits(),
        ensembles.EnsembleLimits(2, 6),
        ensembles.EnsembleLimits(min_split=50),
    ]
    expected = collect_scores(
        replace(forest, trees=forest.trees.select("*")), df, limits
    )
    single_tree_forest = replace(forest, trees=forest.trees.where("tree_id < 1"))
    first_tree_scores = collect_scores(single_tree_forest, df, limits[:1])

    monkeypatch.delattr(ensembles, "_packed_trees")
    monkeypatch.delattr(ensembles, "stage")
    assert (
        collect_scores(forest, df, [ensembles.EnsembleLimits(n_trees=1)])
        == first_tree_scores
    )
    monkeypatch.setattr(ensembles, "MAX_BROADCAST_NODES", 100)
    assert collect_scores(forest, df, limits) == expected


def test_concatenated_arrow_batches_keep_scores_aligned_with_rows(
    spark, examples, monkeypatch
):
    forest = families.fit_forest(examples, max_depth=9, n_trees=2)
    df = examples.rows.where("a < 10")
    limits = [ensembles.EnsembleLimits()]
    expected = collect_scores(forest, df, limits)
    monkeypatch.setattr(ensembles, "MIN_BATCH_VALUES", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_scores(forest, df, limits) == expected


@pytest.fixture
def family_off_the_driver(monkeypatch):
    monkeypatch.delattr(families, "RandomForestClassifier")
    monkeypatch.setattr(families, "MAX_SMALL_FIT_ROWS", 0)
    monkeypatch.delattr(ensembles, "_broadcast")
    monkeypatch.setattr(ensembles, "MAX_BROADCAST_NODES", 100)
    return families.Forest(max_depth=[9], min_split=[2, 50], n_trees=[5])


@pytest.fixture
def export(examples, tmp_path):
    pdf = examples.rows.drop("fold").toDF(*examples.features, "Outcome").toPandas()
    pdf.to_csv(path := f"{tmp_path}/export.csv", index=False)
    return path
