"""Fit logistic regression, random forest and boosted tree models.

Every fit runs on the cluster, with class weights computed from its training rows. Logistic
regression and boosting use all rows; a forest uses up to ``max_label_rows`` per label.
"""

import itertools
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions.sql_text import literal_array
from riskloom.models.binning import MAX_BINS
from riskloom.models.boosting import Run, boost_together
from riskloom.models.ensembles import EnsembleLimits
from riskloom.models.forests import grow_forest
from riskloom.models.model import (
    BOOSTED_TREES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Model,
)
from riskloom.models.training_set import TrainingSet
from riskloom.session import run_concurrently, scratch_path, stage

Params = Mapping[str, Any]

MAX_ITERATIONS = 500
# Coefficients converge to within about 0.00001 of the optimum. A tighter tolerance wastes
# iterations on improvements that are lost to rounding.
TOLERANCE = 1e-7
# MLlib's maximum supported depth, used when the depth is unlimited.
MAX_DEPTH = 30

# A tree of unlimited depth grows with its training data, so forests cap the rows per label.
MAX_LABEL_ROWS = 500_000
# MLlib keeps a forest in memory during training and sends its nodes with every task, and every task
# returns statistics for every open node. So a forest is trained in concurrent parts, each using a
# few large tasks and written out as soon as it finishes. Each part launches one job per tree level,
# so the number of parts is kept to a minimum.
DEFAULT_PARTS = 4
MIN_TREES_PER_PART, MAX_TREES_PER_PART = 25, 50
TASKS_PER_PART = 2
# Above this row count, trees are too large for that approach and are built on the executors.
MAX_SMALL_FIT_ROWS = 10_000
_SMALL_FIT_SEMAPHORE = threading.BoundedSemaphore(8)


def fit_logistic(
    training: TrainingSet, c: float = 1.0, weighting: str = "balanced"
) -> Model:
    """Minimise ``c`` times the weighted log loss plus half the sum of squared coefficients.

    The L2 penalty applies to the coefficients of the unscaled features, and not to the intercept.
    """
    fitted = LogisticRegression(
        regParam=1 / (c * training.total_weight(weighting)),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="weight",
    ).fit(training.weighted(weighting))
    return Model(
        LOGISTIC_REGRESSION,
        LOGISTIC_REGRESSION,
        training.features,
        fitted.intercept,
        tuple(fitted.coefficients.toArray().tolist()),
        n_rows=training.n_rows,
    )


def fit_forest(
    training: TrainingSet,
    max_depth: int | None = 10,
    min_split: int = 2,
    n_trees: int = 100,
    seed: int = 0,
    max_label_rows: int = MAX_LABEL_ROWS,
) -> Model:
    """Fit a class-balanced random forest using Gini impurity and bootstrap samples.

    A node is split only if it has at least ``min_split`` rows. MLlib has no such setting, but
    pruning the splits of smaller nodes afterwards gives the same tree.

    Each label is downsampled to at most ``max_label_rows`` rows by a seeded hash. The result
    depends only on the data and the parameters, not on the partitioning or the cluster.
    """
    sample = training.sampled(max_label_rows, seed)
    if sample.n_rows > MAX_SMALL_FIT_ROWS:
        packing = grow_forest(sample, max_depth or MAX_DEPTH, min_split, n_trees, seed)
        fields = {"trees": packing.trees, "n_rows": training.n_rows, "packing": packing}
        return Model(RANDOM_FOREST, RANDOM_FOREST, training.features, **fields)
    train_df = sample.dealt(TASKS_PER_PART).weighted("balanced")
    part_size = min(
        max(math.ceil(n_trees / DEFAULT_PARTS), MIN_TREES_PER_PART), MAX_TREES_PER_PART
    )

    def fit_part(first_tree_id: int) -> DataFrame:
        estimator = RandomForestClassifier(
            numTrees=min(part_size, n_trees - first_tree_id),
            maxDepth=max_depth or MAX_DEPTH,
            maxBins=MAX_BINS,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            weightCol="weight",
            # MLlib adds the partition index to the seed, so parts need widely spaced seeds.
            seed=(seed * n_trees + first_tree_id) << 24,
        )
        with _SMALL_FIT_SEMAPHORE:
            fitted = estimator.fit(train_df)
            # The unused summary references the session, which can break model serialisation.
            fitted._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
            nodes = _saved_nodes(train_df.sparkSession, fitted)
        return nodes.withColumn("tree_id", col("tree_id") + first_tree_id)

    parts = run_concurrently(fit_part, range(0, n_trees, part_size))
    weight_sql = "(impurityStats[0] + impurityStats[1])"
    return _build_tree_model(
        RANDOM_FOREST,
        training,
        reduce(DataFrame.union, parts).repartition(len(parts), "tree_id"),
        value=f"ifnull(try_divide(impurityStats[1], {weight_sql}), 0.5D)",
        weight=weight_sql,
        is_leaf=f"leftChild < 0 OR rawCount < {min_split}",
    )


def fit_boosted(
    training: TrainingSet,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    n_rounds: int = 100,
    seed: int = 0,
) -> Model:
    """Fit gradient-boosted trees with log loss, weighting positives to balance the negatives."""
    fitted = GBTClassifier(
        stepSize=learning_rate,
        maxDepth=max_depth,
        maxIter=n_rounds,
        maxBins=MAX_BINS,
        weightCol="weight",
        seed=seed,
    ).fit(training.weighted("ratio"))
    # MLlib applies no shrinkage to the first tree, and its margin is half the log odds.
    return _build_tree_model(
        BOOSTED_TREES,
        training,
        _saved_nodes(training.rows.sparkSession, fitted),
        value=f"2 * if(tree_id = 0, 1, {float(learning_rate)!r}D) * prediction",
        weight="impurityStats[0]",
        is_leaf="leftChild < 0",
    )


def _saved_nodes(spark: SparkSession, fitted: MLWritable) -> DataFrame:
    """Save an MLlib ensemble and read its nodes back from the Parquet output."""
    path = scratch_path(spark, "trees")
    fitted.write().save(path)
    return spark.read.parquet(f"{path}/data").selectExpr(
        "bigint(treeID) AS tree_id", "nodeData.*"
    )


def _build_tree_model(
    family: str,
    training: TrainingSet,
    nodes: DataFrame,
    value: str,
    weight: str,
    is_leaf: str,
) -> Model:
    """Build a model from MLlib nodes. ``value``, ``weight`` and ``is_leaf`` are SQL expressions.

    Each node also stores its own ``value``, ``n_rows`` and impurity decrease.
    """
    node_sql = f"""named_struct(
        'feature', if(is_leaf, NULL, get({literal_array(training.features)}, split.featureIndex)),
        'threshold', if(is_leaf, NULL, get(split.leftCategoriesOrThreshold, 0)),
        'low', if(is_leaf, NULL, leftChild),
        'high', if(is_leaf, NULL, rightChild),
        'leaf', if(is_leaf, {value}, NULL),
        'value', {value},
        'n_rows', rawCount,
        'gain', if(is_leaf, 0, gain * {weight}))"""
    sorted_nodes_sql = f"sort_array(collect_list(named_struct('id', id, 'node', {node_sql}))).node AS nodes"
    trees = (
        nodes.withColumn("is_leaf", expr(is_leaf))
        .groupBy("tree_id")
        .agg(expr(sorted_nodes_sql))
    )
    return Model(
        family, family, training.features, trees=stage(trees), n_rows=training.n_rows
    )


class SearchFits(NamedTuple):
    """Grid search callbacks: fit all candidates with a fold held out, or refit one on all rows."""

    without_fold: Callable[[int], list[tuple[Model, EnsembleLimits]]]
    on_all_rows: Callable[[Params], Model]


class Family(ABC):
    """A model type and its hyperparameter grid. Keyword arguments override the grid's defaults."""

    name: ClassVar[str]
    default_grid: ClassVar[Mapping[str, Sequence]]
    # DDL schema of the grid's parameters, in grid order.
    grid_schema: ClassVar[str]

    def __init__(self, **grid: Sequence) -> None:
        if unknown := grid.keys() - self.default_grid.keys():
            raise ValueError(
                f"{self.name} has no parameter {', '.join(sorted(unknown))}."
            )
        self.grid = {**self.default_grid, **grid}

    def candidates(self) -> list[Params]:
        """Return every combination of the grid's values, the last parameter varying fastest."""
        combinations = itertools.product(*self.grid.values())
        return [dict(zip(self.grid, values, strict=True)) for values in combinations]

    @abstractmethod
    def fit(self, training: TrainingSet, params: Params) -> Model:
        """Fit one candidate."""

    def fit_candidates(
        self, training: TrainingSet
    ) -> list[tuple[Model, EnsembleLimits]]:
        """Return a fitted model for each candidate, with the limits to apply when scoring it."""
        models = run_concurrently(
            lambda params: self.fit(training, params), self.candidates()
        )
        return [(model, EnsembleLimits()) for model in models]

    def search_fits(self, training: TrainingSet, n_folds: int) -> SearchFits:
        """Return callbacks that lazily fit the models for a grid search over ``n_folds`` folds."""
        return SearchFits(
            lambda fold: self.fit_candidates(training.without_fold(fold)),
            lambda params: self.fit(training, params),
        )


class Logistic(Family):
    """Class-balanced L2 logistic regression."""

    name = LOGISTIC_REGRESSION
    default_grid = {"c": (0.1, 1.0, 10.0)}
    grid_schema = "c DOUBLE"

    def fit(self, training: TrainingSet, params: Params) -> Model:
        return fit_logistic(training, **params)


class Forest(Family):
    """Class-balanced random forests, as in ``fit_forest``. A ``max_depth`` of None is unlimited."""

    name = RANDOM_FOREST
    default_grid = {
        "max_depth": (10, 20, None),
        "min_split": (2, 5),
        "n_trees": (100, 200),
    }
    grid_schema = "max_depth INT, min_split INT, n_trees INT"

    def __init__(self, max_label_rows: int = MAX_LABEL_ROWS, **grid: Sequence) -> None:
        super().__init__(**grid)
        self.max_label_rows = max_label_rows

    def fit(self, training: TrainingSet, params: Params) -> Model:
        return fit_forest(training, **params, max_label_rows=self.max_label_rows)

    def fit_candidates(
        self, training: TrainingSet
    ) -> list[tuple[Model, EnsembleLimits]]:
        """Fit only the largest forest and derive the other candidates by truncating it."""
        largest_forest = fit_forest(
            training,
            max_depth=max(depth or MAX_DEPTH for depth in self.grid["max_depth"]),
            min_split=min(self.grid["min_split"]),
            n_trees=max(self.grid["n_trees"]),
            max_label_rows=self.max_label_rows,
        )
        return [
            (largest_forest, EnsembleLimits(**params)) for params in self.candidates()
        ]


class Boosted(Family):
    """Gradient-boosted trees with up-weighted positives."""

    name = BOOSTED_TREES
    default_grid = {
        "learning_rate": (0.01, 0.1),
        "max_depth": (3, 6),
        "n_rounds": (100, 200),
    }
    grid_schema = "learning_rate DOUBLE, max_depth INT, n_rounds INT"

    def fit(self, training: TrainingSet, params: Params) -> Model:
        run = _run_key(None, params)
        return boost_together(training, [run], params["n_rounds"])[run]

    def fit_candidates(
        self, training: TrainingSet
    ) -> list[tuple[Model, EnsembleLimits]]:
        """Fit once per learning rate and depth, since shorter runs are prefixes of the longest."""
        return self._candidates_among(self._boost(training, [None]), None)

    def search_fits(self, training: TrainingSet, n_folds: int) -> SearchFits:
        """Fit every fold and the full dataset in the same passes, so the refit adds no jobs."""
        models_by_run = self._boost(training, [*range(n_folds), None])

        def get_refit_model(params: Params) -> Model:
            model = models_by_run[_run_key(None, params)]
            return replace(
                model, trees=model.trees.filter(col("tree_id") < params["n_rounds"])
            )

        return SearchFits(
            lambda fold: self._candidates_among(models_by_run, fold), get_refit_model
        )

    def _boost(
        self, training: TrainingSet, folds: Sequence[int | None]
    ) -> dict[Run, Model]:
        runs = dict.fromkeys(
            _run_key(fold, params) for fold in folds for params in self.candidates()
        )
        return boost_together(training, list(runs), max(self.grid["n_rounds"]))

    def _candidates_among(
        self, models_by_run: Mapping[Run, Model], fold: int | None
    ) -> list[tuple[Model, EnsembleLimits]]:
        return [
            (models_by_run[_run_key(fold, params)], EnsembleLimits(params["n_rounds"]))
            for params in self.candidates()
        ]


def _run_key(fold: int | None, params: Params) -> Run:
    return fold, params["learning_rate"], params["max_depth"]
