"""Model scoring for batch and streaming DataFrames. Scoring never shuffles."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from riskloom.functions.features import feature_array, is_complete, weighted_sum
from riskloom.functions.sql_text import literal, literal_doubles
from riskloom.models.ensembles import EnsembleScorer, EnsembleLimits
from riskloom.models.model import RANDOM_FOREST, Model
from riskloom.schema import FEATURES


class Scorer:
    """Scores rows with one or more models. Trees are loaded and sent to the executors only once.

    Logistic models compile to native column expressions and need no Python workers.
    """

    def __init__(
        self, *models: Model, limits: Sequence[EnsembleLimits] | None = None
    ) -> None:
        self.models = models
        model_limits = zip(
            models, limits or [EnsembleLimits()] * len(models), strict=True
        )
        ensembles = [
            (model, limit) for model, limit in model_limits if model.trees is not None
        ]
        self._leaf_sums = EnsembleScorer(ensembles) if ensembles else None
        linear_features = (
            name for model in models if model.trees is None for name in model.features
        )
        self._weighted_features = list(dict.fromkeys(linear_features))
        self._recipes = list(self._describe_models())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``probability`` and ``prediction``, which are null for incomplete rows.

        Requires a scorer with exactly one model.
        """
        (model,), (model_struct,) = self.models, self._recipes
        score_expr = when(is_complete(model.features), self._score())
        return self._finish(
            self._prepare(df).withColumn("_model", expr(model_struct)), score_expr
        )

    def score_each(self, complete_df: DataFrame) -> DataFrame:
        """Score each row once per model, as in ``score``, adding ``model_no`` and ``model_name``."""
        model_structs = expr(f"explode_outer(array({', '.join(self._recipes)}))")
        exploded_df = self._prepare(complete_df).withColumn("_model", model_structs)
        with_model_ids_df = exploded_df.select(
            "*", "_model.model_no", "_model.model_name"
        )
        return self._finish(with_model_ids_df, self._score())

    def flag(self, complete_df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Add one boolean column per model, true where the model predicts 1."""
        df = self._prepare(complete_df)
        for column, model_struct in zip(output_columns, self._recipes, strict=True):
            df = df.withColumn("_model", expr(model_struct))
            df = df.withColumn(column, self._score() > col("_model.cutoff"))
        return df.drop("_model", "_leaf_sums")

    def _describe_models(self) -> Iterator[str]:
        """Yield each model's parameters as a SQL struct, so one expression can score all models.

        A separate expression per model would quickly make the generated method too large for the
        JVM to compile.
        """
        tree_counts = enumerate(self._leaf_sums.tree_counts if self._leaf_sums else [])
        for model_no, model in enumerate(self.models):
            ensemble_no, n_trees = (-1, 0) if model.trees is None else next(tree_counts)
            coefficients = dict(zip(model.features, model.coefficients, strict=False))
            weights = literal_doubles(
                coefficients.get(name, 0) for name in self._weighted_features
            )
            yield f"""named_struct(
                'model_no', {model_no}, 'model_name', {literal(model.name)},
                'is_forest', {model.family == RANDOM_FOREST}, 'cutoff', {model.cutoff}D,
                'intercept', {float(model.intercept)!r}D, 'weights', {weights},
                'ensemble_no', {ensemble_no}, 'n_trees', {n_trees})"""

    def _prepare(self, df: DataFrame) -> DataFrame:
        return self._leaf_sums.add_to(df, "_leaf_sums") if self._leaf_sums else df

    def _score(self) -> Column:
        dot_product = weighted_sum(self._weighted_features, "_model.weights") or "NULL"
        leaf_sum = "get(_leaf_sums, _model.ensemble_no)" if self._leaf_sums else "NULL"
        return expr(f"""CASE
            WHEN _model.ensemble_no < 0 THEN {dot_product} + _model.intercept
            WHEN _model.is_forest THEN {leaf_sum} / _model.n_trees
            ELSE {leaf_sum} + _model.intercept END""")

    @staticmethod
    def _finish(df: DataFrame, score_expr: Column) -> DataFrame:
        scored_df = df.withColumn("score", score_expr).withColumns(
            {
                "probability": expr(
                    "if(_model.is_forest, score, 1 / (1 + exp(-score)))"
                ),
                "prediction": expr("float(score > _model.cutoff)"),
            }
        )
        return scored_df.drop("_model", "_leaf_sums")


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add a model's ``score``, ``probability`` and ``prediction``; null for incomplete rows."""
    return Scorer(model).score(df)


def apply_predictor(
    predictor: object, df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Filter to complete rows and add a ``prediction`` column from an external model.

    ``predictor`` is a picklable function, or an object with a ``predict`` method. It is called once
    per Arrow batch with a float64 matrix that has one column per feature, and returns one class
    per row.
    """
    n_features = len(features)
    predict = getattr(predictor, "predict", predictor)

    @arrow_udf("float")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False, writable=True)
        return pa.array(
            np.asarray(predict(values.reshape(-1, n_features)), np.float32).ravel()
        )

    complete_df = df.filter(is_complete(features))
    return complete_df.withColumn("prediction", predict_batch(feature_array(features)))


def resolve_features(
    model: Model | object, features: Sequence[str] | None = None
) -> Sequence[str]:
    """Return ``features``, defaulting to ``model.fields``, or ``FEATURES`` for external models."""
    return features or (model.fields if isinstance(model, Model) else FEATURES)


def build_prediction_step(
    model: Model | object, features: Sequence[str] | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``prediction`` to complete rows, for any model or predictor."""
    fields = list(resolve_features(model, features))
    scorer = Scorer(model) if isinstance(model, Model) else None

    def predict(df: DataFrame) -> DataFrame:
        scored_df = scorer.score(df) if scorer else apply_predictor(model, df, fields)
        return scored_df.withMetadata("prediction", {"fields": fields})

    return predict


def get_prediction_features(scored_df: DataFrame) -> Sequence[str]:
    """Return the feature names that ``build_prediction_step`` stores in the column metadata."""
    return scored_df.schema["prediction"].metadata["fields"]
