"""Evaluation reports for the saved models on the valid offline rows."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import ratio, ratio_metrics
from riskloom.models import evaluation
from riskloom.models.importance import compute_permutation_importance
from riskloom.models.scoring import Scorer, score
from riskloom.models.store import load_catalogue_model, load_catalogue_models
from riskloom.plans.preparation import read_valid_offline_rows

DEMOGRAPHIC_COLUMNS = ("sex", "age", "education", "income")


def _score_with_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        load_catalogue_model(spark, data_dir), read_valid_offline_rows(spark, data_dir)
    )


def _confusion_for_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = Scorer(*load_catalogue_models(spark, data_dir))
    return evaluation.confusion_by_model(
        scorer, read_valid_offline_rows(spark, data_dir)
    )


def saved_model_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each saved model."""
    confusion = _confusion_for_all_models(spark, data_dir).drop("model_no")
    return confusion.select("*", *ratio_metrics("precision_1", "recall_1", "f1"))


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's 95% F1 confidence interval to tell real differences from noise."""
    intervals = evaluation.with_f1_interval(_confusion_for_all_models(spark, data_dir))
    return intervals.select("model_name", ratio("f1"), "f1_low", "f1_high")


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC AUC for a threshold-independent comparison."""
    scorer = Scorer(*load_catalogue_models(spark, data_dir))
    return evaluation.area_under_roc(scorer, read_valid_offline_rows(spark, data_dir))


def f1_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall and F1 at every decision threshold."""
    return evaluation.threshold_curve(_score_with_deployed_model(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's probabilities with the observed positive rates in ten bins."""
    return evaluation.calibration(_score_with_deployed_model(spark, data_dir))


def subgroup_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on each sex, age, education and income subgroup."""
    return evaluation.subgroup_scores(
        _score_with_deployed_model(spark, data_dir), DEMOGRAPHIC_COLUMNS
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the deployed model's F1 when each feature is permuted in turn."""
    model = load_catalogue_model(spark, data_dir)
    df = read_valid_offline_rows(spark, data_dir)
    return compute_permutation_importance(model, df, ["row_id"])
