"""Training data preparation: validation, splits, folds, class weights and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.features import feature_array
from riskloom.models.store import load_catalogue_model
from riskloom.operators.labelled import (
    class_balance,
    profile_columns,
    filter_usable_rows,
    with_balanced_weights,
)
from riskloom.operators.splits import (
    OFFLINE_ONLINE,
    assign_folds,
    with_copy_id,
    stratified_split,
)
from riskloom.schema import EXPORT_LABEL_COLUMN, FEATURE_COLUMNS, LABEL_COLUMN
from riskloom.sources.tables import read_table


def read_valid_offline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offline rows valid for training, with ``row_id``, ``label`` and the features."""
    return filter_usable_rows(read_table(spark, data_dir, "offline_rows"))


def read_valid_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``label`` and the features from the valid rows of the typed export, which has no key."""
    return filter_usable_rows(
        read_table(spark, data_dir, "survey_rows"), EXPORT_LABEL_COLUMN
    )


def read_offline_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 2
) -> DataFrame:
    """Read the valid offline rows, adding ``fold`` as contiguous ``row_id`` ranges per class."""
    return assign_folds(
        read_valid_offline_rows(spark, data_dir), [col("row_id")], {"fold": n_folds}
    )


def validate_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of ``survey_rows`` for values that would break splitting or training."""
    return profile_columns(read_table(spark, data_dir, "survey_rows"))


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, model_name: str = "linear_2"
) -> DataFrame:
    """Return each valid offline row's label and feature vector, in the model's feature order."""
    vector = feature_array(load_catalogue_model(spark, data_dir, model_name).features)
    df = read_valid_offline_rows(spark, data_dir)
    return df.select("row_id", "label", vector.alias("feature_vector"))


def split_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``survey_rows`` 80/20, treating duplicate rows as separate respondents."""
    df = with_copy_id(read_valid_survey_rows(spark, data_dir))
    split_df = stratified_split(df, ["copy_id"], OFFLINE_ONLINE)
    return split_df.selectExpr(
        "side", f"float(label) AS {LABEL_COLUMN}", *FEATURE_COLUMNS
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified 80/20 train/test split of the valid offline rows."""
    df = read_valid_offline_rows(spark, data_dir).select("row_id", "label")
    return stratified_split(df, ["row_id"])


def split_multiclass_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified 80/20 train/test split of the multiclass ``embeddings`` table."""
    labelled_df = read_table(spark, data_dir, "embeddings").filter("label IS NOT NULL")
    return stratified_split(labelled_df, ["vec_id"], smaller_label_first=True)


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid offline rows to stratified folds for 2-fold and 3-fold cross-validation."""
    df = read_valid_offline_rows(spark, data_dir).select("row_id", "label")
    return assign_folds(df, [col("row_id")], {"fold_of_2": 2, "fold_of_3": 3})


def balanced_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-balanced sample weights for the valid offline rows."""
    df = read_valid_offline_rows(spark, data_dir).select("row_id", "label")
    return with_balanced_weights(df).select("row_id", "label", "weight")


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative-to-positive ratio, used as the positive class weight in boosting."""
    return class_balance(read_valid_offline_rows(spark, data_dir))
