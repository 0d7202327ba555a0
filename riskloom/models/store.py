"""Saving and loading models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.sql_text import literal, literal_array, literal_doubles
from riskloom.models.model import LOGISTIC_REGRESSION, Model
from riskloom.schema import DEPLOYED_MODEL
from riskloom.sources.folders import iter_committed_versions, next_version_path
from riskloom.sources.tables import NODES_TYPE, TABLE_SCHEMAS, read_table

_FOLDER_SCHEMA = f"{TABLE_SCHEMAS['saved_models']}, n_rows BIGINT, tree_id BIGINT, nodes {NODES_TYPE}"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` as a new version under ``path``.

    The model is written as Parquet, one row per tree. Until the write commits, ``load_model``
    still returns the previous version, which is also retained for rollback.
    """
    trees_df = model.trees
    if trees_df is None:
        trees_df = spark.sql(
            f"SELECT NULL AS tree_id, CAST(NULL AS {NODES_TYPE}) AS nodes"
        )
    model_df = trees_df.selectExpr(
        f"{literal(model.name)} AS model_name",
        f"{literal(model.family)} AS family",
        f"{literal_array(model.features)} AS features",
        f"{float(model.intercept)!r}D AS intercept",
        f"{literal_doubles(model.coefficients)} AS coefficients",
        f"bigint({model.n_rows or 'NULL'}) AS n_rows",
        "bigint(tree_id) AS tree_id",
        "nodes",
    )
    model_df.write.parquet(next_version_path(spark, path))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest committed model version that ``save_model`` wrote under ``path``."""
    version_path = next(iter_committed_versions(spark, path), None)
    if version_path is None:
        raise FileNotFoundError(f"No model has been saved in {path}.")
    model_df = spark.read.schema(_FOLDER_SCHEMA).parquet(version_path)
    return _to_model(model_df.drop("tree_id", "nodes").first().asDict(), model_df)


def load_catalogue_models(
    spark: SparkSession, data_dir: str, *names: str
) -> list[Model]:
    """Load the named models (all by default) from ``saved_models`` and ``model_trees``.

    Only one small metadata row per model is collected to the driver; trees remain a DataFrame.
    """
    catalogue_df = read_table(spark, data_dir, "saved_models")
    if names:
        catalogue_df = catalogue_df.filter(col("model_name").isin(*names))
    metadata_by_name = {row.model_name: row.asDict() for row in catalogue_df.collect()}
    if missing := [name for name in names if name not in metadata_by_name]:
        raise LookupError(f"{data_dir} has no saved model {', '.join(missing)}.")
    has_trees = any(
        metadata["family"] != LOGISTIC_REGRESSION
        for metadata in metadata_by_name.values()
    )
    trees_df = read_table(spark, data_dir, "model_trees") if has_trees else None
    return [
        _to_model(metadata_by_name[name], trees_df)
        for name in names or sorted(metadata_by_name)
    ]


def load_catalogue_model(
    spark: SparkSession, data_dir: str, name: str = DEPLOYED_MODEL
) -> Model:
    """Load one model from the catalogue, defaulting to the deployed model."""
    return load_catalogue_models(spark, data_dir, name)[0]


def _to_model(metadata: dict, all_trees_df: DataFrame | None) -> Model:
    name = metadata["model_name"]
    family = metadata["family"]
    trees_df = None
    if family != LOGISTIC_REGRESSION:
        trees_df = all_trees_df.filter(col("model_name") == name).select(
            "tree_id", "nodes"
        )
    return Model(
        name,
        family,
        tuple(metadata["features"]),
        metadata["intercept"],
        tuple(metadata["coefficients"]),
        trees_df,
        metadata.get("n_rows"),
    )
