"""Feature attribution for positive predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, posexplode, row_number

from riskloom.functions.features import feature_array
from riskloom.functions.sql_text import identifier, literal_array, literal_doubles
from riskloom.models.model import Model
from riskloom.models.scoring import Scorer
from riskloom.schema import to_column_names


def top_reasons(
    model: Model,
    complete_df: DataFrame,
    key: Sequence[str],
    baseline_values: Mapping[str, float],
    n_reasons: int = 3,
) -> DataFrame:
    """Return the top contributing features for each positive prediction, for any model family.

    A feature's ``effect`` is the drop in score when only that feature is set to its baseline value.
    Only positive effects are kept, and ties are broken by feature order in ``baseline_values``.
    A row is rescored only for features that differ from the baseline, and only its top reasons
    are shuffled. ``key`` must uniquely identify a row.
    """
    scorer = Scorer(model)
    feature_names = [name for name in baseline_values if name in model.features]
    flagged_df = scorer.score(complete_df).filter("prediction = 1")
    feature_values = feature_array(feature_names).cast("ARRAY<DOUBLE>")
    baseline = expr(
        f"{literal_doubles(baseline_values[name] for name in feature_names)}[feature_no]"
    )
    exploded_df = flagged_df.select(
        *key,
        *to_column_names(model.features),
        col("score").alias("own_score"),
        posexplode(feature_values).alias("feature_no", "own_answer"),
    ).withColumn("typical_value", baseline)
    replacements = {
        column: expr(f"if(feature_no = {i}, typical_value, {identifier(column)})")
        for i, column in enumerate(to_column_names(feature_names))
    }
    rescored_df = scorer.score_each(
        exploded_df.filter("own_answer != typical_value").withColumns(replacements)
    )
    effects_df = rescored_df.withColumn("effect", expr("own_score - score")).filter(
        "effect > 0"
    )
    effect_window = Window.partitionBy(*key).orderBy(desc("effect"), "feature_no")
    ranked_df = effects_df.withColumn("reason_no", row_number().over(effect_window))
    return ranked_df.filter(col("reason_no") <= n_reasons).selectExpr(
        "model_name",
        *key,
        "reason_no",
        f"{literal_array(to_column_names(feature_names))}[feature_no] AS feature",
        "float(own_answer) AS answer",
        "float(typical_value) AS typical_value",
        "effect",
    )
