"""DuckDB SQL equivalents of the jobs in ``plans.selection`` that require no model training."""

from riskloom.plans.common_sql import (
    CONFUSION_COUNTS,
    F1,
    OFFLINE_FOLDS,
    scored,
    usable_rows_sql,
)

RANKED_CANDIDATES = f"""
WITH counts AS (
    SELECT model_name, family, fold, {CONFUSION_COUNTS}
    FROM saved_models LEFT JOIN {scored(OFFLINE_FOLDS, "true")} USING (model_name, family)
    GROUP BY ALL),
candidates AS (
    SELECT model_name, family,
           coalesce(max({F1}) FILTER (fold = 0), 0) AS f1_fold_0,
           coalesce(max({F1}) FILTER (fold = 1), 0) AS f1_fold_1
    FROM counts GROUP BY ALL)
SELECT *, (f1_fold_0 + f1_fold_1) / 2 AS mean_f1,
       row_number() OVER (PARTITION BY family ORDER BY mean_f1 DESC, model_name) = 1 AS best
FROM candidates"""

FAMILY_FINALISTS = f"""
WITH tested AS (
    SELECT model_name, {CONFUSION_COUNTS}
    FROM {scored(usable_rows_sql("survey_rows", "diabetes_binary"), "true")} GROUP BY ALL)
SELECT family, model_name, mean_f1, {F1} AS test_f1,
       test_f1 > 0 AND 1 = row_number() OVER (ORDER BY test_f1 DESC,
           list_position(['logistic_regression', 'random_forest', 'boosted_trees'], family))
           AS chosen
FROM ({RANKED_CANDIDATES}) LEFT JOIN tested USING (model_name) WHERE best"""
