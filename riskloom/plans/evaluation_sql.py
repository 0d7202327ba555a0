"""DuckDB reference queries for ``plans.evaluation``."""

from riskloom.plans.common_sql import (
    CONFUSION_COUNTS,
    F1,
    PRECISION,
    RECALL,
    scored,
    usable_rows_sql,
)

_SCORED_BY_DEPLOYED_MODEL = scored(usable_rows_sql())
_SCORED_BY_ALL_MODELS = scored(usable_rows_sql(), "true")

MODEL_SCORES_SQL = f"""
SELECT *, {PRECISION} AS precision_1, {RECALL} AS recall_1, {F1} AS f1
FROM (SELECT model_name, family, {CONFUSION_COUNTS}
      FROM saved_models LEFT JOIN {_SCORED_BY_ALL_MODELS} USING (model_name, family) GROUP BY ALL)"""

# Compute ROC AUC with the Mann-Whitney rank-sum formula; tied scores get their mean rank.
MODEL_AUC_SQL = f"""
WITH ranked AS (
    SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM {_SCORED_BY_ALL_MODELS})
SELECT model_name,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM saved_models LEFT JOIN ranked USING (model_name) GROUP BY model_name"""

THRESHOLD_CURVE_SQL = f"""
WITH counts AS (
    SELECT DISTINCT score AS threshold,
           count(*) FILTER (label = 1) OVER (ORDER BY score DESC) AS tp,
           count(*) FILTER (label = 0) OVER (ORDER BY score DESC) AS fp,
           count(*) FILTER (label = 1) OVER () - tp AS fn
    FROM {_SCORED_BY_DEPLOYED_MODEL})
SELECT *, {PRECISION} AS precision_1, {RECALL} AS recall_1, {F1} AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS best
FROM counts"""

CALIBRATION_SQL = f"""
SELECT least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, avg(probability) AS mean_probability,
       avg(label) AS positive_share, avg((probability - label) ** 2) AS brier
FROM {_SCORED_BY_DEPLOYED_MODEL} GROUP BY ALL"""

SUBGROUP_SCORES_SQL = f"""
SELECT *, {RECALL} AS recall_1, coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate, {F1} AS f1
FROM (SELECT feature, group_value, {CONFUSION_COUNTS}
      FROM {_SCORED_BY_DEPLOYED_MODEL} UNPIVOT (group_value FOR feature IN (sex, age, education, income))
      GROUP BY ALL)"""
