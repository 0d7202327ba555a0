"""DuckDB reference queries for ``plans.preparation``."""

from riskloom.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    FEATURE_NAMES,
    usable_rows_sql,
)

COLUMN_PROFILE = """
SELECT column_name,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (isnan(cell)) AS n_nan,
       count(*) FILTER (isinf(cell)) AS n_infinite,
       count(finite) AS n_finite,
       count(DISTINCT finite) AS n_distinct,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (DESCRIBE survey_rows) LEFT JOIN (
    SELECT *, cell IS NULL AS is_null, if(isfinite(cell), cell::DOUBLE, NULL) AS finite
    FROM survey_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
USING (column_name)
GROUP BY ALL"""

FEATURE_VECTORS = f"""
SELECT row_id, label,
       list_transform(features,
           lambda name: [{FEATURE_COLUMNS_SQL}][list_position({FEATURE_NAMES}, name)]::DOUBLE)
           AS feature_vector
FROM {usable_rows_sql()} JOIN saved_models ON model_name = 'linear_2'"""

FOLDS = f"""
SELECT row_id, label, (2 * place // size)::INT AS fold_of_2, (3 * place // size)::INT AS fold_of_3
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY row_id) - 1 AS place,
             count(*) OVER (PARTITION BY label) AS size
      FROM {usable_rows_sql()})"""

BALANCED_WEIGHTS = f"""
SELECT row_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM {usable_rows_sql()}"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
       n_negative / nullif(n_positive, 0) AS positive_weight
FROM {usable_rows_sql()}"""
