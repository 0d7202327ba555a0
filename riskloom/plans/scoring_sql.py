"""DuckDB SQL equivalents of the jobs in ``plans.scoring``."""

from riskloom.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    IS_COMPLETE,
    SCORABLE_INPUTS,
    VALID_RESULTS,
    scored,
)

ONLINE_PREDICTIONS = f"""
SELECT {FEATURE_COLUMNS_SQL}, prediction FROM {scored(f"(FROM online_rows WHERE {IS_COMPLETE})")}
UNION ALL
SELECT {FEATURE_COLUMNS_SQL}, NULL FROM online_rows WHERE NOT {IS_COMPLETE}"""

TREE_PREDICTIONS = f"""
SELECT row_id, model_name, probability, prediction
FROM {scored(f"(FROM offline_rows WHERE {IS_COMPLETE})", "family != 'logistic_regression'")}"""

RULE_PREDICTION_EXPR = """
    (8 * highbp::DOUBLE + 5 * highchol::DOUBLE + bmi + 4 * genhlth::DOUBLE + age
     + 4 * heartdiseaseorattack::DOUBLE > 63.5)::FLOAT AS prediction"""

RULE_PREDICTIONS = (
    f"SELECT *, {RULE_PREDICTION_EXPR} FROM online_rows WHERE {IS_COMPLETE}"
)

BACKFILLED_PREDICTIONS = f"""
SELECT partition_no, offset_no, sent_date, model_name, prediction
FROM {scored(SCORABLE_INPUTS, "model_name IN ('deployed', 'boosted_1')")}
WHERE if(sent_date BETWEEN '2025-03-10' AND '2025-03-16',
         model_name = 'boosted_1', model_name = 'deployed' AND is_read)"""

CORRECTIONS = f"""
SELECT partition_no, offset_no, sent_prediction AS old_prediction, prediction AS new_prediction,
       probability
FROM {scored(VALID_RESULTS)} WHERE prediction != sent_prediction"""
