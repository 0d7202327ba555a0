"""DuckDB SQL equivalents of the jobs in ``plans.traffic`` that produce exact results."""

from riskloom.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    SCORABLE_INPUTS,
    FEATURE_MEDIANS,
    scored,
)
from riskloom.schema import FEATURE_COLUMNS

DAILY_TOP_RISKS = f"""
SELECT sent_date,
       row_number() OVER (PARTITION BY sent_date ORDER BY score DESC, partition_no, offset_no)::INT
           AS risk_rank,
       partition_no, offset_no, score
FROM {scored(SCORABLE_INPUTS)} QUALIFY risk_rank <= 100"""


def _feature_effects_sql(model_name: str) -> str:
    model_filter = f"model_name = '{model_name}'"
    perturbed_columns = ", ".join(
        f"if(no = {index}, typical[{index}], {column}) AS {column}"
        for index, column in enumerate(FEATURE_COLUMNS, 1)
    )
    variants_sql = f"""(
    SELECT partition_no, offset_no, score AS own_score, no, own[no] AS answer,
           typical[no] AS typical_value, {perturbed_columns}
    FROM (SELECT *, [{FEATURE_COLUMNS_SQL}] AS own, generate_subscripts(typical, 1) AS no
          FROM {scored(SCORABLE_INPUTS, model_filter)}, {FEATURE_MEDIANS} WHERE prediction = 1))"""
    return f"SELECT *, own_score - score AS effect FROM {scored(variants_sql, model_filter)}"


TOP_REASON_CODES = f"""
SELECT model_name, partition_no, offset_no,
       row_number() OVER (
           PARTITION BY model_name, partition_no, offset_no ORDER BY effect DESC, no)::INT
           AS reason_no,
       {list(FEATURE_COLUMNS)}[no] AS feature, answer, typical_value, effect
FROM ({_feature_effects_sql("deployed")} UNION ALL {_feature_effects_sql("forest_1")})
WHERE effect > 0 QUALIFY reason_no <= 3"""
