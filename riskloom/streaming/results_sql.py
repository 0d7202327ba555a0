"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from riskloom.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    FEATURE_NAMES,
    INPUTS,
    SCORABLE_INPUTS,
    FEATURE_MEDIANS,
    json_object_or_null,
    members,
    scored,
    topic_objects_sql,
    usable_rows_sql,
)
from riskloom.plans.scoring_sql import RULE_PREDICTION_EXPR
from riskloom.schema import FEATURE_COLUMNS

_SCORED_INPUTS = scored(SCORABLE_INPUTS)

RESULT_MESSAGES = f"SELECT {FEATURE_COLUMNS_SQL}, prediction FROM {_SCORED_INPUTS}"

RULE_RESULT_MESSAGES = (
    f"SELECT {FEATURE_COLUMNS_SQL}, {RULE_PREDICTION_EXPR} FROM {SCORABLE_INPUTS}"
)

QUARANTINE = f"""
SELECT partition_no, offset_no, payload,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN readable THEN 'bad_field' ELSE 'malformed' END AS reason,
       CASE WHEN readable THEN list_filter({FEATURE_NAMES},
            lambda name, i: isfinite([{FEATURE_COLUMNS_SQL}][i]) IS NOT TRUE)[1] END AS bad_feature
FROM {INPUTS} WHERE NOT scorable"""

HALTED_PARTITIONS = f"""
WITH blockers AS (
    SELECT partition_no, offset_no AS blocking_offset, reason, bad_feature FROM ({QUARANTINE})
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) = 1),
ahead AS (
    SELECT partition_no, offset_no, prediction
    FROM {_SCORED_INPUTS} LEFT JOIN blockers USING (partition_no)
    WHERE coalesce(offset_no < blocking_offset, true))
SELECT unnest([1, 2]) AS run_no, EXISTS (FROM blockers) AS halted, *
FROM (SELECT partition_no, count(offset_no) AS n_scored,
             count(*) FILTER (prediction = 1) AS n_flagged, max(offset_no) AS last_scored_offset,
             blocking_offset, reason, bad_feature
      FROM ahead FULL JOIN blockers USING (partition_no) GROUP BY ALL)"""

DEDUPLICATED_PREDICTIONS = f"""
SELECT partition_no, min(offset_no) AS offset_no, sent_at, prediction
FROM {_SCORED_INPUTS} GROUP BY partition_no, sent_at, payload, prediction"""

HOURLY_FLAG_RATES = f"""
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (prediction IS NULL) AS n_unscorable,
       count(*) FILTER (prediction = 1) AS n_flagged, avg(prediction) AS flag_rate
FROM (SELECT sent_at, prediction FROM {_SCORED_INPUTS}
      UNION ALL SELECT sent_at, NULL FROM {INPUTS} WHERE NOT scorable)
GROUP BY ALL"""

DAILY_AGREEMENT = f"""
SELECT sent_date, count(*) FILTER (deployed AND challenger) AS n_both,
       count(*) FILTER (deployed > challenger) AS n_deployed_only,
       count(*) FILTER (deployed < challenger) AS n_challenger_only,
       count(*) FILTER (NOT (deployed OR challenger)) AS n_neither,
       (n_both + n_neither) / count(*) AS agreement
FROM (SELECT sent_date, bool_or(prediction = 1 AND model_name = 'deployed') AS deployed,
             bool_or(prediction = 1 AND model_name = 'boosted_2') AS challenger
      FROM {scored(SCORABLE_INPUTS, "model_name IN ('deployed', 'boosted_2')")}
      GROUP BY sent_date, partition_no, offset_no)
GROUP BY sent_date"""

DAILY_DRIFT = f"""
WITH daily AS (
    SELECT sent_date, feature, floor(answer) AS bucket, count(*) AS n
    FROM {SCORABLE_INPUTS} UNPIVOT (answer FOR feature IN ({FEATURE_COLUMNS_SQL})) GROUP BY ALL),
days AS (SELECT sent_date, feature, sum(n)::BIGINT AS n_messages FROM daily GROUP BY ALL),
baseline AS (
    SELECT feature, floor(answer) AS bucket, count(*) / (SELECT count(*) FROM {usable_rows_sql()}) AS share
    FROM {usable_rows_sql()} UNPIVOT (answer FOR feature IN ({FEATURE_COLUMNS_SQL})) GROUP BY feature, bucket),
gaps AS (
    SELECT sent_date, feature, n_messages, bucket, abs(sum(share)) AS gap
    FROM (SELECT days.*, bucket, n / n_messages AS share FROM days NATURAL JOIN daily
          UNION ALL SELECT days.*, bucket, -share FROM days NATURAL JOIN baseline)
    GROUP BY ALL)
SELECT sent_date, feature, n_messages, if(EXISTS (FROM baseline), sum(gap) / 2, NULL) AS distance
FROM gaps GROUP BY sent_date, feature, n_messages"""

_EVENT_OBJECTS = (
    f"(SELECT DISTINCT props, {json_object_or_null('props')} AS object FROM events)"
)

EVENT_NUMBERS = f"""
SELECT event_id, number AS k
FROM events
LEFT JOIN (FROM {members(_EVENT_OBJECTS, "props")} WHERE name = 'k' AND isfinite(number))
USING (props)"""

_IMPUTED_FEATURES = ", ".join(
    f"if(isfinite({column}), {column}, typical[{index}]) AS {column}"
    for index, column in enumerate(FEATURE_COLUMNS, 1)
)
_IMPUTED_INPUTS = f"""(
    SELECT partition_no, offset_no, array_to_string(gaps, ',') AS filled_names, {_IMPUTED_FEATURES}
    FROM (SELECT *, list_filter({FEATURE_NAMES},
                 lambda name, i: isfinite([{FEATURE_COLUMNS_SQL}][i]) IS NOT TRUE) AS gaps
          FROM {INPUTS}, {FEATURE_MEDIANS} WHERE readable)
    ANTI JOIN (
        FROM {members(topic_objects_sql(), "partition_no, offset_no")}
        WHERE list_contains({FEATURE_NAMES}, name) AND type != 'NULL'
              AND (NOT is_number OR isinf(number))
    ) USING (partition_no, offset_no)
    WHERE len(gaps) BETWEEN 1 AND 3)"""

RECOVERED_RESULTS = f"""
SELECT partition_no, offset_no, filled_names, {FEATURE_COLUMNS_SQL}, prediction FROM {scored(_IMPUTED_INPUTS)}"""
