"""DuckDB SQL equivalents of the jobs in ``plans.topics``."""

from riskloom.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    FEATURE_NAMES,
    INPUTS,
    LATEST_OFFSETS,
    VALID_RESULTS,
    members,
    topic_objects_sql,
)
from riskloom.schema import INPUT_TOPIC, PAST_RESULT_TOPIC

MESSAGE_TEXTS = f"""
SELECT topic, partition_no, offset_no,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN try(decode(payload)) IS NULL THEN 'not_utf8' ELSE 'ok' END AS status,
       try(decode(payload)) AS message_text
FROM (FROM input_messages WHERE topic = '{INPUT_TOPIC}'
      UNION ALL FROM result_messages WHERE topic = '{PAST_RESULT_TOPIC}')"""

RESULT_TABLE = f"""
SELECT partition_no, offset_no, sent_at, {FEATURE_COLUMNS_SQL}, sent_prediction AS prediction
FROM {VALID_RESULTS}"""

PARSED_INPUTS = (
    f"SELECT partition_no, offset_no, {FEATURE_COLUMNS_SQL}, scorable FROM {INPUTS}"
)

MESSAGE_FIELD_PROFILE = f"""
SELECT name AS member_name, name IN {FEATURE_NAMES} AS is_feature,
       (SELECT count(object) FROM {topic_objects_sql()}) - count(type) AS n_absent,
       count(*) FILTER (is_number AND isfinite(number)) AS n_finite,
       count(*) FILTER (is_number AND NOT isfinite(number)) AS n_not_finite,
       count(*) FILTER (type = 'NULL') AS n_null,
       count(*) FILTER (NOT is_number AND type != 'NULL') AS n_wrong_type
FROM {members(topic_objects_sql(), "partition_no, offset_no")}
FULL JOIN (SELECT unnest({FEATURE_NAMES}) AS name) USING (name)
GROUP BY name"""

COUNT_MISMATCHES = f"""
WITH
asked AS (SELECT {FEATURE_COLUMNS_SQL}, count(*) AS n FROM {INPUTS} WHERE scorable AND is_read GROUP BY ALL),
answered AS (SELECT {FEATURE_COLUMNS_SQL}, count(*) AS n FROM {VALID_RESULTS} GROUP BY ALL)
SELECT {FEATURE_COLUMNS_SQL}, coalesce(asked.n, 0) AS n_inputs, coalesce(answered.n, 0) AS n_results,
       CASE WHEN n_inputs = 0 THEN 'unexpected' WHEN n_results < n_inputs THEN 'lost'
            ELSE 'doubled' END AS finding
FROM asked FULL JOIN answered USING ({FEATURE_COLUMNS_SQL}) WHERE n_inputs != n_results"""

CONSUMER_LAG = f"""
SELECT reader_name, topic, partition_no, next_offset, max(offset_no) AS last_offset,
       count(*) FILTER (coalesce(offset_no >= next_offset, true)) AS n_unread,
       min(sent_at) FILTER (coalesce(offset_no >= next_offset, true)) AS oldest_unread_at
FROM (SELECT DISTINCT reader_name, topic FROM reader_offsets)
JOIN input_messages USING (topic)
LEFT JOIN {LATEST_OFFSETS} USING (reader_name, topic, partition_no)
GROUP BY ALL"""

BLOCKING_MESSAGES = f"""
SELECT partition_no, blocking_offset,
       count(*) FILTER (coalesce(offset_no < blocking_offset, true)) AS n_before,
       count(*) FILTER (scorable AND offset_no > blocking_offset) AS n_blocked
FROM (SELECT *, min(offset_no) FILTER (NOT scorable) OVER (PARTITION BY partition_no)
                AS blocking_offset
      FROM {INPUTS} WHERE NOT is_read)
GROUP BY ALL"""
