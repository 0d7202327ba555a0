"""DuckDB SQL fragments over the standard tables, shared by the ``*_sql`` modules."""

from collections.abc import Sequence

from riskloom.schema import (
    FEATURE_COLUMNS,
    FEATURES,
    INPUT_TOPIC,
    PAST_RESULT_TOPIC,
    SCORING_CONSUMER,
)

FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)
FEATURE_NAMES = str(list(FEATURES))
IS_COMPLETE = (
    f"coalesce({' AND '.join(f'isfinite({c})' for c in FEATURE_COLUMNS)}, false)"
)
SENT_DATE = "make_timestamp(epoch_us(sent_at))::DATE"

CONFUSION_COUNTS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn"""
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def usable_rows_sql(table: str = "offline_rows", label: str = "diabetesbinary") -> str:
    """Build a subquery for complete rows with a label of 0 or 1, exposed as ``label``."""
    return f"""(
    SELECT *, ({label} = 1)::INT AS label FROM {table} WHERE {label} IN (0, 1) AND {IS_COMPLETE})"""


OFFLINE_FOLDS = f"""(
    SELECT *, 2 * (row_number() OVER (PARTITION BY label ORDER BY row_id) - 1)
              // count(*) OVER (PARTITION BY label) AS fold
    FROM {usable_rows_sql()})"""


FEATURE_MEDIANS = f"""(
    SELECT [{", ".join(f"quantile_disc({c}, 0.5)" for c in FEATURE_COLUMNS)}] AS typical
    FROM {usable_rows_sql()} HAVING count(*) > 0)"""


def scored(relation: str, model_filter: str = "model_name = 'deployed'") -> str:
    """Build a subquery that scores a relation of complete rows with each matching saved model."""
    return f"""(
    WITH RECURSIVE
    given AS MATERIALIZED (SELECT *, [{FEATURE_COLUMNS_SQL}]::DOUBLE[] AS answers FROM {relation}),
    cases AS MATERIALIZED (
        SELECT row_number() OVER () AS case_no, *
        FROM (SELECT DISTINCT answers FROM given) JOIN saved_models ON {model_filter}),
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no,
               unnest(nodes, recursive := true)
        FROM model_trees),
    walk(case_no, answers, tree_id, node_no) AS (
        SELECT case_no, answers, tree_id, 0 FROM cases JOIN model_trees USING (model_name)
        UNION ALL
        SELECT case_no, answers, tree_id,
               if(answers[list_position({FEATURE_NAMES}, feature)] <= threshold, low, high)
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE leaf IS NULL),
    leaves AS (
        SELECT case_no, sum(leaf) AS total, count(leaf) AS n_trees
        FROM walk JOIN nodes USING (tree_id, node_no) GROUP BY case_no),
    scores AS (
        SELECT answers, model_name, family, CASE family
            WHEN 'random_forest' THEN total / n_trees
            WHEN 'boosted_trees' THEN intercept + total
            ELSE intercept + list_sum(list_transform(features,
                lambda name, i: coefficients[i] * answers[list_position({FEATURE_NAMES}, name)]))
            END AS score
        FROM cases LEFT JOIN leaves USING (case_no))
    SELECT * EXCLUDE (answers),
           if(family = 'random_forest', score, 1 / (1 + exp(-score))) AS probability,
           (score > if(family = 'random_forest', 0.5, 0))::FLOAT AS prediction
    FROM given JOIN scores USING (answers))"""


def json_object_or_null(text_sql: str) -> str:
    """Build an expression that returns ``text_sql`` if it is a single JSON object, else null."""
    return f"CASE WHEN try(json_type({text_sql})) = 'OBJECT' THEN {text_sql} END"


def members(relation: str, key: str) -> str:
    """Build a subquery for the last type and value of each top-level JSON key in ``object``."""
    return f"""(
    SELECT {key}, member.key AS name, member.type,
           member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_number,
           CASE WHEN is_number OR member.value::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"')
                THEN trim(member.value::VARCHAR, '"')::DOUBLE END AS wide,
           coalesce(try_cast(wide AS FLOAT), sign(wide) * 'inf'::FLOAT) AS number
    FROM {relation}, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY {key}, member.key ORDER BY member.id DESC) = 1)"""


def topic_objects_sql(table: str = "input_messages", topic: str = INPUT_TOPIC) -> str:
    """Build a subquery for a topic's messages, with valid JSON object payloads as ``object``."""
    return f"""(
    SELECT *, {json_object_or_null("try(decode(payload))")} AS object
    FROM {table} WHERE topic = '{topic}')"""


def _parsed_messages_sql(relation: str, fields: Sequence[str]) -> str:
    fields_sql = ", ".join(
        f"max(number) FILTER (name = '{f}') AS {f.lower()}" for f in fields
    )
    return f"""(
    SELECT topic, partition_no, offset_no, sent_at, payload, object IS NOT NULL AS readable,
           {fields_sql}
    FROM {relation} LEFT JOIN {members(relation, "partition_no, offset_no")}
    USING (partition_no, offset_no) GROUP BY ALL)"""


LATEST_OFFSETS = """(
    SELECT reader_name, topic, partition_no, next_offset FROM reader_offsets
    QUALIFY row_number() OVER (
        PARTITION BY reader_name, topic, partition_no
        ORDER BY saved_at DESC, next_offset DESC) = 1)"""

INPUTS = f"""(
    SELECT *, {IS_COMPLETE} AS scorable, {SENT_DATE} AS sent_date,
           coalesce(offset_no < next_offset, false) AS is_read
    FROM {_parsed_messages_sql(topic_objects_sql(), FEATURES)}
    LEFT JOIN (FROM {LATEST_OFFSETS} WHERE reader_name = '{SCORING_CONSUMER}')
    USING (topic, partition_no))"""

SCORABLE_INPUTS = f"(FROM {INPUTS} WHERE scorable)"

VALID_RESULTS = f"""(
    SELECT * EXCLUDE (prediction), prediction AS sent_prediction
    FROM {_parsed_messages_sql(topic_objects_sql("result_messages", PAST_RESULT_TOPIC), [*FEATURES, "prediction"])}
    WHERE {IS_COMPLETE} AND prediction IN (0, 1))"""
