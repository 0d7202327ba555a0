"""DuckDB reference queries for ``plans.exports``."""

from riskloom.plans.common_sql import FEATURE_NAMES, IS_COMPLETE
from riskloom.schema import EXPORT_LABEL, FEATURE_COLUMNS, FEATURES, LABEL_COLUMN

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD_PATTERN = r',(?:"((?:[^"]|"")*)"?)?([^,]*)'

_LINES_CTE = f"""
WITH lines AS (
    SELECT file_name, line_no,
           regexp_replace(
               if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text),
               chr(13) || '$', '') AS content,
           list_transform(regexp_extract_all(',' || content, '{_FIELD_PATTERN}'), lambda field:
               replace(regexp_extract(field, '{_FIELD_PATTERN}', 1), '""', '"')
               || regexp_extract(field, '{_FIELD_PATTERN}', 2)) AS fields
    FROM survey_lines),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1),
data_lines AS (FROM lines WHERE line_no > 1 AND trim(content, ' ') != '')"""

_HEADER_TO_COLUMN = dict(
    zip((EXPORT_LABEL, *FEATURES), (LABEL_COLUMN, *FEATURE_COLUMNS), strict=True)
)
_TYPED_VALUES = ", ".join(
    f"try_cast(regexp_extract(fields[list_position(names, '{name}')], '^ *({_NUMBER_PATTERN}) *$', 1)"
    f" AS FLOAT) AS {column}"
    for name, column in _HEADER_TO_COLUMN.items()
)
_VALUES_IF_OK = ", ".join(
    f"if(status = 'ok', {c}, NULL) AS {c}" for c in _HEADER_TO_COLUMN.values()
)

TYPED_LINES_SQL = f"""{_LINES_CTE},
typed AS (SELECT *, {_TYPED_VALUES} FROM data_lines LEFT JOIN headers USING (file_name)),
checked AS (
    SELECT *, CASE
        WHEN list_has_all(names, {FEATURE_NAMES} || ['{EXPORT_LABEL}']) IS NOT TRUE
            THEN 'bad_header'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN NOT {IS_COMPLETE} THEN 'bad_feature'
        WHEN {LABEL_COLUMN} IN (0, 1) THEN 'ok' ELSE 'bad_label' END AS status
    FROM typed)
SELECT file_name, line_no, status, {_VALUES_IF_OK} FROM checked"""

COLUMN_TYPES = f"""{_LINES_CTE},
named AS (
    SELECT file_name, len(names) AS width, generate_subscripts(names, 1)::INT AS column_no,
           unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT named.*, line_no, trim(coalesce(fields[column_no], ''), ' ') AS cell,
           cell IN ('', 'NA', 'NaN') AS is_missing
    FROM named LEFT JOIN data_lines
    ON named.file_name = data_lines.file_name AND len(fields) <= width)
SELECT file_name, column_no, column_name, count(line_no) FILTER (is_missing) AS n_missing,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN NOT bool_and(is_missing OR regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM cells GROUP BY ALL"""

HEADER_MISMATCHES = f"""{_LINES_CTE},
files AS (
    SELECT file_name, coalesce(n_lines, 0) AS n_lines, coalesce(names, []) AS found,
           list_filter(found, lambda name: name != '{EXPORT_LABEL}') AS unlabelled,
           (SELECT features FROM saved_models WHERE model_name = 'deployed') AS features
    FROM (SELECT DISTINCT file_name FROM lines)
    LEFT JOIN headers USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) AS n_lines FROM data_lines GROUP BY 1) USING (file_name))
SELECT file_name, n_lines, '{EXPORT_LABEL}' IN found AS has_label,
       coalesce(array_to_string(list_filter(features, lambda name: name NOT IN found), ','), '')
           AS missing_names,
       coalesce(
           array_to_string(list_filter(unlabelled, lambda name: name NOT IN features), ','), '')
           AS extra_names,
       unlabelled = features AS same_order
FROM files"""
