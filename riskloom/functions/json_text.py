"""Expressions that parse and serialize JSON objects with numeric fields.

``from_json`` alone is too lenient when malformed messages must be rejected: it ignores trailing
text, accepts ``+INF``, and keeps the earlier value when a duplicate key has the wrong type. It is
used as a fast path only when cheap checks rule out these cases, which covers nearly all traffic.
The rest falls back to the strict but slower ``parse_object_members``.
"""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_replace,
    to_json,
)

from riskloom.functions.sql_text import identifier, let, literal
from riskloom.schema import to_column_names

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Prefixed to every JSON string so that "1" and 1 remain distinct when both are parsed as strings.
_STRING_MARKER = "="
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_damage')"
)


def parse_numeric_fields(payload: str, fields: Sequence[str]) -> str:
    """Build SQL that parses ``payload`` into a struct of ``fields`` plus ``_damage``.

    Values follow the rules of ``parse_object_members``. The corrupt-record field ``_damage`` is
    null if and only if the binary or string ``payload`` is exactly one JSON object.
    """
    text = f"string({payload})"
    schema = ", ".join(
        [*(f"{identifier(field)} FLOAT" for field in fields), "_damage STRING"]
    )
    use_fast_path = f"""quick._damage IS NULL AND is_valid_utf8({text}) AND {_has_standard_literals(text)}
        AND {_ends_at_first_brace(text)}"""
    struct_args = ", ".join(
        f"{name}, members[{name}].value" for name in map(literal, fields)
    )
    struct_expr = f"named_struct({struct_args}, '_damage', if(members IS NULL, 'unreadable', NULL))"
    strict_parse = let("members", parse_object_members(text), struct_expr)
    fast_parse = f"from_json({text}, {literal(schema)}, {_PARSER_OPTIONS})"
    return let("quick", fast_parse, f"if({use_fast_path}, quick, {strict_parse})")


def _ends_at_first_brace(text: str) -> str:
    """Build SQL to check that only whitespace follows the first ``}``. Faster than a regex."""
    tail = f"substring_index({text}, '}}', -1)"
    head_size = f"octet_length({text}) - octet_length({tail}) - 1"
    head = f"string(substr(binary({text}), 1, {head_size}))"
    return rf"{head_size} > 0 AND btrim({tail}, ' \t\r\n') = '' AND NOT contains({head}, '}}')"


def _has_standard_literals(text: str) -> str:
    """Build SQL to check that ``text`` contains no Spark-specific infinity literals."""
    return f"NOT (contains({text}, 'INF') OR contains({text}, '+Infinity'))"


def parse_object_members(text: str) -> str:
    """Build SQL that maps each top-level JSON key to its ``kind`` and ``value``.

    ``kind`` is ``number``, ``null`` or ``other``, and ``value`` is a 32-bit float. NaN and the
    infinities have kind ``number`` when unquoted, and still keep their value when quoted. Duplicate
    keys resolve to the last occurrence. The map is null unless ``text`` is valid UTF-8 and exactly
    one JSON object.
    """
    number = """try_cast(btrim(entry.value, '"') AS FLOAT)"""
    non_finite_literals = ", ".join(
        literal(_STRING_MARKER + token) for token in _NON_FINITE_LITERALS
    )
    sorted_members = f"""sort_array(transform({_parse_entries(text)}, (entry, place) -> named_struct(
        'name', substr(entry.key, 2),
        'place', place,
        'kind', CASE WHEN entry.value IS NULL THEN 'null'
                     WHEN {number} IS NULL THEN 'other' ELSE 'number' END,
        'value', if(entry.value IN ({non_finite_literals}), float(substr(entry.value, 2)), {number}))))"""
    deduplicated = "filter(sorted, (member, no) -> member.name IS DISTINCT FROM get(sorted, no + 1).name)"
    entry = "(member.name, named_struct('kind', member.kind, 'value', member.value))"
    members = f"map_from_entries(transform({let('sorted', sorted_members, deduplicated)}, member -> {entry}))"
    without_strings = f"regexp_replace({text}, {literal(_STRING_PATTERN)}, '')"
    return f"if(is_valid_utf8({text}) AND {_has_standard_literals(without_strings)}, {members}, NULL)"


def _parse_entries(text: str) -> str:
    """Build SQL that parses a JSON object into ordered key-value pairs of strings.

    Every JSON string is prefixed with ``_STRING_MARKER``. The input is then wrapped in an envelope
    and followed by a sentinel object, whose unprefixed key cannot occur in the input. Finding the
    sentinel as the second element proves that there is no trailing content.
    """
    marked_text = (
        f"""regexp_replace({text}, {literal(_STRING_PATTERN)}, '"{_STRING_MARKER}$1')"""
    )
    envelope = f"""from_json(
        concat('{{"parts":[', {marked_text}, ',{{"last":0}}]}}'),
        'parts ARRAY<MAP<STRING, STRING>>, _damage STRING',
        {_PARSER_OPTIONS})"""
    is_fully_parsed = (
        "envelope._damage IS NULL AND get(envelope.parts, 1)['last'] IS NOT NULL"
    )
    return let(
        "envelope",
        envelope,
        f"if({is_fully_parsed}, map_entries(get(envelope.parts, 0)), NULL)",
    )


def to_json_object(fields: Sequence[str]) -> Column:
    """Serialize the columns for ``fields`` to a standard JSON object, in order, omitting nulls."""
    members = (
        f"{literal(field)}, {column}" for field, column in _zip_with_columns(fields)
    )
    return to_json(
        expr(f"named_struct({', '.join(members)})"), {"ignoreNullFields": "true"}
    )


def to_numeric_json_object(
    fields: Sequence[str], id_fields: Sequence[str] = ()
) -> Column:
    """Serialize ``fields`` to a JSON object of unquoted numbers, followed by any ``id_fields``.

    Null is written as ``NaN``, and NaN and the infinities are unquoted, to match the other
    producers on the input topic.
    """
    members = (
        f"{literal(json.dumps(field) + ':')} || ifnull(string({column}), 'NaN')"
        for field, column in _zip_with_columns(fields)
    )
    parts = [expr(f"concat_ws(',', {', '.join(members)})")]
    if id_fields:
        without_braces = regexp_replace(to_json_object(id_fields), r"\A\{|\}\z", "")
        parts.append(nullif(without_braces, lit("")))
    return concat(lit("{"), concat_ws(",", *parts), lit("}"))


def _zip_with_columns(fields: Sequence[str]) -> Iterator[tuple[str, str]]:
    return zip(fields, map(identifier, to_column_names(fields)), strict=True)
