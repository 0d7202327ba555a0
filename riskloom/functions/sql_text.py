"""Helpers for quoting and building SQL expression strings.

Expressions that repeat for every feature are built as SQL strings, which takes a single JVM call
instead of one per operator.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values: Iterable[str]) -> str:
    """Build a SQL array literal of strings."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def literal_doubles(values: Iterable[float]) -> str:
    """Build a SQL array literal of finite doubles without loss of precision."""
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"((abs({value}) < double('inf')) IS TRUE)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def expand_struct_once(struct_expr: str) -> str:
    """Expand an expensive struct into columns without downstream filters recomputing it.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    Spark does not push the filter through a generator, even one that emits a single row.
    """
    return f"inline_outer(array({struct_expr}))"
