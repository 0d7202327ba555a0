"""Detect credentials by regex and entropy, using only built-in Spark functions."""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.llm.documents import unique_column_name, whole_text


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that flags matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` whose runs are flagged if any ``window`` has entropy >= ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 1 <= self.window <= 127:
            raise ValueError("A window holds from 1 to 127 characters.")


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Each threshold is one to two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.65),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.73
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",  # numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-])++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme",  # samples in documentation
    r"(?i)abcdefghijklmnop|0123456789abcdef",  # alphabets
)

# Sums of n * log2(n) use fixed-point integers so the sliding window accumulates no rounding error.
_FIXED_POINT_SCALE = 2**40
_PREFIX_SUM_CHUNK_SIZE = 256


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column of secrets as (kind, start, end, entropy), without a shuffle.

    Each rule's matches are leftmost and non-overlapping, and have null entropy. A character
    class's candidates are the maximal runs of its alphabet. A candidate that meets the threshold
    is reported in full, with its peak window entropy, unless it contains a match for a Java regex
    in ``allowed``. The allowlist never suppresses rule matches. Offsets are zero-based code
    points, end exclusive. Secrets are sorted by start, then in rule and class order.

    All rows (including duplicates) and columns are preserved, except that an existing ``output``
    column is overwritten. Null and empty texts have no secrets, and long texts are not truncated.
    Empty input produces empty output.
    """
    temp_column = unique_column_name(docs, "whole_text")
    findings = [_find_rule_matches(col(temp_column), rule) for rule in rules]
    findings += [
        _find_high_entropy_spans(col(temp_column), char_class, allowed)
        for char_class in classes
    ]
    kinds = lit([detector.kind for detector in (*rules, *classes)])

    def add_detector_index(spans: Column, detector_index: Column) -> Column:
        return transform(
            spans,
            lambda s: _named_struct(
                start=s.start, no=detector_index, end=s.end, bits=s.bits
            ),
        )

    secrets = transform(
        sort_array(flatten(transform(array(*findings), add_detector_index))),
        lambda s: _named_struct(
            kind=kinds[s.no], start=s.start, end=s.end, entropy=s.bits
        ),
    )
    return (
        docs.withColumn(temp_column, whole_text(text))
        .withColumn(output, secrets)
        .drop(temp_column)
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy over a sliding ``window``, in bits per character.

    If S is the sum of n * log2(n) over a window's symbol counts, the entropy is
    log2(window) - S / window. Each step changes only two counts, so S is updated incrementally.
    Counts are stored as the code points of a string, which makes a single count cheap to update.
    """
    n_log_n = lit(
        [round(n * math.log2(n or 1) * _FIXED_POINT_SCALE) for n in range(window + 1)]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = F.ascii(substring(state.counts, symbol, 1))
        return _named_struct(
            counts=overlay(state.counts, F.char(count + delta), symbol, 1),
            total=state.total - n_log_n[count] + n_log_n[count + delta],
            lowest=state.lowest,
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            def update_min(current: Column) -> Column:
                window_total = when(position >= window - 1, current.total)
                return _named_struct(
                    counts=current.counts,
                    total=current.total,
                    lowest=least(current.lowest, window_total),
                )

            after_eviction = when(
                position >= window,
                update_count(state, get(symbols, position - window), -1),
            )
            next_state = _let(
                after_eviction.otherwise(state),
                lambda acc: update_count(acc, symbols[position], 1),
            )
            return _let(next_state, update_min)

        initial_state = _named_struct(
            counts=lit("\0" * len(alphabet)),
            total=lit(0).cast("long"),
            lowest=lit(None).cast("long"),
        )
        positions = transform(symbols, lambda _, position: position)
        return aggregate(
            positions, initial_state, slide_window, lambda state: state.lowest
        )

    symbols = transform(
        split(candidate, ""), lambda char: F.position(char, lit(alphabet))
    )
    return math.log2(window) - _let(symbols, find_min_total) / float(
        window * _FIXED_POINT_SCALE
    )


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(_find_match_spans(text, rule.pattern), meets_min_length)
    null_entropy = lit(None).cast("double")
    return transform(
        matches,
        lambda match: _named_struct(
            start=match.start, end=match.end, bits=null_entropy
        ),
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    def score_run(run: Column) -> Column:
        entropy = peak_entropy(run.value, char_class.alphabet, char_class.window)
        return _named_struct(start=run.start, end=run.end, bits=entropy)

    runs = _find_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allowed:
        allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed)
        runs = F.filter(runs, lambda run: ~run.value.rlike(allowlist_regex))
    return F.filter(
        transform(runs, score_run), lambda run: run.bits >= char_class.min_bits
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for each match, deriving offsets from match and gap lengths."""

    def locate_matches(values: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: _named_struct(
                    start=ends[i + 1] - length(value), end=ends[i + 1], value=value
                ),
            )

        gaps = split(text, pattern)
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(concat_ws("", gap, value))
        )
        spans = _let(_let(segment_lengths, _prefix_sums), build_spans)
        return when(size(values) > 0, spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Return prefix sums with a leading 0, built in chunks because each append copies the array."""

    def append_sum(totals: Column, value: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + value))

    def append_chunk(totals: Column, start: Column) -> Column:
        chunk_sums = aggregate(
            F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE),
            F.slice(totals, -1, 1),
            append_sum,
        )
        return concat(totals, F.slice(chunk_sums, 2, _PREFIX_SUM_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_CHUNK_SIZE))
    return aggregate(chunk_starts, array(lit(0)), append_chunk)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
