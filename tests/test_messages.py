"""Tests for message parsing against Python's JSON parser. All payloads are synthetic."""

import json
import math
import random
from codecs import BOM_UTF8

import numpy as np

from riskloom.operators.messages import (
    encode_inputs,
    encode_results,
    parse_messages,
    with_identifiers,
)
from riskloom.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows

FIELD_NAMES = [
    '"a"',
    '"b"',
    '"a"',
    '"b"',
    '"A"',
    '"\\u0061"',
    '"last"',
    '"parts"',
    '""',
    '"é:"',
]
FIELD_VALUES = """1 -0 2.5 27.3 1E+2 16777217 1e39 -1e400 123456789012345678901234567890 NaN Infinity
    -Infinity +INF -INF +Infinity nan 01 1. .5 +1 null true "1" "NaN" "-Infinity" "+INF" "INF" "="
    "\\"" "\\\\" "\\x" [] [1,{"a":2}] [1,,2] {"a":3} {"a":NaN} ["\\ud800"] ["\\x"] [01]""".split()
CORRUPTION_BYTES = [bytes([byte]) for byte in b"{}[],:\"\\' \n\x00\xff1"] + [
    b',{"last":0}]}',
    BOM_UTF8,
]


def random_payload(rng: random.Random) -> bytes:
    fields = (
        rng.choice(FIELD_NAMES)
        + rng.choice([":", ": "])
        + rng.choice(FIELD_VALUES[: rng.choice([6, 99])])
        for _ in range(rng.randrange(5))
    )
    body = ("{" + ",".join(fields) + "}").encode()
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
        pos = rng.choice([0, len(body), rng.randrange(len(body) + 1)])
        body = (
            body[:pos]
            + rng.choice([b"", *CORRUPTION_BYTES])
            + body[pos + rng.randrange(2) :]
        )
    return body


def reference_parse(body: bytes) -> tuple:
    try:
        parsed = json.loads(body.decode(), parse_int=float)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return None, None, False, False

    def to_float32(value):
        if isinstance(value, float) or value in ("NaN", "Infinity", "-Infinity"):
            with np.errstate(over="ignore"):
                return float(np.float32(value))
        return None

    values = [to_float32(parsed.get(name)) for name in "ab"]
    is_scorable = all(value is not None and math.isfinite(value) for value in values)
    return *("NaN" if value != value else value for value in values), True, is_scorable


def parse(spark, bodies):
    messages_df = create_small_dataframe(
        spark, enumerate(bodies), "no INT, payload BINARY"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parse_messages(messages_df, ["a", "b"]).drop("payload")
        )
    ]


def test_parser_matches_python_json_on_random_payloads(spark):
    rng = random.Random(1)
    bodies = [random_payload(rng) for _ in range(20_000)]
    expected = [reference_parse(body) for body in bodies]
    assert (
        sum(row[3] for row in expected) > 500
        and sum(not row[2] for row in expected) > 500
    )
    for body, actual_row, expected_row in zip(bodies, parse(spark, bodies), expected):
        assert actual_row == expected_row, body


def test_parses_large_payloads_without_truncation(spark):
    extra_fields = ",".join(f'"x{i}":{i}' for i in range(20_000))
    bodies = [
        f'{{{extra_fields},"a":1,"b":2}}',
        f'{{{extra_fields},"c":null,"a":1,"b":2}}',
        json.dumps({"note": 'é"\\' * 100_000, "a": 1, "b": 2}),
    ]
    assert parse(spark, map(str.encode, bodies)) == [(1.0, 2.0, True, True)] * 3


def test_non_object_payloads_are_flagged_as_malformed(spark):
    bodies = [None, b"", b" \n", b"}", b" }", b"null", b"null}", b"[]}", b"1}", b'"}']
    assert parse(spark, bodies) == [(None, None, False, False)] * len(bodies)


def test_encodes_null_and_non_finite_inputs_as_unquoted_literals(spark):
    df = create_small_dataframe(
        spark, [(None, -math.inf), (math.nan, 1e10)], "a FLOAT, b FLOAT"
    )
    assert collect_sorted_rows(encode_inputs(df, ["A", "b"])) == [
        ('{"A":NaN,"b":-Infinity}',),
        ('{"A":NaN,"b":1.0E10}',),
    ]


def test_round_trip_preserves_floats_and_identifiers(spark):
    values = (
        np.random.default_rng(2).integers(0, 2**32, 2000, np.uint32).view(np.float32)
    )
    rows = [
        (float(value), f'form "{i}"\n', 2**63 - 1 - i) for i, value in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, [*rows, (1.0, None, None)], "a FLOAT, form STRING, no BIGINT"
    )
    messages_df = encode_inputs(df, ["A"], identifiers=["form", "no"])
    decoded_df = with_identifiers(
        parse_messages(messages_df, ["A"]), "form STRING, no BIGINT"
    )
    assert collect_sorted_rows(decoded_df.select(*df.columns)) == collect_sorted_rows(
        df
    )


def test_encoded_results_contain_only_features_then_prediction(spark):
    schema = "prediction FLOAT, b FLOAT, score DOUBLE, a FLOAT"
    scored_df = create_small_dataframe(spark, [(1, 2.5, 0.3, 0)], schema)
    assert collect_sorted_rows(encode_results(scored_df, ["A", "b"])) == [
        ('{"A":0.0,"b":2.5,"prediction":1.0}',)
    ]
