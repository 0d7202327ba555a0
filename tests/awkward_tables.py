"""Generate multi-file copies of the standard tables with edge-case rows added.

All added respondents and deliberately malformed lines and messages are synthetic test data.
"""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import (
    EXPORT_LABEL,
    FEATURE_COLUMNS,
    FEATURES,
    INPUT_TOPIC,
    PAST_RESULT_TOPIC,
)
from riskloom.sources.tables import TABLE_SCHEMAS
from tests.support import NOON, make_message, payload

HEADER = ",".join([EXPORT_LABEL, *FEATURES])
ONES = ",".join(["1"] * 20)


def _payload_with_field(raw_field: str, **overrides) -> bytes:
    return payload(**overrides)[:-1] + f", {raw_field}}}".encode()


def _make_survey_lines() -> list[dict]:
    lines_by_file = {
        "ärger, v2.csv": [
            f'\ufeff{HEADER},BMI," a, ""b"" ",\r',
            f"1,1,{ONES}",
            f'0,"2",{ONES},x,"open, to the end',
            f"-0, +.5e1 ,{ONES},,,\r",
            f"1,1,{ONES},,,,",
            f"1,1f,{ONES}",
            f"1,inf,{ONES}",
            f"1,1e39,{ONES}",
            f"1,\t1,{ONES}",
            f"1,١,{ONES}",
            f"2,1,{ONES}",
            f",1,{ONES}",
            " \r",
            "\t",
            '"',
        ],
        "whole.csv": [
            "a,b,c,d",
            "1,+2,123456789012345678,4",
            "-1,NA,1234567890123456789",
        ],
        "too_wide.csv": ["a", "1,2"],
    }
    numbered_lines = [
        (name, line_no, text)
        for name in lines_by_file
        for line_no, text in enumerate(lines_by_file[name], 1)
    ]
    numbered_lines += [("headless.csv", 2, HEADER), ("headless.csv", 9, f"1,1,{ONES}")]
    return [
        dict(zip(("file_name", "line_no", "line_text"), line))
        for line in numbered_lines
    ]


def _make_features(**overrides) -> dict:
    return {**dict.fromkeys(FEATURE_COLUMNS, 1.0), **overrides}


def _make_input_messages() -> list[dict]:
    bodies = [
        payload(BMI=45, Sex=0.0),
        payload(BMI=45, Sex=-0.0),
        payload(BMI=45, Sex=0.0),
        payload(BMI=16777217, MentHlth=-0.5),
        payload(PhysHlth=2.0**100),
        _payload_with_field('"BMI": "1"'),
        _payload_with_field('"BMI": null'),
        _payload_with_field('"BMI": 50', BMI="wrong"),
        _payload_with_field('"B\\u004dI": 51'),
        _payload_with_field(
            '"": {"BMI": [1, "}"]}, "bmi": 1e39, "note": "INF: \\"é\\""'
        ),
        payload(BMI="NaN", Age="-Infinity", Sex="+INF"),
        payload(BMI=-math.inf),
        payload() + b" trailing",
        payload() + payload(),
        payload().replace(b'"', b"'"),
        _payload_with_field('"note": "caf?"').replace(b"?", b"\xe9"),
        b"{}",
        payload(BMI=None, Age=math.nan, HighBP=None),
        payload(BMI=None, Age=math.nan, HighBP=None, Sex=None),
        payload(BMI=None, Age=True),
        b" \n" + payload(BMI=33) + b"\r\n",
    ]
    messages = [
        make_message(2**40 + 3 * i, body, partition_no=90)
        for i, body in enumerate(bodies)
    ]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
        datetime(2025, 3, 10, tzinfo=timezone.utc),
        datetime(2025, 3, 17, tzinfo=timezone.utc) - timedelta(microseconds=1),
        datetime(2025, 3, 17, tzinfo=timezone.utc),
    ]
    return messages + [
        make_message(offset, payload(), 91, sent_at)
        for offset, sent_at in enumerate(timestamps)
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    edge_case_features = [
        _make_features(bmi=math.inf),
        _make_features(age=math.nan),
        _make_features(sex=-0.0),
        {},
    ]
    result_payloads = [
        payload(prediction=value) for value in (1, 0.0, "1", 2, None, True)
    ]
    props = [
        '{"k": "1"}',
        '{"K": 1}',
        '{"k": 1, "k": 2.5}',
        '{"k": 1e39}',
        '{"k": 1} x',
        "",
        None,
    ]
    base_offset_row = {
        "reader_name": "scorer",
        "topic": INPUT_TOPIC,
        "partition_no": 90,
        "saved_at": NOON,
    }
    return {
        "survey_lines": _make_survey_lines(),
        "survey_rows": [
            {**row, "diabetes_binary": 1.0} for row in edge_case_features * 2
        ],
        "offline_rows": [
            {**row, "row_id": sign * (2**63 - 1 - i), "diabetesbinary": float(sign > 0)}
            for i, row in enumerate(edge_case_features)
            for sign in (1, -1)
        ],
        "online_rows": edge_case_features * 2,
        "input_messages": _make_input_messages(),
        "result_messages": [
            make_message(offset, body, 90, topic=PAST_RESULT_TOPIC)
            for offset, body in enumerate(result_payloads)
        ],
        "reader_offsets": [
            {**base_offset_row, "next_offset": 2**40 + delta} for delta in (1, 7, 7)
        ],
        "events": [{"event_id": 2**63 - 1, "props": text} for text in props],
        "embeddings": [{"vec_id": -i, "label": i} for i in range(50, 57)]
        + [{"vec_id": -1}],
    }


def write(source_dir: Path, target_dir: Path) -> None:
    edge_case_rows = _make_edge_case_rows()
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(table_name, []), table.schema
        )
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        midpoint = table.num_rows // 2
        for part_no, part in enumerate(
            [table[midpoint:], edge_case_table, table[:midpoint]]
        ):
            pq.write_table(part, table_dir / f"part-{part_no}.parquet")
