"""Tests for the side outputs of jobs. All records, including malformed ones, are synthetic."""

import json

import pytest

from riskloom.plans.exports import ingest_exports
from riskloom.plans.scoring import publish_corrections
from riskloom.plans.topics import write_results_table
from riskloom.schema import FEATURES, MESSAGE_SCHEMA
from riskloom.sources.folders import read_batches
from riskloom.sources.tables import TABLE_SCHEMAS, create_small_dataframe, stream_table
from riskloom.sources.topics import open_topic
from riskloom.streaming.labelled import start_splitting
from tests.awkward_tables import HEADER, ONES
from tests.support import COLUMNS, bmi_rule, make_message, payload, collect_sorted_rows

RESULTS = [
    payload(BMI=40, prediction=0),
    payload(BMI=40, prediction=1),
    payload(BMI=40, prediction=2),
    b"\xff cut",
    None,
]


@pytest.fixture
def results(spark):
    messages = [
        make_message(offset, body).values() for offset, body in enumerate(RESULTS)
    ]
    return create_small_dataframe(spark, messages, MESSAGE_SCHEMA)


def test_invalid_results_are_quarantined_unchanged(spark, results, tmp_path):
    valid_df = write_results_table(
        results, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert collect_sorted_rows(valid_df.select("offset_no", "prediction")) == [
        (0, 0),
        (1, 1),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
        == collect_sorted_rows(results)[2:]
    )


def test_correction_contains_features_and_updated_prediction(spark, results, tmp_path):
    corrections_topic = open_topic(str(tmp_path), "corrections")
    publish_corrections(bmi_rule(), results, corrections_topic)
    (correction,) = [
        json.loads(row.payload) for row in corrections_topic.read(spark).collect()
    ]
    assert correction == json.loads(RESULTS[1]) and list(correction) == [
        *FEATURES,
        "prediction",
    ]


def test_quarantined_lines_preserve_raw_text(spark, tmp_path):
    raw_lines = [HEADER, f"1,1,{ONES}", f" 7 ,1,{ONES}\r", "1,refused"]
    rows = [("a.csv", *line) for line in enumerate(raw_lines, 1)]
    lines_df = create_small_dataframe(spark, rows, TABLE_SCHEMAS["survey_lines"])
    valid_df, quarantine_df = ingest_exports(
        lines_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert valid_df.columns == ["file_name", "line_no", "diabetesbinary", *COLUMNS]
    assert collect_sorted_rows(quarantine_df) == [
        ("a.csv", 3, "bad_label", raw_lines[2]),
        ("a.csv", 4, "bad_feature", raw_lines[3]),
    ]


def test_streaming_split_writes_online_labels_separately(spark, data_dir, tmp_path):
    stream_df = stream_table(spark, data_dir, "offline_rows")
    start_splitting(
        stream_df, ["row_id"], str(tmp_path), f"{tmp_path}/progress"
    ).awaitTermination()
    offline_df, online_df, labels_df = (
        read_batches(spark, f"{tmp_path}/{name}")
        for name in ("offline", "online", "online_labels")
    )
    assert offline_df.columns == ["row_id", "label", *COLUMNS]
    assert online_df.columns == ["row_id", *COLUMNS]
    assert collect_sorted_rows(online_df.select("row_id")) == collect_sorted_rows(
        labels_df.select("row_id")
    )
