"""Tests for streaming queries across micro-batches, restarts and crashes. All respondents and invalid messages are synthetic."""

import json
import os
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from riskloom.models.store import load_model
from riskloom.plans.common_sql import usable_rows_sql
from riskloom.schema import FEATURES, INPUT_TOPIC
from riskloom.sources.folders import read_batches
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import stream_table
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.batches import start_foreach_batch, start_aggregate_upserts
from riskloom.streaming.labelled import start_refitting
from riskloom.streaming.monitors import flag_totals
from riskloom.streaming.recovery import start_recovery
from riskloom.streaming.resends import (
    read_deduplicated_predictions,
    start_deduplicated_scoring,
)
from riskloom.streaming.scoring import (
    await_halt_status,
    start_scoring,
    start_strict_scoring,
    make_table_sink,
    make_topic_sink,
)
from tests.support import (
    NOON,
    append_messages,
    bmi_rule,
    fit_reference_logistic,
    make_message,
    payload,
    collect_sorted_rows,
)

LIGHT, HEAVY = payload(BMI=20), payload(BMI=40)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def messages(spark, inbox):
    return FolderTopic(INPUT_TOPIC, str(inbox), files_per_batch=1).stream(spark)


def read(spark, path, *columns):
    return collect_sorted_rows(read_batches(spark, str(path)).select(*columns))


def inject_crash_after(func):
    def run_and_crash(*args, **kwargs):
        func(*args, **kwargs)
        raise RuntimeError("made-up crash")

    return run_and_crash


def test_scoring_is_exactly_once_across_crash_and_model_change(
    spark, tmp_path, inbox, messages
):
    results_topic = FolderTopic("results", f"{tmp_path}/results")

    def run_scoring(model, sink):
        paths = f"{tmp_path}/progress", f"{tmp_path}/quarantine"
        start_scoring(messages, model, sink, *paths).awaitTermination()

    append_messages(
        inbox,
        [make_message(0, LIGHT), make_message(1, b"{cut"), make_message(2, HEAVY)],
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_scoring(bmi_rule(), inject_crash_after(make_topic_sink(results_topic)))
    append_messages(inbox, [make_message(3, LIGHT), make_message(4, None)])
    for _ in range(2):
        run_scoring(bmi_rule(cutoff=10), make_topic_sink(results_topic))

    published = [
        json.loads(row.payload)
        for row in results_topic.read(spark).orderBy("offset_no").collect()
    ]
    assert [(result["BMI"], result["prediction"]) for result in published] == [
        (20, 0),
        (40, 1),
        (20, 1),
    ]
    assert list(published[0]) == [*FEATURES, "prediction"]
    quarantined = read(spark, tmp_path / "quarantine", "offset_no", "payload", "reason")
    assert quarantined == [(1, b"{cut", "malformed"), (4, None, "empty")]


def test_follow_mode_scores_messages_as_they_arrive(spark, tmp_path, inbox, messages):
    sink = make_table_sink(f"{tmp_path}/scored", "offset_no")
    query = start_scoring(
        messages, bmi_rule(), sink, f"{tmp_path}/progress", follow=True
    )
    try:
        for offset_no in range(2):
            append_messages(
                inbox,
                [
                    make_message(offset_no, HEAVY),
                    make_message(offset_no + 10, b"skipped"),
                ],
            )
            query.processAllAvailable()
            assert read(spark, tmp_path / "scored", "*") == [
                (offset,) for offset in range(offset_no + 1)
            ]
        assert query.isActive
    finally:
        query.stop()


def test_strict_scoring_halts_on_invalid_message_until_restarted_in_lenient_mode(
    spark, tmp_path, inbox, messages
):
    sink = make_table_sink(f"{tmp_path}/scored", "partition_no", "offset_no")
    scoring_args = messages, bmi_rule(), sink, f"{tmp_path}/progress", f"{tmp_path}/bad"
    append_messages(inbox, [make_message(0, LIGHT)])
    assert not await_halt_status(start_strict_scoring(*scoring_args))

    bodies = [HEAVY, payload(Age="7"), LIGHT, b""]
    append_messages(
        inbox,
        [
            *(make_message(offset, body) for offset, body in enumerate(bodies, 1)),
            make_message(9, LIGHT, 1),
        ],
    )
    for _ in range(2):
        assert await_halt_status(start_strict_scoring(*scoring_args))
        assert read(spark, tmp_path / "scored", "*") == [(0, 0), (0, 1), (1, 9)]
        assert read(spark, tmp_path / "bad", "offset_no", "bad_feature") == [(2, "Age")]

    start_scoring(*scoring_args).awaitTermination()
    assert read(spark, tmp_path / "scored", "*") == [(0, 0), (0, 1), (0, 3), (1, 9)]
    assert read(spark, tmp_path / "bad", "offset_no") == [(2,), (4,)]


def test_consumer_reads_each_result_exactly_once_across_halts(
    spark, tmp_path, inbox, messages
):
    results_topic = FolderTopic("results", f"{tmp_path}/results")
    scoring_args = (
        messages,
        bmi_rule(),
        make_topic_sink(results_topic),
        f"{tmp_path}/progress",
        f"{tmp_path}/bad",
    )

    def consume_bmi_values():
        sink = make_table_sink(f"{tmp_path}/seen", "payload")
        start_foreach_batch(
            results_topic.stream(spark), sink, f"{tmp_path}/consumer"
        ).awaitTermination()
        return [
            json.loads(body)["BMI"]
            for (body,) in read(spark, tmp_path / "seen", "payload")
        ]

    bodies = [payload(BMI=21), payload(BMI=22), b"{cut", payload(BMI=23)]
    append_messages(
        inbox, [make_message(offset, body) for offset, body in enumerate(bodies)]
    )
    for _ in range(3):
        assert await_halt_status(start_strict_scoring(*scoring_args))
        assert consume_bmi_values() == [21, 22]
    start_scoring(*scoring_args).awaitTermination()
    assert consume_bmi_values() == [21, 22, 23]


def test_backlog_is_processed_in_bounded_batches_by_default(
    spark, tmp_path, inbox, monkeypatch
):
    def process_backlog(run_name):
        stream_df = FolderTopic(INPUT_TOPIC, str(inbox)).stream(spark)
        sink = make_table_sink(f"{tmp_path}/{run_name}", "offset_no", "prediction")
        start_scoring(
            stream_df, bmi_rule(), sink, f"{tmp_path}/{run_name}-progress"
        ).awaitTermination()
        return len(list((tmp_path / run_name).iterdir())), read(
            spark, tmp_path / run_name, "*"
        )

    for offset in range(6):
        append_messages(inbox, [make_message(offset, payload(BMI=28 + offset))])
    n_batches, rows = process_backlog("whole")
    bytes_per_core = (
        2.5
        * (inbox / "part-0.parquet").stat().st_size
        / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        "riskloom.sources.folders.BATCH_BYTES_PER_CORE", int(bytes_per_core)
    )
    assert (n_batches, len(rows)) == (1, 6) and process_backlog("limited") == (3, rows)


def test_recovery_imputes_missing_values_once_and_quarantines_unrecoverable_messages(
    spark, tmp_path, inbox, messages
):
    results_topic = FolderTopic("results", f"{tmp_path}/results")
    bodies = [
        HEAVY,
        payload(BMI=None, Age=5),
        payload(BMI="40"),
        payload(Sex=None),
        b"{cut",
    ]
    append_messages(
        inbox, [make_message(offset, body) for offset, body in enumerate(bodies)]
    )
    for _ in range(2):
        paths = f"{tmp_path}/progress", f"{tmp_path}/bad"
        start_recovery(
            messages, bmi_rule(), {"BMI": 31.0}, results_topic, *paths
        ).awaitTermination()
    (published,) = [
        json.loads(row.payload) for row in results_topic.read(spark).collect()
    ]
    provenance = {"partition_no": 0, "offset_no": 1, "filled_names": "BMI"}
    assert published == json.loads(payload(BMI=31, Age=5, prediction=1, **provenance))
    assert (
        read(spark, tmp_path / "bad", "offset_no", "payload")
        == list(enumerate(bodies))[2:]
    )


def test_resent_messages_are_deduplicated_after_crash(
    spark, tmp_path, inbox, messages, monkeypatch
):
    def run_scoring():
        paths = f"{tmp_path}/scored", f"{tmp_path}/progress"
        start_deduplicated_scoring(messages, bmi_rule(), *paths).awaitTermination()
        return [
            row[:2]
            for row in collect_sorted_rows(
                read_deduplicated_predictions(spark, paths[0])
            )
        ]

    append_messages(
        inbox,
        [make_message(6, HEAVY), make_message(5, HEAVY), make_message(7, HEAVY + b" ")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(
            DataFrameWriter, "parquet", inject_crash_after(DataFrameWriter.parquet)
        )
        run_scoring()
    assert run_scoring() == [(0, 5), (0, 7)]
    later_ts = NOON + timedelta(microseconds=1)
    append_messages(
        inbox,
        [
            make_message(8, HEAVY),
            make_message(9, HEAVY, sent_at=later_ts),
            make_message(8, HEAVY, 1),
        ],
    )
    assert run_scoring() == [(0, 5), (0, 7), (0, 9), (1, 8)]
    assert len(read(spark, tmp_path / "scored", "offset_no")) == 4
    append_messages(inbox, [make_message(2, HEAVY)])
    assert run_scoring() == [(0, 2), (0, 7), (0, 9), (1, 8)]


def test_aggregate_upserts_are_idempotent_and_count_late_messages(
    spark, tmp_path, inbox, messages, monkeypatch
):
    totals_df = flag_totals(messages, bmi_rule())
    table = KeyedTable(f"{tmp_path}/totals", totals_df.schema.toDDL(), ["age", "sex"])
    append_messages(
        inbox,
        [make_message(0, payload(BMI=40, Sex=0.0)), make_message(1, payload(Age=2))],
    )
    start_aggregate_upserts(totals_df, table, f"{tmp_path}/progress").awaitTermination()

    append_messages(
        inbox, [make_message(2, payload(Sex=-0.0), sent_at=NOON - timedelta(days=400))]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "upsert", inject_crash_after(KeyedTable.upsert))
        start_aggregate_upserts(
            totals_df, table, f"{tmp_path}/progress"
        ).awaitTermination()
    start_aggregate_upserts(totals_df, table, f"{tmp_path}/progress").awaitTermination()
    assert collect_sorted_rows(table.read(spark)) == [
        (1, 0, 2, 1, NOON),
        (2, 1, 1, 0, NOON),
    ]


def csv_text(columns, *rows):
    lines = [
        columns,
        *([str(row.get(column, 1)) for column in columns] for row in rows),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def test_refitting_waits_for_both_labels_and_uses_every_row_once(spark, tmp_path, duck):
    history_path, model_path, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("rows", "model", "progress")
    )
    landing_dir = tmp_path / "offline_rows.parquet"
    landing_dir.mkdir()

    def ingest_and_refit(file_name, condition):
        new_rows = duck.sql(f"FROM offline_rows WHERE {condition}").to_arrow_table()
        pq.write_table(new_rows, landing_dir / file_name)
        stream_df = stream_table(spark, str(tmp_path), "offline_rows")
        start_refitting(
            stream_df, history_path, model_path, checkpoint_path
        ).awaitTermination()

    ingest_and_refit("a.parquet", "diabetesbinary = 1")
    assert not (tmp_path / "model").exists()
    ingest_and_refit("b.parquet", "diabetesbinary IS DISTINCT FROM 1")
    model = load_model(spark, model_path)
    training_pdf = duck.sql(f"FROM {usable_rows_sql()}").df()
    assert model.n_rows == len(training_pdf)
    np.testing.assert_allclose(
        [coef for _, coef in model.terms()],
        fit_reference_logistic(training_pdf),
        atol=2e-4,
    )
