"""End-to-end CLI tests, from CSV files on disk to predictions."""

import json
import math

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from riskloom import cli
from riskloom.models.store import save_model
from riskloom.plans.exports_sql import TYPED_LINES_SQL
from riskloom.schema import FEATURES, INPUT_TOPIC, RESULT_TOPIC
from tests.awkward_tables import ONES
from tests.support import (
    COLUMNS,
    append_messages,
    bmi_rule,
    compute_f1,
    compute_all_positive_f1,
    make_message,
    payload,
)

GRIDS = {
    "logistic_regression": {"c": [1]},
    "random_forest": {"max_depth": [5], "n_trees": [10]},
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)


@pytest.fixture(scope="module")
def exports(duck, tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    files_sql = """SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no)
               FROM survey_lines WHERE file_name LIKE 'export%' GROUP BY ALL"""
    for name, text in duck.sql(files_sql).fetchall():
        (exports_dir / name).write_bytes(text.encode())
    return exports_dir


@pytest.fixture(scope="module")
def lines(duck):
    return duck.sql(
        f"FROM ({TYPED_LINES_SQL}) WHERE file_name LIKE 'export%' ORDER BY 1, 2"
    ).df()


def command(name, /, **options):
    arg_pairs = (
        (f"--{key.replace('_', '-')}", str(value)) for key, value in options.items()
    )
    cli.main([name, *(arg for pair in arg_pairs for arg in pair)])


def to_sorted_tuples(pdf, columns=(*COLUMNS, "prediction")):
    return sorted(map(tuple, pdf[list(columns)].to_numpy("float32")))


def test_pipeline_stages_run_as_separate_commands(exports, lines, tmp_path, capsys):
    offline, online, model, broker = (
        tmp_path / name for name in ("off", "on", "model", "topics")
    )
    valid_pdf = lines[lines.status == "ok"]
    command(
        "split",
        exports=exports,
        offline=offline,
        online=online,
        quarantine=tmp_path / "q1",
    )
    assert len(pd.read_parquet(tmp_path / "q1")) == len(lines) - len(valid_pdf)
    online_pdf = pd.concat(map(pd.read_csv, online.glob("*.csv"))).rename(
        columns=str.lower
    )
    assert list(online_pdf.columns) == COLUMNS and len(online_pdf) == math.ceil(
        len(valid_pdf) / 5
    )

    command("train", offline=offline, model=model, grids=json.dumps(GRIDS))
    assert "random_forest" in capsys.readouterr().out
    command("publish", online=online, broker=broker)
    paths = {"progress": tmp_path / "p1", "quarantine": tmp_path / "q2"}
    command("score", model=model, broker=broker, **paths)
    for _ in range(2):
        command(
            "results",
            broker=broker,
            table=tmp_path / "results",
            quarantine=tmp_path / "q3",
        )
    results_pdf = pd.read_parquet(tmp_path / "results")
    assert to_sorted_tuples(results_pdf, COLUMNS) == to_sorted_tuples(
        online_pdf, COLUMNS
    )

    command("score-batch", model=model, online=online, table=tmp_path / "batch")
    assert to_sorted_tuples(pd.read_parquet(tmp_path / "batch")) == to_sorted_tuples(
        results_pdf
    )
    paths = dict(
        table=tmp_path / "files", quarantine=tmp_path / "q4", progress=tmp_path / "p2"
    )
    command("score-files", model=model, online=online, **paths)
    assert to_sorted_tuples(pd.read_parquet(tmp_path / "files")) == to_sorted_tuples(
        results_pdf
    )

    paths = dict(
        table=tmp_path / "hours", progress=tmp_path / "p3", output=tmp_path / "sums"
    )
    command("monitor", model=model, broker=broker, **paths)
    assert (
        pd.read_parquet(tmp_path / "sums").n_flagged.sum()
        == results_pdf.prediction.sum()
    )
    command("read", broker=broker, show=1)
    assert capsys.readouterr().out.count('"prediction":') == 1


@pytest.mark.parametrize("viewer", ["read", "watch"])
def test_viewers_print_all_messages_without_truncation(
    viewer, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.terminal.PIECE_BYTES", 10_000)
    bodies = [payload(BMI=i) for i in range(100)]
    append_messages(
        tmp_path / INPUT_TOPIC,
        [make_message(offset, body) for offset, body in enumerate(bodies)],
    )
    command(viewer, broker=tmp_path, topics=INPUT_TOPIC)
    printed = [
        line.rpartition("\t")[2] for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert printed == [body.decode() for body in bodies]


def test_pipeline_supports_custom_schema(tmp_path):
    # The data is synthetic, and two column names collide with the jobs' internal columns.
    rows = [f"{i % 7},{int(i % 7 + i % 5 > 6)},{i % 5},{i}" for i in range(200)]
    (tmp_path / "own.csv").write_text(
        "\n".join(["Score,Label,Body Mass.kg,Side", *rows])
    )
    offline, online, model, broker = (
        tmp_path / name for name in ("off", "on", "model", "topics")
    )
    paths = {"offline": offline, "online": online, "quarantine": tmp_path / "q1"}
    command("split", exports=tmp_path / "own.csv", label="Label", **paths)
    command(
        "train", offline=offline, model=model, label="Label", grids=json.dumps(GRIDS)
    )
    command("publish", online=online, broker=broker)
    paths = {"progress": tmp_path / "progress", "quarantine": tmp_path / "q2"}
    command("score", model=model, broker=broker, **paths)
    command(
        "results",
        model=model,
        broker=broker,
        table=tmp_path / "t",
        quarantine=tmp_path / "q3",
    )

    assert [len(pd.read_parquet(tmp_path / name)) for name in ("q1", "q2", "q3")] == [
        0,
        0,
        0,
    ]
    results_pdf = pd.DataFrame(
        map(json.loads, pd.read_parquet(broker / RESULT_TOPIC).payload)
    )
    assert (
        list(results_pdf.columns) == ["Score", "Body Mass.kg", "Side", "prediction"]
        and len(results_pdf) == 40
    )
    assert (results_pdf.Score == results_pdf.Side % 7).all()
    assert (
        results_pdf.prediction == (results_pdf.Score + results_pdf["Body Mass.kg"] > 6)
    ).mean() > 0.85


def test_publish_and_score_batch_quarantine_lines_with_too_many_fields(spark, tmp_path):
    # Synthetic lines: one has a decimal comma, and one has a missing value.
    lines = [",".join(FEATURES), f"1,{ONES}", f"27,5,{ONES}", f",{ONES}"]
    (online := tmp_path / "online.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="needs a quarantine for lines such as: 27,5"):
        command("publish", online=online, broker=tmp_path)
    command("publish", online=online, broker=tmp_path, quarantine=tmp_path / "q1")
    assert len(pd.read_parquet(tmp_path / INPUT_TOPIC)) == 2

    save_model(spark, bmi_rule(), f"{tmp_path}/model")
    paths = {"table": tmp_path / "table", "quarantine": tmp_path / "q2"}
    command("score-batch", model=tmp_path / "model", online=online, **paths)
    assert list(pd.read_parquet(tmp_path / "table").prediction.isna()) == [False, True]
    for name in ("q1", "q2"):
        quarantine_pdf = pd.read_parquet(tmp_path / name)[["fault", "line_text"]]
        assert quarantine_pdf.to_numpy().tolist() == [["too_many_fields", lines[2]]]


def test_stream_scoring_loads_predictor_from_import_path(tmp_path):
    append_messages(
        tmp_path / INPUT_TOPIC,
        [make_message(0, payload(BMI=20)), make_message(1, payload(BMI=60))],
    )
    paths = {"progress": tmp_path / "progress", "quarantine": tmp_path / "bad"}
    command(
        "score",
        predictor="riskloom.models.rules:SCREENING_RULE",
        broker=tmp_path,
        **paths,
    )
    results = map(json.loads, pd.read_parquet(tmp_path / RESULT_TOPIC).payload)
    assert [result["prediction"] for result in results] == [0, 1]


def test_run_command_executes_full_pipeline(exports, lines, tmp_path):
    paths = {
        "work_dir": tmp_path,
        "broker": tmp_path / "topics",
        "output": tmp_path / "lines",
    }
    command("run", exports=exports, grids=json.dumps(GRIDS), **paths)
    output_pdf = pd.read_parquet(tmp_path / "lines").sort_values(
        ["file_name", "line_no"]
    )
    valid_pdf = lines[lines.status == "ok"]
    assert list(output_pdf.line_no) == list(valid_pdf.line_no)
    assert list(output_pdf.label) == list(valid_pdf.diabetesbinary)

    online_pdf = output_pdf[output_pdf.side == "online"]
    test_pdf = output_pdf[output_pdf.side == "test"]
    assert (
        len(online_pdf)
        == math.ceil(len(output_pdf) / 5)
        == output_pdf.prediction.count()
    )
    assert len(test_pdf) == math.ceil((len(output_pdf) - len(online_pdf)) / 5)
    for split_pdf in (online_pdf, test_pdf):
        assert (
            abs(split_pdf.label.sum() - len(split_pdf) * output_pdf.label.mean()) <= 1
        )
    assert compute_f1(
        online_pdf.label, online_pdf.prediction
    ) >= 1.5 * compute_all_positive_f1(online_pdf.label)
    published_pdf = pd.read_parquet(tmp_path / "topics" / INPUT_TOPIC)
    assert [name.lower() for name in json.loads(published_pdf.payload[0])] == [
        *COLUMNS,
        "file_name",
        "line_no",
    ]


def test_strict_scoring_fails_on_invalid_message(spark, tmp_path):
    save_model(spark, bmi_rule(), f"{tmp_path}/model")
    (tmp_path / INPUT_TOPIC).mkdir()
    # The invalid message is synthetic.
    append_messages(tmp_path / INPUT_TOPIC, [make_message(7, payload(Age=None))])
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("model", "progress", "quarantine")
    ]
    with pytest.raises(
        StreamingQueryException, match="Offset 7 of partition 0 .* bad_field Age"
    ):
        cli.main(["score", "--strict", f"--broker={tmp_path}", *path_args])


def test_ingest_deploy_and_report_commands(exports, lines, data_dir, tmp_path, capsys):
    command(
        "ingest", exports=exports, table=tmp_path / "rows", quarantine=tmp_path / "bad"
    )
    ingested_pdf = pd.read_parquet(tmp_path / "rows")
    valid_pdf = lines[lines.status == "ok"]
    assert to_sorted_tuples(ingested_pdf, ["line_no", *COLUMNS]) == to_sorted_tuples(
        valid_pdf, ["line_no", *COLUMNS]
    )
    command("deploy", data_dir=data_dir, name="boosted_1", model=tmp_path / "model")
    assert set(pd.read_parquet(tmp_path / "model").model_name) == {"boosted_1"}
    command("report", job="plans.preparation.positive_class_weight", data_dir=data_dir)
    assert "positive_weight" in capsys.readouterr().out
