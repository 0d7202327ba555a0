"""Test data builders, assertion helpers and single-node reference implementations."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.models.model import LOGISTIC_REGRESSION, Model
from riskloom.schema import FEATURE_COLUMNS, FEATURES, INPUT_TOPIC

COLUMNS = list(FEATURE_COLUMNS)
NOON = datetime(2025, 3, 12, 12, tzinfo=timezone.utc)
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition_no": pa.int64(),
        "offset_no": pa.int64(),
        "sent_at": pa.timestamp("us", "UTC"),
        "msg_key": pa.binary(),
        "payload": pa.binary(),
    }
)


def payload(**overrides) -> bytes:
    """Build a synthetic JSON payload in which unspecified features default to 1."""
    return json.dumps({**dict.fromkeys(FEATURES, 1.0), **overrides}).encode()


def make_message(
    offset_no, body, partition_no=0, sent_at=NOON, topic=INPUT_TOPIC
) -> dict:
    return dict(
        zip(
            MESSAGE_ARROW_SCHEMA.names,
            (topic, partition_no, offset_no, sent_at, None, body),
        )
    )


def append_messages(topic_dir: Path, messages: list[dict]) -> None:
    """Write messages to a new Parquet file in the topic directory."""
    topic_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(topic_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(messages, MESSAGE_ARROW_SCHEMA), topic_dir / file_name
    )


def bmi_rule(cutoff=30.0, name="bmi_rule") -> Model:
    """Build a model that predicts the positive class when BMI exceeds the cutoff."""
    coefficients = tuple(float(feature == "BMI") for feature in FEATURES)
    return Model(name, LOGISTIC_REGRESSION, FEATURES, -cutoff, coefficients)


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, stringifying NaNs to compare equal."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = [
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]
    return sorted(
        rows, key=lambda row: [(type(value).__name__, value) for value in row]
    )


def assert_matches_sql(df, connection, sql: str) -> None:
    """Assert that column names, types and rows match the query, with tolerance only for doubles."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type.id == expected_type.id
    assert actual.num_rows == expected.num_rows
    double_mask = [pa.types.is_float64(dtype) for dtype in actual.schema.types]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or list(actual_row) == [
            pytest.approx(value, rel=1e-9) if is_double else value
            for value, is_double in zip(expected_row, double_mask)
        ]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_f1(labels, predictions) -> float:
    labels = np.asarray(labels) == 1
    predictions = np.asarray(predictions) == 1
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def compute_all_positive_f1(labels) -> float:
    return compute_f1(labels, np.ones(len(labels)))


def compute_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def _design_matrix(pdf) -> np.ndarray:
    return np.column_stack([pdf[COLUMNS].to_numpy(float), np.ones(len(pdf))])


def fit_reference_logistic(pdf, c=1.0, weighting="balanced") -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method. The intercept comes last."""
    x = _design_matrix(pdf)
    y = pdf["label"].to_numpy()
    counts = np.bincount(y)
    class_weights = {
        "none": np.ones(2),
        "balanced": len(y) / (2 * counts),
        "ratio": counts[0] / counts,
    }
    sample_weights = c * class_weights[weighting][y]
    penalty = np.diag([1.0] * len(COLUMNS) + [0.0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (sample_weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * sample_weights * p * (1 - p)) @ x + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def probabilities(pdf, coefficients) -> np.ndarray:
    return 1 / (1 + np.exp(-_design_matrix(pdf) @ coefficients))
