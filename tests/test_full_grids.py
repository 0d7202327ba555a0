"""Tests for holdout performance after searching the default hyperparameter grids."""

import math

import pytest

from riskloom.models.evaluation import confusion_by_model
from riskloom.models.families import Boosted
from riskloom.plans import chain
from riskloom.plans.common_sql import usable_rows_sql
from riskloom.plans.exports_sql import TYPED_LINES_SQL
from tests.support import compute_f1, compute_all_positive_f1, collect_sorted_rows


@pytest.fixture(scope="module")
def labels(duck):
    return duck.sql(f"FROM {usable_rows_sql()}").df().label


@pytest.fixture
def n_rounds(monkeypatch):
    """Reduce the boosting rounds, since every level of every tree triggers a Spark job."""
    monkeypatch.setitem(Boosted.default_grid, "n_rounds", (4, 8))
    return Boosted.default_grid["n_rounds"]


def test_full_pipeline_beats_all_positive_baseline(spark, data_dir, duck):
    output = chain.survey_to_predictions(spark, data_dir).toArrow()
    expected_sql = f"SELECT file_name, line_no, diabetesbinary FROM ({TYPED_LINES_SQL}) WHERE status = 'ok'"
    assert [row[:3] for row in collect_sorted_rows(output)] == collect_sorted_rows(
        duck.sql(expected_sql).to_arrow_table()
    )
    online_pdf = output.to_pandas().dropna()
    assert list(online_pdf.side) == ["online"] * math.ceil(output.num_rows / 5)
    assert compute_f1(
        online_pdf.label, online_pdf.prediction
    ) >= 1.5 * compute_all_positive_f1(online_pdf.label)
