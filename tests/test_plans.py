"""Tests for the physical plan properties that determine whether a job scales."""

import pytest

from riskloom.operators.exports import parse_exports
from riskloom.plans import preparation, scoring, topics, traffic
from riskloom.session import settings
from riskloom.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    truncation_limits = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings(spark, truncation_limits):
        yield


@pytest.mark.parametrize(
    "job",
    [
        preparation.split_train_test,
        preparation.assign_stratified_folds,
        preparation.balanced_row_weights,
        scoring.score_with_tree_models,
        topics.parse_input_messages,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_single_scan_and_no_shuffle(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert plan.count("FileScan") == 1


def test_filter_pushdown_does_not_duplicate_parsing(spark, data_dir):
    unfiltered_plan = physical_plan(topics.parse_input_messages(spark, data_dir))
    filtered_plan = physical_plan(traffic.top_risk_messages(spark, data_dir))
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json") == 2
    assert (
        "EqualTo(topic,health_data_topic)" in filtered_plan
        and "Python" not in filtered_plan
    )

    parsed_df = parse_exports(read_table(spark, data_dir, "survey_lines"))
    filtered_df = parsed_df.filter("status = 'ok' AND bmi > 30")
    assert (
        physical_plan(filtered_df).count("split(")
        == physical_plan(parsed_df).count("split(")
        == 1
    )


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(traffic.top_risk_messages(spark, data_dir))
    assert "100, Partial" in plan.partition("Exchange")[2]


def test_reader_backlog_prunes_payload_column(spark, data_dir):
    assert "payload" not in physical_plan(topics.reader_backlog(spark, data_dir))
