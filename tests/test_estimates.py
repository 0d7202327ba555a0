"""Tests comparing sketch and resampling estimates with exact or brute-force results."""

import math

import numpy as np
import pytest

from riskloom.models.importance import with_permuted_values
from riskloom.operators.sketches import find_frequent_values, percentile_cutoffs
from riskloom.plans import evaluation, traffic
from riskloom.plans.common_sql import SCORABLE_INPUTS, scored, usable_rows_sql
from tests.support import COLUMNS, compute_f1, collect_sorted_rows


@pytest.fixture(scope="module")
def messages(duck):
    return duck.sql(f"FROM {scored(SCORABLE_INPUTS)}").to_arrow_table().to_pandas()


def assert_is_percentile(values, percentile, cutoff):
    assert cutoff in values
    assert (values < cutoff).sum() <= (percentile / 100 + 0.001) * len(values) + 1
    assert (values <= cutoff).sum() >= (percentile / 100 - 0.001) * len(values) - 1


def test_daily_score_percentiles_are_within_tolerance(spark, data_dir, messages):
    cutoffs = collect_sorted_rows(traffic.approx_score_cutoffs(spark, data_dir))
    scores_by_day = {
        day: group.score.to_numpy() for day, group in messages.groupby("sent_date")
    }
    assert [row[:3] for row in cutoffs] == [
        (day, percentile, len(scores))
        for day, scores in scores_by_day.items()
        for percentile in (50, 90, 99)
    ]
    for day, percentile, _, cutoff in cutoffs:
        assert_is_percentile(scores_by_day[day], percentile, cutoff)


def test_percentiles_stay_accurate_after_sketch_compression(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS day", "double(id * 7919 % 300000) AS score"
    )
    for _, percentile, _, cutoff in collect_sorted_rows(
        percentile_cutoffs(df, "day", "score", [50, 99])
    ):
        assert_is_percentile(np.arange(300_000), percentile, cutoff)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, messages):
    estimates = collect_sorted_rows(traffic.approx_distinct_answers(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        messages.sent_date.value_counts().items()
    )
    for day, _, *approx_counts in estimates:
        date_masks = (messages.sent_date == day, messages.sent_date <= day)
        exact_counts = [
            len(messages[mask].drop_duplicates(COLUMNS)) for mask in date_masks
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_answer_frequencies_are_within_tolerance(spark, data_dir, messages):
    frequencies = messages.value_counts([*COLUMNS, "prediction"], normalize=True)
    frequent_rows = collect_sorted_rows(
        traffic.approx_frequent_answers(spark, data_dir)
    )
    estimates = {(*row[:21], row[22]): row[21] / len(messages) for row in frequent_rows}
    assert set() < set(frequencies[frequencies >= 0.01].index) <= set(estimates)
    for key, estimate in estimates.items():
        assert frequencies[key] >= 0.005 and abs(estimate - frequencies[key]) <= 0.005


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE id % 200 WHEN 0 THEN 0F WHEN 1 THEN -0F WHEN 2 THEN -1F ELSE float(id) END AS a"
    df = spark.range(400_000).selectExpr(value_expr)
    ((value, estimate),) = collect_sorted_rows(find_frequent_values(df, ["a"], 0.01))
    assert value == 0 and estimate == pytest.approx(4000, abs=400)
    assert (
        collect_sorted_rows(find_frequent_values(df.where("a = -2"), ["a"], 0.01)) == []
    )


def test_bootstrap_intervals_match_brute_force_resampling(spark, data_dir, duck):
    scored_pdf = duck.sql(
        f"FROM {scored(usable_rows_sql(), 'true')} ORDER BY row_id"
    ).df()
    intervals = collect_sorted_rows(evaluation.bootstrap_f1_interval(spark, data_dir))
    assert [row[0] for row in intervals] == sorted(set(scored_pdf.model_name))
    rng = np.random.default_rng(5)
    for model_name, f1, *bounds in intervals:
        pairs = scored_pdf[scored_pdf.model_name == model_name][
            ["label", "prediction"]
        ].to_numpy()
        resamples = (
            pairs[rng.integers(len(pairs), size=len(pairs))] for _ in range(3000)
        )
        lower, upper = np.quantile(
            [compute_f1(*resample.T) for resample in resamples], [0.025, 0.975]
        )
        assert f1 == compute_f1(*pairs.T)
        assert bounds == pytest.approx([lower, upper], abs=0.1 * (upper - lower))


def test_permuted_values_differ_between_repeats(spark):
    permuted_df = with_permuted_values(
        spark.range(500), ["id"], "id", n_rings=7, n_shuffles=2, seed=0
    )
    values = [
        row[2]
        for row in collect_sorted_rows(
            permuted_df.select("shuffle_no", "id", "donated")
        )
    ]
    first = np.array(values[:500])
    second = np.array(values[500:])
    assert sorted(first) == sorted(second) == list(range(500))
    assert (first == second).mean() < 0.02 and abs(
        np.corrcoef(first, range(500))[0, 1]
    ) < 0.15


def test_permutation_importance_matches_expected_f1_drop(spark, data_dir, duck):
    pdf = duck.sql(f"FROM {scored(usable_rows_sql())}").df()
    coefficients_sql = (
        "SELECT lower(unnest(features)), unnest(coefficients) FROM saved_models"
    )
    coefficients = dict(
        duck.sql(f"{coefficients_sql} WHERE model_name = 'deployed'").fetchall()
    )
    importances = collect_sorted_rows(
        evaluation.permutation_importance(spark, data_dir)
    )
    assert [row[0] for row in importances] == sorted(COLUMNS)
    for feature, base_f1, f1_drop in importances:
        contribution = coefficients[feature] * pdf[feature].to_numpy(float)
        values, counts = np.unique(contribution, return_counts=True)
        p_positive = (
            ((pdf.score.to_numpy() - contribution)[:, None] + values > 0)
            @ counts
            / len(pdf)
        )
        expected_f1 = (
            2 * p_positive[pdf.label == 1].sum() / (p_positive.sum() + pdf.label.sum())
        )
        assert base_f1 == compute_f1(pdf.label, pdf.prediction)
        assert f1_drop == pytest.approx(
            base_f1 - expected_f1, abs=1 / math.sqrt(len(pdf))
        )
