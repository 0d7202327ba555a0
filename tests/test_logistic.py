"""Tests comparing logistic regression fits with the exact optimum found by Newton's method."""

import math

import numpy as np
import pytest

from riskloom.models.families import fit_logistic
from riskloom.models.training_set import TrainingSet
from riskloom.plans.common_sql import IS_COMPLETE, OFFLINE_FOLDS, scored
from riskloom.plans.preparation import read_valid_offline_rows
from tests.support import fit_reference_logistic, probabilities


@pytest.fixture(scope="module")
def offline(duck):
    return duck.sql(f"FROM {scored(OFFLINE_FOLDS)} ORDER BY row_id").df()


@pytest.fixture(scope="module")
def folds(offline):
    return [offline[offline.fold == fold] for fold in (0, 1)]


@pytest.fixture(scope="module")
def online(duck):
    return duck.sql(f"FROM online_rows WHERE {IS_COMPLETE}").df()


def test_fit_matches_reference_when_too_large_to_repartition(
    spark, data_dir, offline, monkeypatch
):
    monkeypatch.setattr("riskloom.models.training_set.MAX_DEALT_ROWS", 1)
    model = fit_logistic(TrainingSet.of(read_valid_offline_rows(spark, data_dir)))
    coefficients = [coefficient for _, coefficient in model.terms()]
    np.testing.assert_allclose(coefficients, fit_reference_logistic(offline), atol=2e-4)


def test_fit_rejects_single_class_training_set(spark, data_dir):
    negatives_df = read_valid_offline_rows(spark, data_dir).filter("label = 0")
    with pytest.raises(ValueError, match="both labels"):
        fit_logistic(TrainingSet.of(negatives_df))
