"""Tests for model selection across hyperparameter candidates and model families."""

from dataclasses import replace

import pytest

from riskloom.models.evaluation import confusion_by_model
from riskloom.models.families import Boosted, Family, Forest, Logistic
from riskloom.operators.splits import stratified_split
from riskloom.plans.preparation import read_valid_offline_rows
from tests.support import COLUMNS, bmi_rule


class BmiThresholdFamily(Family):
    """Stub family of fixed BMI thresholds with known scores. Records training set sizes."""

    name = "rules"
    default_grid = {"cutoff": ()}
    grid_schema = "cutoff DOUBLE"

    def __init__(self, *cutoffs):
        super().__init__(cutoff=cutoffs)
        self.sizes_seen = set()

    def fit(self, training_set, params):
        self.sizes_seen.add(training_set.rows.count())
        return bmi_rule(params["cutoff"])


@pytest.fixture
def rows(spark):
    """Build 80 training and 20 test rows, with BMI 40 for positives and 20 for negatives."""
    constant_features = (f"1F AS {column}" for column in COLUMNS if column != "bmi")
    return spark.range(100, numPartitions=2).selectExpr(
        "id",
        "int(id % 4 = 0) AS label",
        "if(id % 4 = 0, 40F, 20F) AS bmi",
        "if(id < 80, 'train', 'test') AS side",
        *constant_features,
    )


def test_grid_candidates_vary_last_parameter_fastest():
    assert [
        len(family.candidates()) for family in (Logistic(), Forest(), Boosted())
    ] == [3, 12, 8]
    assert [
        tuple(params.values()) for params in Boosted(max_depth=[4]).candidates()
    ] == [
        (0.01, 4, 100),
        (0.01, 4, 200),
        (0.1, 4, 100),
        (0.1, 4, 200),
    ]
    with pytest.raises(ValueError, match="no parameter depth"):
        Forest(depth=[3])
