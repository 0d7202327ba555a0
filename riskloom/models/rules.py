"""A rule-based predictor, used as a baseline or until a trained model is available."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from riskloom.schema import FEATURES


@dataclass(frozen=True)
class PointsRule:
    """A points-based screening rule that flags respondents whose total exceeds ``cutoff``."""

    points: Mapping[str, float]
    cutoff: float

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict 0 or 1 for each row. Columns must be in ``FEATURES`` order."""
        if not np.isfinite(feature_matrix).all():
            raise ValueError("The rule needs finite answers.")
        totals = sum(
            points * feature_matrix[:, FEATURES.index(name)]
            for name, points in self.points.items()
        )
        return (totals > self.cutoff).astype(int)


SCREENING_RULE = PointsRule(
    {
        "HighBP": 8,
        "HighChol": 5,
        "BMI": 1,
        "GenHlth": 4,
        "Age": 1,
        "HeartDiseaseorAttack": 4,
    },
    63.5,
)
