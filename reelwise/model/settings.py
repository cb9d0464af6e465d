"""ALS hyperparameters and training presets."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.operators.least_squares import Penalty


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Each vector minimizes squared error + ``regularisation`` * rating count * squared L2 norm.

    A positive ``unobserved_weight`` also shrinks the score of every pair toward 0 with that weight, giving
    an implicit-feedback model (Rendle et al., "Revisiting the performance of iALS", 2022).
    """

    rank: int = 10
    iterations: int = 2
    regularisation: float = 0.01
    unobserved_weight: float = 0.0
    seed: int = 42

    def __post_init__(self):
        if (
            self.rank < 1
            or self.iterations < 1
            or self.regularisation <= 0
            or self.unobserved_weight < 0
        ):
            raise ValueError(
                f"rank, iterations and regularisation must be positive, and no weight negative: {self}"
            )

    def penalty(self, fixed_gram: np.ndarray | None = None) -> Penalty:
        """Build the penalty for an ALS half-step. Only implicit feedback needs the fixed factors' Gram matrix."""
        gram = np.zeros((self.rank, self.rank)) if fixed_gram is None else fixed_gram
        return Penalty(self.regularisation, self.unobserved_weight * gram)


class FitSpec(NamedTuple):
    """Settings and optional holdout fold for one of several models trained together.

    If ``ignores_stars`` is set, every rating is treated as 1, so the model learns user engagement.
    """

    settings: AlsSettings
    without_fold: int | None = None
    ignores_stars: bool = False

    def rating(self) -> Column:
        """Return the training target for a rated pair."""
        return F.lit(1.0).cast("float") if self.ignores_stars else F.col("rating")

    def sees(self) -> Column:
        """Return a predicate for ratings whose ``fold`` is in this model's training set."""
        return ~F.col("fold").eqNullSafe(self.without_fold)


# Presets, in order: smoke tests, serving, warm-start updates of a serving model, and implicit
# feedback (training on interactions instead of star ratings).
QUICK_SETTINGS = AlsSettings()
SERVING_SETTINGS = AlsSettings(iterations=10, regularisation=0.1)
UPDATE_SETTINGS = AlsSettings(iterations=5, regularisation=0.1)
IMPLICIT_SETTINGS = AlsSettings(
    iterations=10, regularisation=0.05, unobserved_weight=0.05
)
