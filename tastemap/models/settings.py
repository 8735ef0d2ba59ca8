"""Hyperparameters for the gradient-boosted tree model."""

from __future__ import annotations

from dataclasses import dataclass

# Node IDs must fit in 64 bits, and bin indices in 16.
_MOST_LEVELS, _MOST_BINS = 62, 2**16


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. The defaults match the production model.

    ``l1`` and ``l2`` regularize leaf values. Each tree independently samples ``row_fraction`` of the rows and
    ``feature_fraction`` of the features. Features are discretized into at most ``max_bins`` bins, including one for
    missing values. With 257 or more, all bins are used, and a feature with fewer distinct values gets one per value.
    """

    n_trees: int = 350
    max_depth: int = 18
    learning_rate: float = 0.02
    min_leaf_rows: int = 100
    row_fraction: float = 0.7
    feature_fraction: float = 0.6
    l1: float = 0.26611
    l2: float = 7.5738
    seed: int = 1234
    max_bins: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.min_leaf_rows) < 1
            or not 1 <= self.max_depth <= _MOST_LEVELS
        ):
            raise ValueError(
                f"n_trees and min_leaf_rows must be at least 1, and max_depth from 1 to {_MOST_LEVELS}"
            )
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.row_fraction, self.feature_fraction)
        ):
            raise ValueError(
                "learning_rate, row_fraction and feature_fraction must lie in (0, 1]"
            )
        if min(self.l1, self.l2) < 0 or not 3 <= self.max_bins <= _MOST_BINS:
            raise ValueError(
                f"penalties can't be negative, and max_bins must be from 3 to {_MOST_BINS}"
            )


# A smaller model with a higher learning rate, for jobs that train several models or train one as an intermediate step.
QUICK_SETTINGS = BoostingSettings(n_trees=60, max_depth=6, learning_rate=0.1)

# The production model with finer bins: exact splits for features with up to 256 distinct values, else 255 thresholds.
FINE_SETTINGS = BoostingSettings(max_bins=257)
