"""Business rules and training defaults."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

# A sale is overdue after this many days, or once it is written off.
OVERDUE_DAYS = 60
SALE = "SALE"
WRITTEN_OFF = "WRITTEN_OFF"
PENDING = "PENDING"
PAID = "PAID"

# Null placeholders: UNKNOWN for channel and region, MISSING_TEXT for encoding other categoricals.
UNKNOWN = "Unknown"
MISSING_TEXT = "nan"

# Inclusive upper bounds on the overdue rate for SKU classes 0, 1 and 2. Higher rates are class 3.
SKU_CLASS_EDGES = (0.1, 0.25, 0.5)

# Lower probability bounds of the upper risk bands. Medium starts at the model's tuned threshold.
VERY_HIGH_FROM = 0.75
HIGH_FROM = 0.5

# Decision threshold used in reports, and the search grid (in percent) for threshold tuning.
DEFAULT_THRESHOLD = 0.5
THRESHOLD_PERCENTAGES = range(10, 90)

# Candidate classifiers, in tie-breaking order.
SUBSAMPLED = "subsampled"
BALANCED = "balanced"
STACKED = "stacked"
BOOSTED = (SUBSAMPLED, BALANCED)
CANDIDATES = (SUBSAMPLED, BALANCED, STACKED)

SEED = 42


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one boosted model. Rows and features are subsampled per tree.

    Each feature is bucketed into at most ``bins`` bins, and a tree may split at any bin boundary.
    """

    rounds: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 3.0
    bins: int = 128
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (self.rounds >= 1 and 1 <= self.depth <= 10 and 2 <= self.bins <= 256):
            raise ValueError(
                "rounds must be positive, depth from 1 to 10 and bins from 2 to 256"
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "row_share and feature_share must be above 0 and at most 1"
            )
        if self.learning_rate <= 0 or self.leaf_penalty <= 0:
            raise ValueError("learning_rate and leaf_penalty must be positive")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a training run. ``combiner_c`` is the stacking model's inverse L2 strength."""

    test_share: Fraction = Fraction(1, 5)
    folds: int = 5
    seed: int = SEED
    subsampled: TreeSettings = TreeSettings(
        row_share=0.8, feature_share=0.8, leaf_penalty=1.0
    )
    balanced: TreeSettings = TreeSettings()
    combiner_c: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if self.folds < 3:
            raise ValueError("cross-validating the stack takes at least three folds")


DEFAULTS = TrainingSettings()
