"""Business constants and default job parameters."""

from dataclasses import asdict, dataclass
from datetime import date

PRO_PRICE = 29.0
BILLING_CYCLE_DAYS = 30

# Exclusive end date of the stored tables. Outcomes on or after this date are unknown.
AS_OF = date(2025, 2, 1)

# Jobs with a time-based split train on merchants that installed before this date.
TRAIN_CUTOFF_DATE = date(2024, 9, 1)

SEED = 42

# Each one-hot indicator adds a model parameter. Exceeding this suggests a non-categorical column.
MAX_INDICATORS = 100_000

# Partition count for seeded MLlib fits. Keeping it fixed makes fits reproducible across clusters.
TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings, with the prediction day and label horizon given in days since install.

    ``stored_table`` is the path of a precomputed feature table built with the same settings. If set,
    jobs that only need features read it instead of rescanning the activity log, and reject it if
    its recorded settings differ.
    """

    prediction_day: int = 45
    label_horizon_days: int = 90
    window_days: int = 30
    pro_price: float = PRO_PRICE
    stored_table: str | None = None

    def __post_init__(self) -> None:
        if self.window_days <= 0 or self.pro_price <= 0:
            raise ValueError("window_days and pro_price must be positive")

    @property
    def numbers(self) -> dict[str, float]:
        """The numeric settings that determine a feature table's contents."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name != "stored_table"
        }


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and evaluating the churn model.

    ``c`` multiplies the summed loss, so a smaller value means a stronger L2 penalty. With
    ``fill_with_modes``, missing categorical values are imputed with the mode instead of being
    treated as a separate category.
    """

    test_fraction: float = 0.25
    seed: int = SEED
    c: float = 1.0
    threshold: float = 0.5
    top_percent: int = 10
    fill_with_modes: bool = False
    max_indicators: int = MAX_INDICATORS

    def __post_init__(self) -> None:
        if not 0 < self.test_fraction < 1:
            raise ValueError("test_fraction must lie between 0 and 1")
        if self.c <= 0:
            raise ValueError("c must be positive")
