"""Forecasting settings: validation splits, candidate models and prediction intervals."""

import hashlib
import json
from dataclasses import asdict, dataclass
from functools import cache
from importlib.resources import files

SEASONAL_NAIVE = "seasonal_naive"
MOVING_AVERAGE = "moving_average_4"
SEASONAL_AR = "sarima"
BOOSTED_TREES = "boosted_trees"


@dataclass(frozen=True)
class Settings:
    """Forecasting configuration. Lengths are in weeks; each validation fold and the holdout are one horizon long.

    A stored model can be used for scoring only with the settings and ``code_version`` it was trained with. Unless a
    release name is given, the code version is a hash of the forecasting source code.
    """

    horizon: int = 8
    season_length: int = 52
    min_train_weeks: int = 104
    validation_folds: int = 4
    interval_level: float = 0.8
    boosted_trees: bool = True
    code_version: str | None = None

    def __post_init__(self):
        if not 0 < self.interval_level < 1:
            raise ValueError(
                f"interval_level must lie strictly between 0 and 1, got {self.interval_level}"
            )
        if self.horizon not in range(1, self.season_length + 1):
            raise ValueError(
                f"horizon must be 1 to {self.season_length} weeks, got {self.horizon}"
            )
        if self.validation_folds < 2:
            raise ValueError(
                f"validation_folds must be at least 2, got {self.validation_folds}"
            )
        if self.min_train_weeks < 2 * self.season_length:
            raise ValueError(
                f"min_train_weeks must cover two seasons, got {self.min_train_weeks}"
            )

    @property
    def candidates(self) -> tuple[str, ...]:
        """The candidate model names. Ties are broken in favour of the earlier entry."""
        base_models = (SEASONAL_NAIVE, MOVING_AVERAGE, SEASONAL_AR)
        return (*base_models, BOOSTED_TREES) if self.boosted_trees else base_models

    @property
    def weeks_needed(self) -> int:
        """The minimum series length for training: the initial training window, the validation folds and the holdout."""
        return self.min_train_weeks + (self.validation_folds + 1) * self.horizon

    @property
    def as_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def version(self) -> str:
        """An identifier for the code version and settings used by a run."""
        return f"{self.code_version or code_digest()}-{hashlib.sha256(self.as_json.encode()).hexdigest()[:16]}"


@cache
def code_digest(package: str = __package__) -> str:
    """Return a hash of the package's source files, which changes whenever any of its modules does."""
    modules = sorted(
        (file for file in files(package).iterdir() if file.name.endswith(".py")),
        key=lambda f: f.name,
    )
    return hashlib.sha256(
        b"".join(module.read_bytes() for module in modules)
    ).hexdigest()[:16]
