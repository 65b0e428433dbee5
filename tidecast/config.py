"""Parameters of the forecasting calendar and of the models.

All values are plain frozen dataclasses so that a job can be run with another
calendar, another set of sensors or other lags without touching the code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The sensor key is metric name + "__" + site.  These three daily series feed
# both Gaussian-process feature sets, in this slot order.
SELECTED_SENSORS: tuple[str, ...] = (
    "bed.occupancy__all",
    "handover.delay mins__all",
    "calls 111 (triage)__all",
)

# The value written for a reading that was never taken.
PLACEHOLDER = -9999.0

# Model names that the stored-forecast table uses.
GP_CALENDAR = "gp_calendar"
GP_INFORMED = "gp_informed"
ELASTIC_NET = "elastic_net"


@dataclass(frozen=True)
class Calendar:
    """Training and assessment periods, horizon and reporting lag.

    A forecast made on anchor day D may use readings up to noon on D and
    outcomes up to D - ``outcome_lag``.  It predicts D + 1 .. D + ``horizon``.
    """

    training_start: _dt.date = _dt.date(2023, 3, 16)
    training_end: _dt.date = _dt.date(2025, 9, 30)
    assessment_start: _dt.date = _dt.date(2025, 10, 1)
    assessment_end: _dt.date = _dt.date(2026, 3, 31)
    horizon: int = 10
    outcome_lag: int = 4

    @property
    def first_assessment_anchor(self) -> _dt.date:
        return self.assessment_start - _dt.timedelta(days=1)

    @property
    def last_assessment_anchor(self) -> _dt.date:
        return self.assessment_end - _dt.timedelta(days=self.horizon)

    @property
    def last_training_anchor(self) -> _dt.date:
        return self.training_end - _dt.timedelta(days=self.horizon)

    @property
    def n_assessment_days(self) -> int:
        return (self.assessment_end - self.assessment_start).days + 1

    @property
    def n_assessment_anchors(self) -> int:
        return (self.last_assessment_anchor - self.first_assessment_anchor).days + 1


DEFAULT_CALENDAR = Calendar()


@dataclass(frozen=True)
class FeatureSpec:
    """One Gaussian-process feature set.

    ``sensor_offset`` is added to every sensor lag; the calendar set reads its
    sensors four days back and names each column by the total lag.
    """

    name: str
    outcome_lags: tuple[int, ...]
    sensor_lags: tuple[int, ...]
    sensor_offset: int = 0
    rolling_windows: tuple[int, ...] = (7, 14, 28)
    lag_delta: tuple[int, int] | None = None

    @property
    def total_sensor_lags(self) -> tuple[int, ...]:
        return tuple(self.sensor_offset + k for k in self.sensor_lags)

    def columns(self, n_sensors: int = len(SELECTED_SENSORS)) -> list[str]:
        cols = ["dow_sin", "dow_cos", "month_sin", "month_cos", "year_norm"]
        cols += [f"rolling_mean_{w}" for w in self.rolling_windows]
        cols += [f"sensor_{s}_lag_{k}" for s in range(n_sensors) for k in self.total_sensor_lags]
        cols += [f"outcome_lag_{k}" for k in self.outcome_lags]
        if self.lag_delta is not None:
            cols.append(f"outcome_delta_{self.lag_delta[0]}_{self.lag_delta[1]}")
        return cols


CALENDAR_FEATURES = FeatureSpec(
    name=GP_CALENDAR,
    outcome_lags=(4, 7, 14, 28),
    sensor_lags=(0, 3, 7, 28),
    sensor_offset=4,
)

INFORMED_FEATURES = FeatureSpec(
    name=GP_INFORMED,
    outcome_lags=(4, 5, 6, 7, 13, 14, 20, 21),
    sensor_lags=(0, 1, 2, 6, 7, 13, 14, 20, 21),
    lag_delta=(4, 7),
)

# The five calendar columns are never standardised.
CALENDAR_COLUMNS: tuple[str, ...] = ("dow_sin", "dow_cos", "month_sin", "month_cos", "year_norm")


@dataclass(frozen=True)
class GPParams:
    """Sparse Gaussian-process settings shared by both feature sets.

    The search ends by itself once its step is small; ``n_iterations`` only
    guards against a search that never settles.
    """

    n_inducing: int = 100
    n_iterations: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class BlendParams:
    """Seasonal-naive persistence blend: weight and lags per horizon."""

    weight: float = 0.25
    short_lag: int = 7
    long_lag: int = 14
    short_horizon: int = 3
    tuning_anchors: int = 30


@dataclass(frozen=True)
class BacktestParams:
    """Rolling-origin elastic-net backtest settings."""

    train_rows: int = 90
    test_rows: int = 10
    alpha: float = 0.5
    n_folds: int = 10
    n_lambdas: int = 100
    seed: int = 123
    block: int = 50
    rolling_window: int = 7
    outcome_row_lag: int = 3
    stride: int = 1
