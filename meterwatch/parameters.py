"""Detector parameters. The defaults assume a meter that reports every 15 minutes."""

from __future__ import annotations

from dataclasses import dataclass

MIN_WINDOW_ROWS = 20
CALENDAR_FEATURES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos")


@dataclass(frozen=True)
class ZScoreParams:
    """Rolling window size, z-score threshold, and the number of consecutive outliers required for an anomaly."""

    window_rows: int = 672
    z_thresh: float = 5.0
    min_consecutive: int = 3

    def __post_init__(self) -> None:
        if self.window_rows < MIN_WINDOW_ROWS:
            raise ValueError(
                f"window_rows must be at least {MIN_WINDOW_ROWS}, got {self.window_rows}"
            )

    @property
    def min_values(self) -> int:
        """Minimum number of values in a window for its median to be valid."""
        return max(MIN_WINDOW_ROWS, self.window_rows // 10)

    @property
    def rows_after(self) -> int:
        """Number of lookahead rows needed to confirm a reading as anomalous."""
        return max(self.min_consecutive - 1, 0)

    @property
    def rows_before(self) -> int:
        """Number of lookback rows needed to score a reading: the median and MAD windows, plus the start of its run."""
        return 2 * (self.window_rows - 1) + self.rows_after


@dataclass(frozen=True)
class EventParams:
    """Parameters for grouping flagged readings into events.

    ``freq_minutes`` defaults to the series' median sampling interval, and ``max_gap_minutes`` to 1.5 intervals.
    """

    freq_minutes: float | None = None
    max_gap_minutes: float | None = None


@dataclass(frozen=True)
class FeatureParams:
    """Lags and rolling window size for the autoencoder's features, measured in readings."""

    lags: tuple[int, ...] = (1, 2, 4, 8, 12, 24)
    roll_window: int = 96

    def __post_init__(self) -> None:
        if self.roll_window < 2:
            raise ValueError(f"roll_window must be at least 2, got {self.roll_window}")
        if any(lag < 1 for lag in self.lags) or len(set(self.lags)) < len(self.lags):
            raise ValueError(f"lags must be positive and distinct, got {self.lags}")

    @property
    def lag_names(self) -> tuple[str, ...]:
        return tuple(f"lag_{lag}" for lag in self.lags)

    @property
    def rolling_names(self) -> tuple[str, str]:
        return f"roll_mean_{self.roll_window}", f"roll_std_{self.roll_window}"

    @property
    def names(self) -> tuple[str, ...]:
        """Feature column names, in the order of the network's inputs."""
        return ("kw", *self.lag_names, *self.rolling_names, *CALENDAR_FEATURES)

    @property
    def rows_before(self) -> int:
        """Number of lookback rows a feature row needs. This many readings at the start of a series have no features."""
        return max((self.roll_window - 1, *self.lags))


@dataclass(frozen=True)
class TrainingParams:
    """Autoencoder architecture, hyperparameters, and the training error percentile used as the alarm threshold.

    Fit rows are partitioned into shards of about ``shard_rows`` rows, and each shard is batched independently.
    """

    hidden_layers: tuple[int, ...] = (32, 16, 8, 16, 32)
    epochs: int = 30
    batch_size: int = 256
    learning_rate: float = 0.001
    validation_share: float = 0.1
    seed: int = 42
    percentile: float = 95.0
    shard_rows: int = 65_536

    def __post_init__(self) -> None:
        if min(self.epochs, self.batch_size, self.shard_rows, *self.hidden_layers) < 1:
            raise ValueError(
                "epochs, batch_size, shard_rows and hidden_layers must be positive"
            )
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"validation_share must be at least 0 and below 1, got {self.validation_share}"
            )
        if not 0 <= self.percentile <= 100:
            raise ValueError(
                f"percentile must lie between 0 and 100, got {self.percentile}"
            )

    def layer_sizes(self, num_features: int) -> tuple[int, ...]:
        """Return the number of units per layer, including the input and output layers."""
        return (num_features, *self.hidden_layers, num_features)


@dataclass(frozen=True)
class OnlineParams:
    """Retraining schedule and sliding training window size for a meter's online model, measured in feature rows."""

    first_lesson_rows: int = 96
    lesson_rows: int = 288
    memory_rows: int = 768

    def __post_init__(self) -> None:
        if min(self.first_lesson_rows, self.lesson_rows, self.memory_rows) < 1:
            raise ValueError("all counts of rows must be positive")
