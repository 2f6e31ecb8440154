"""Time series specifications: key columns, sampling interval, reporting period and measures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

MISSING = "is_missing_record"

Bounds = tuple[datetime, datetime]


@dataclass(frozen=True)
class Measure:
    """A measurement column with its valid range and imputation method.

    A value is valid if it is finite and lies in ``[at_least, below)``; ``None`` leaves that side unbounded.
    If ``iqr_multiplier`` is set, it must also lie within that many interquartile ranges of its entity's
    quartiles. Use ``fill="median"`` for linear quantities. ``fill="carry"`` forward-fills the previous value
    and suits quantities that cannot be averaged, such as a compass direction.
    """

    name: str
    at_least: float | None = 0
    below: float | None = None
    iqr_multiplier: float | None = 1.5
    fill: Literal["median", "carry"] = "median"

    def __post_init__(self) -> None:
        if self.fill not in ("median", "carry"):
            raise ValueError(f"fill must be 'median' or 'carry', not {self.fill!r}")
        if self.iqr_multiplier is not None and not self.iqr_multiplier >= 0:
            raise ValueError(
                f"iqr_multiplier must not be negative, got {self.iqr_multiplier}"
            )

    def column(self, suffix: str) -> str:
        """Return the name of a column derived from this measure."""
        return f"{self.name}_{suffix}"

    @property
    def outlier(self) -> str:
        """The name of the column that flags non-null values as outliers."""
        return self.column("outlier")

    @property
    def masked(self) -> str:
        """The name of the value column with outliers set to null."""
        return self.column("clean_raw")

    @property
    def final(self) -> str:
        """The name of the value column after outlier masking and imputation."""
        return self.column("clean")

    @property
    def imputed(self) -> str:
        """The name of the column that flags final values as imputed rather than measured."""
        return self.column("imputed")


@dataclass(frozen=True)
class SeriesSpec:
    """A regular time series in which every entity is expected to report all ``measures`` once per ``step``.

    ``precedence`` is the ascending sort order for deduplication, which keeps the first row per key; if empty,
    all other columns are compared from left to right. ``bounds`` sets the first and last expected timestamps in
    UTC, so that an invalid timestamp cannot shift or extend the time grid; by default they are inferred from the data.
    """

    entity: tuple[str, ...]
    time: str
    measures: tuple[Measure, ...] = ()
    step: timedelta = timedelta(hours=1)
    grain: Literal["day", "week", "month"] = "day"
    period: str = "event_date"
    precedence: tuple[str, ...] = ()
    bounds: Bounds | None = None

    def __post_init__(self) -> None:
        if isinstance(self.entity, str) or not self.entity:
            raise ValueError("entity must be a tuple of at least one column name")
        if self.step <= timedelta(0):
            raise ValueError(f"step must be positive, got {self.step}")
        if self.grain not in ("day", "week", "month"):
            raise ValueError(
                f"grain must be 'day', 'week' or 'month', not {self.grain!r}"
            )
        if self.bounds is not None and self.bounds[0] > self.bounds[1]:
            raise ValueError("bounds must be (first, last), in that order")

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a reading."""
        return [*self.entity, self.time]

    @property
    def fenced(self) -> list[Measure]:
        """The measures that are checked against per-entity IQR fences."""
        return [
            measure for measure in self.measures if measure.iqr_multiplier is not None
        ]

    def filled_by(self, method: str) -> list[Measure]:
        """Return the measures that are imputed with ``method``."""
        return [measure for measure in self.measures if measure.fill == method]
