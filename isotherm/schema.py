"""Shared schema definitions: measures, neighbour directions, periods and time-series keys."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Window, WindowSpec

HOURLY_MEASURES = (
    "temp",
    "rhum",
    "prcp",
    "snwd",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "cldc",
    "coco",
)
DAILY_MEASURES = (
    "temp",
    "tmin",
    "tmax",
    "rhum",
    "prcp",
    "snwd",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "cldc",
)

# Measures included in a panel for the main station and for each neighbour.
MAIN_MEASURES = (
    "temp",
    "rhum",
    "prcp",
    "snwd",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "cldc",
    "coco",
)
NEIGHBOR_MEASURES = ("temp", "pres", "prcp", "wspd", "rhum", "wdir")

SIDES = ("west", "east", "north", "south")
PERIODS = ("day", "night")

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SEED = 42


@dataclass(frozen=True)
class Timeline:
    """Defines the key columns that identify a time series and the time column that orders it.

    A ``bounded`` series is known to fit in a single task: either its row count has been checked, or
    it has at most one row per hour (up to 8,784 rows a year, regardless of reporting frequency).
    An unbounded series may be arbitrarily long, so requesting a window over it raises ``ValueError``
    and operators split it into blocks instead.
    """

    keys: tuple[str, ...] = ("station_id",)
    time: str = "obs_time"
    bounded: bool = True

    @property
    def columns(self) -> list[str]:
        """The composite row key: the series keys and the time column."""
        return [*self.keys, self.time]

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series keys."""
        return self.grouped_by()

    @property
    def ordered(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by time."""
        return self.whole.orderBy(self.time)

    def grouped_by(self, *columns) -> WindowSpec:
        """Return a window partitioned by the series keys and ``columns``."""
        if not self.bounded:
            raise ValueError(
                "an unbounded series may not fit one task; see operators.skew and operators.blocks"
            )
        return Window.partitionBy(*self.keys, *columns)

    def per(self, *keys: str) -> Timeline:
        """Return a copy with ``keys`` appended to the series keys."""
        return replace(self, keys=(*self.keys, *keys))

    def on_grid(self, time_col: str) -> Timeline:
        """Return a bounded copy ordered by ``time_col``, for series aggregated to an hourly or coarser grain."""
        return replace(self, time=time_col, bounded=True)


READINGS = Timeline(bounded=False)
HOURLY = Timeline()
HALF_DAILY = Timeline(time="period_start")
DAILY = Timeline(time="obs_date")
