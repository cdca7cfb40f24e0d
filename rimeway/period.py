"""Inclusive ranges of wall-clock time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from rimeway.functions.clock import wall_clock
from rimeway.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``, inclusive. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound is not None and bound.tzinfo for bound in (self.start, self.end)):
            raise ValueError(
                "period bounds are wall-clock times and must not carry a time zone"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        """Return a calendar year ending at 23:59:59 on December 31; 23:59:59.5 is excluded."""
        return cls(datetime(year, 1, 1), datetime(year, 12, 31, 23, 59, 59))

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Check if ``timestamp`` is in range (false for null). Plain comparisons allow scan pruning."""
        timestamp = as_column(timestamp)
        in_range = timestamp.isNotNull()
        if self.start is not None:
            in_range &= timestamp >= wall_clock(self.start)
        if self.end is not None:
            in_range &= timestamp <= wall_clock(self.end)
        return in_range


REPORT_YEAR = 2017
YEAR_2017 = Period.year(REPORT_YEAR)
ALL_TIME = Period()

# Models are trained on data before this cutoff and score data at or after it.
TRAINING_END = datetime(REPORT_YEAR + 1, 1, 1)
