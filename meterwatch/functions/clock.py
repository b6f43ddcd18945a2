"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return whole microseconds from ``start`` to ``end``. ``timestamp_diff`` would shift times at DST transitions."""
    return F.call_function("div", end - start, F.lit(timedelta(microseconds=1)))


def epoch_micros(ts: Column) -> Column:
    return micros_between(timestamp_ntz_lit(datetime(1970, 1, 1)), ts)


def quarter_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the start of its 15-minute interval."""
    return ts - F.make_dt_interval(
        mins=F.minute(ts) % 15, secs=F.extract(F.lit("second"), ts)
    )


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """Return the Monday of the week that contains ``ts``."""
    return F.trunc(ts.cast("date"), "week")


def calendar_features(ts: Column) -> dict[str, Column]:
    """Encode minute of day and day of week as cyclical sine/cosine features to avoid a discontinuity at midnight."""
    phases = {"hour": (F.hour(ts) * 60 + F.minute(ts)) / 1440, "dow": F.weekday(ts) / 7}
    return {
        f"{cycle}_{func.__name__}": func(phase * math.tau)
        for cycle, phase in phases.items()
        for func in (F.sin, F.cos)
    }
