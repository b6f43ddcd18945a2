"""Parse export cells into timestamps and numbers. Each parser returns null for invalid input."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.clock import timestamp_ntz_lit

# Lowercase forms of the markers that exports use for missing readings.
MISSING_VALUE_MARKERS = ("na", "n/a", "#n/a", "nan", "null")

ISO_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?\z"
US_TIME = r"\A(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)\z"
DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Matches one datetime pattern token: a quoted literal, a run of the same letter, or any other character.
DATETIME_PATTERN_TOKEN = re.compile(
    r"'(?P<quoted>(?:[^']|'')*)'|(?P<field>(?P<letter>[A-Za-z])(?P=letter)*)|.",
    re.DOTALL,
)
# Regex fragments for numeric fields, the AM/PM marker and the brackets around optional sections.
TOKEN_REGEXES = {
    "yyyy": r"\d{4}",
    **{letter: r"\d\d?" for letter in "MdHhms"},
    **{letter * 2: r"\d\d" for letter in "yMdHhms"},
    "a": "[AaPp][Mm]",
    "[": "(?:",
    "]": ")?",
}

# Epochs of Excel's 1900 and 1904 date systems.
SERIAL_EPOCH_1900 = datetime(1899, 12, 30)
SERIAL_EPOCH_1904 = datetime(1904, 1, 1)
DAYS_IN_10000_YEARS = 3_652_425
MILLIS_PER_DAY = 86_400_000


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def clean_cell_text(
    cell: Column, missing_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Trim spaces from a cell. Return null if it is empty or matches a missing-value marker (case-insensitive)."""
    text = F.trim(cell)
    return F.when(~F.lower(text).isin("", *map(str.lower, missing_markers)), text)


def parse_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & is_finite(number), number)


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Read a time by a Spark datetime ``pattern`` without a zone, such as ``M/d/yyyy h:mm a``.

    Without one, read ``2025-03-07 08:15``, optionally with a ``T``, seconds and a fraction, or ``3/7/2025 8:15``.
    """
    if pattern is not None:
        utc_text = F.when(
            text.rlike(_datetime_pattern_to_regex(pattern)), F.concat(text, F.lit(" Z"))
        )
        utc_ts = F.try_to_timestamp(utc_text, F.lit(f"{pattern} X"))
        return _null_if_out_of_range(
            timestamp_ntz_lit(datetime(1970, 1, 1))
            + F.lit(timedelta.resolution) * F.unix_micros(utc_ts)
        )
    iso_text = F.when(text.rlike(ISO_TIME), text).when(
        text.rlike(US_TIME), F.regexp_replace(text, US_TIME, "$3-$1-$2 $4")
    )
    return _null_if_out_of_range(iso_text.try_cast("timestamp_ntz"))


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert ``pattern`` to a validation regex. Spark's parser allows extra digits and is slow on invalid input."""

    def token_to_regex(token: re.Match) -> str:
        if token["quoted"] is not None:
            return re.escape(token["quoted"].replace("''", "'") or "'")
        return TOKEN_REGEXES.get(
            token[0], ".*" if token["field"] else re.escape(token[0])
        )

    return rf"\A{DATETIME_PATTERN_TOKEN.sub(token_to_regex, pattern)}\z"


def parse_serial_time(text: Column, uses_1904_epoch: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest millisecond."""
    days = text.try_cast("double")
    millis = F.when(
        F.abs(days) < DAYS_IN_10000_YEARS, F.rint(days * MILLIS_PER_DAY).cast("bigint")
    )
    epoch = F.when(uses_1904_epoch, timestamp_ntz_lit(SERIAL_EPOCH_1904)).otherwise(
        timestamp_ntz_lit(SERIAL_EPOCH_1900)
    )
    return _null_if_out_of_range(epoch + F.lit(timedelta(milliseconds=1)) * millis)


def _null_if_out_of_range(ts: Column) -> Column:
    return F.when(
        ts.between(timestamp_ntz_lit(datetime.min), timestamp_ntz_lit(datetime.max)), ts
    )
