"""Real event times from the text fields of parsed lines.

The expressions avoid conditional branches: Spark evaluates a shared
sub-expression once only when it is not hidden inside a branch, and each
field here is one regular-expression extraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions import rules
from loglens.functions.text import flagged

# Month, day and time of a syslog timestamp; runs of whitespace between
# them count as one separator.
_SYSLOG_STAMP = r"^(\p{Alpha}{3})\s+(\d{1,2})\s+(\d{2}):(\d{2}):(\d{2})$"
_TWO_DIGITS_THREE_TIMES = r"^(\d{2})(\d{2})(\d{2})$"


def _part(text: Column, pattern: str, group: int) -> Column:
    # An unmatched pattern gives '', which try_cast turns into NULL.
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _timestamp(year, month, day, hour, minute, second) -> Column:
    # A second of 60 would roll into the next minute; move it out of range
    # instead, so the value is NULL like every other invalid field.
    second = second + (second >= 60).cast("int") * F.lit(100)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def syslog_event_time(timestamp_raw: Column | str = "timestamp_raw", year: int = 2024) -> Column:
    """Month abbreviation (any case), day and HH:mm:ss in the given year.

    Runs of whitespace count as one space, so padded and unpadded days give
    the same time.  NULL when the text is no valid date-time.
    """
    raw = F.col(timestamp_raw) if isinstance(timestamp_raw, str) else timestamp_raw
    pattern = flagged(_SYSLOG_STAMP)
    months = F.create_map(*[v for i, name in enumerate(rules.MONTH_ABBREVIATIONS)
                            for v in (F.lit(name), F.lit(i + 1))])
    month = F.try_element_at(months, F.lower(F.regexp_extract(raw, pattern, 1)))
    return _timestamp(F.lit(year), month, _part(raw, pattern, 2), _part(raw, pattern, 3),
                      _part(raw, pattern, 4), _part(raw, pattern, 5))


def hdfs_event_time(date_raw: Column | str = "date_raw", time_raw: Column | str = "time_raw") -> Column:
    """``yyMMdd`` (years 2000-2099) and ``HHmmss`` as a timestamp without zone."""
    d = F.col(date_raw) if isinstance(date_raw, str) else date_raw
    t = F.col(time_raw) if isinstance(time_raw, str) else time_raw
    p = flagged(_TWO_DIGITS_THREE_TIMES)
    return _timestamp(_part(d, p, 1) + F.lit(2000), _part(d, p, 2), _part(d, p, 3),
                      _part(t, p, 1), _part(t, p, 2), _part(t, p, 3))
