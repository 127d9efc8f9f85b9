"""Column expressions for India Standard Time calendars and sessions.

IST is a fixed UTC+05:30 offset, so dates and wall times are computed with
integer arithmetic on epoch microseconds. The result does not depend on the
session time zone and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikeline import config

_MICROS = 1_000_000
_DAY_MICROS = 86_400 * _MICROS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ist_micros(ts: Column | str) -> Column:
    """Epoch microseconds shifted to IST wall time."""
    return F.unix_micros(_col(ts)) + F.lit(config.IST_OFFSET_SECONDS * _MICROS)


def ist_date(ts: Column | str) -> Column:
    """Asia/Kolkata calendar date of an instant."""
    return F.date_from_unix_date(F.floor(ist_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def ist_time_of_day_micros(ts: Column | str) -> Column:
    """IST wall-clock microseconds after midnight."""
    return F.pmod(ist_micros(ts), F.lit(_DAY_MICROS))


def ist_instant(day: Column | str, seconds_after_midnight: Column | int) -> Column:
    """The instant of an IST wall time on a calendar date."""
    secs = seconds_after_midnight if isinstance(seconds_after_midnight, Column) else F.lit(seconds_after_midnight)
    return F.timestamp_seconds(
        F.unix_date(_col(day)).cast("long") * F.lit(86_400) + secs - F.lit(config.IST_OFFSET_SECONDS)
    )


def minute_floor(ts: Column | str) -> Column:
    """Instant truncated to the UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(60 * _MICROS)) * F.lit(60 * _MICROS))


def minute_ceil(ts: Column | str) -> Column:
    """The first whole UTC minute at or after an instant."""
    m = 60 * _MICROS
    return F.timestamp_micros(-F.floor(-F.unix_micros(_col(ts)) / F.lit(m)) * F.lit(m))


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """Instant truncated to a multiple of some seconds since the epoch."""
    step = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def is_market_day(day: Column, holidays: list[str] | tuple[str, ...] = ()) -> Column:
    """Monday to Friday and not a listed holiday (dates as YYYY-MM-DD)."""
    weekday_ok = F.weekday(day) < F.lit(5)
    if not holidays:
        return weekday_ok
    return weekday_ok & ~day.isin([F.lit(h).cast("date") for h in holidays])


def in_session_hours(ts: Column | str) -> Column:
    """IST wall time between the session open and close, both inclusive."""
    tod = ist_time_of_day_micros(ts)
    return tod.between(
        F.lit(config.SESSION_OPEN_SECONDS * _MICROS), F.lit(config.SESSION_CLOSE_SECONDS * _MICROS)
    )


def in_market_hours(ts: Column | str, holidays: list[str] | tuple[str, ...] = ()) -> Column:
    return is_market_day(ist_date(ts), holidays) & in_session_hours(ts)
