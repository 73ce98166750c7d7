"""Time helpers that do not depend on the session time zone.

Days and hours are computed in UTC from epoch arithmetic, so results are the same
whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600
# The scoring job's look-back: three days.
RECENT_WINDOW_SECONDS = 3 * SECONDS_PER_DAY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding toward negative infinity, as BIGINT."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(_c(ts)), 1_000_000)


def utc_day_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(floor_div(_c(seconds), SECONDS_PER_DAY).cast("int"))


def utc_day_of_ts(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_day_of_epoch(epoch_seconds(ts))


def utc_hour_of_epoch(seconds: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    s = _c(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def utc_hour_of_ts(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return utc_hour_of_epoch(epoch_seconds(ts))


def day_start_epoch(day: Column | str) -> Column:
    """Epoch seconds of midnight UTC at the start of a date."""
    return F.unix_date(_c(day)).cast("long") * F.lit(SECONDS_PER_DAY)


def to_utc(value: str | _dt.datetime) -> _dt.datetime:
    """Parse an ISO time (``2024-02-01T00:00:00Z``) or normalise a datetime to UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def epoch_of(value: str | _dt.datetime) -> int:
    """Epoch seconds of an ISO time or datetime (UTC when no zone is given)."""
    return int(to_utc(value).timestamp())


def epoch_cutoff(as_of: str | _dt.datetime, seconds: int = RECENT_WINDOW_SECONDS) -> int:
    """``as_of`` in epoch seconds, less the look-back window."""
    return epoch_of(as_of) - seconds


def date_bounds(today: _dt.date) -> tuple[str, str]:
    """Yesterday and today as ISO dates: the news feed's default request range."""
    return (today - _dt.timedelta(days=1)).isoformat(), today.isoformat()


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    micros = int(to_utc(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def archive_stamp(run_time: str | _dt.datetime) -> str:
    """A run's shared archive timestamp, ``yyyyMMdd_HHmmss`` in UTC."""
    return to_utc(run_time).strftime("%Y%m%d_%H%M%S")


def archive_name(database: str, collection: str, run_time: str | _dt.datetime) -> str:
    """Archive name: ``<database>_<collection>_backup_<yyyyMMdd_HHmmss>``."""
    return f"{database}_{collection}_backup_{archive_stamp(run_time)}"
