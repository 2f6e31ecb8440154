"""Date and time arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` interpret these values in the session time zone,
which shifts them around daylight-saving transitions. These helpers use only interval arithmetic, so results
are independent of the session and system time zones.
"""

from datetime import date, datetime, timedelta, timezone

from fleet_telemetry.functions.numeric import floor_div

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: datetime) -> str:
    """Format a datetime as a ``timestamp_ntz`` literal in UTC."""
    return f"TIMESTAMP_NTZ '{naive_utc(moment).isoformat(sep=' ')}'"


def calendar_date(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def interval(duration: timedelta) -> str:
    """Format a duration as a day-time interval literal."""
    return f"(INTERVAL {duration // MICROSECOND} MICROSECONDS)"


def micros_between(start: str, end: str) -> str:
    """Return ``end - start`` in microseconds."""
    return f"((({end}) - ({start})) div {interval(MICROSECOND)})"


def steps_between(start: str, end: str, step: timedelta) -> str:
    """Return ``end - start`` in whole steps, rounding towards negative infinity."""
    return floor_div(micros_between(start, end), step // MICROSECOND)


def steps_since_epoch(timestamp: str, step: timedelta) -> str:
    """Return the number of whole steps between the Unix epoch and ``timestamp``."""
    return steps_between(instant(EPOCH), timestamp, step)


def floor_time(timestamp: str, step: timedelta) -> str:
    """Round ``timestamp`` down to a multiple of ``step``."""
    return f"({timestamp} - {interval(MICROSECOND)} * {_micros_into_step(timestamp, step)})"


def is_aligned(timestamp: str, step: timedelta) -> str:
    """Check whether ``timestamp`` falls exactly on a multiple of ``step``."""
    return f"({_micros_into_step(timestamp, step)} = 0)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return f"({instant(EPOCH)} + {interval(MICROSECOND)} * unix_micros({timestamp}))"


def start_of_day(day: str) -> str:
    """Return midnight at the start of a date as ``timestamp_ntz``."""
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def period_start(timestamp: str, grain: str) -> str:
    """Truncate a timestamp or date to the first date of its day, week (starting Monday) or month."""
    return (
        f"date({timestamp})"
        if grain == "day"
        else f"trunc(date({timestamp}), '{grain}')"
    )


def _micros_into_step(timestamp: str, step: timedelta) -> str:
    return f"pmod({micros_between(instant(EPOCH), timestamp)}, {step // MICROSECOND})"
