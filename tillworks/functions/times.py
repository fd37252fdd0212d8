"""SQL expressions for TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from datetime import datetime, timedelta

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Terminal timestamp format: a date (years 1900-2999), a time, and Z or an offset of up to 14 hours.
_TIMESTAMP_PATTERN = (
    r"^(?:19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))\z"
)


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def duration_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration_to_micros(duration)} microseconds"


def interval_literal(duration: timedelta) -> str:
    """Format ``duration`` as a SQL INTERVAL literal."""
    return f"INTERVAL {format_duration(duration)}"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds elapsed from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds elapsed from ``start`` to ``end`` as a double."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND}D)"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def window_start(timestamp: str, duration: timedelta) -> str:
    """Floor ``timestamp`` to the start of its epoch-aligned tumbling window of ``duration``."""
    return f"({timestamp} - {_MICROSECOND} * pmod({epoch_micros(timestamp)}, {duration_to_micros(duration)}))"


def week_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the Monday of its week."""
    return f"trunc(date({timestamp}), 'WEEK')"


def parse_zoned_timestamp(text: str) -> str:
    """Parse a timestamp such as ``2026-01-07T11:16:37+06:00`` to UTC, or null if it is invalid."""
    local_time = f"try_cast(substr({text}, 1, 19) AS timestamp_ntz)"
    sign = f"if(substr({text}, 20, 1) = '-', -1, 1)"
    hours, minutes = (f"try_cast(substr({text}, {pos}, 2) AS int)" for pos in (21, 24))
    offset = f"INTERVAL '1' MINUTE * ({sign} * coalesce({hours} * 60 + {minutes}, 0))"
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', {local_time} - {offset}, NULL)"
