"""Log timestamp helpers. The timestamps have no time zone, so the session time zone is never applied."""

from collections.abc import Sequence
from datetime import date, datetime

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Month first, unpadded, on a 12-hour clock: 6/2/2024 1:05:09 PM.
LOG_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3}) (0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9]) [AaPp][Mm]\z"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_log_time(text: str) -> str:
    """Parse a log timestamp as TIMESTAMP_NTZ. Return null if it is malformed or not a valid date."""
    unadjusted = f"try_cast(regexp_replace({text}, r'{LOG_TIME}', '$3-$1-$2 $4:$5:$6') AS TIMESTAMP_NTZ)"
    hour_offset = f"if(endswith(upper({text}), 'PM'), 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    return f"if({text} RLIKE r'{LOG_TIME}', {unadjusted} + CAST({hour_offset} AS INTERVAL HOUR), NULL)"


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds without time zone conversion."""
    return f"CAST({timestamp} - {EPOCH} AS BIGINT)"


def from_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp. This is the inverse of ``to_seconds``."""
    return f"({EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def period_number(seconds: str, period_seconds: int) -> str:
    """Return the index of the epoch-aligned bucket of length ``period_seconds`` that contains ``seconds``."""
    return f"floor(({seconds}) / {period_seconds})"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return from_seconds(f"{period_number(to_seconds(timestamp), HOUR)} * {HOUR}")


def date_literal(day: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def time_literal(value: date | datetime) -> str:
    """Format a Python datetime, or a date at midnight, as a SQL literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def in_date_range(timestamp: str, start_date: date, end_date: date) -> str:
    """Check whether a timestamp is in an inclusive date range, in a form that allows Parquet predicate pushdown."""
    end_time = datetime.combine(end_date, datetime.max.time())
    return f"({timestamp} >= {time_literal(start_date)} AND {timestamp} <= {time_literal(end_time)})"


def in_date_list(timestamp: str, days: Sequence[date], day: str | None = None) -> str:
    """Check whether a timestamp falls on one of ``days``. ``day`` optionally names its date partition column."""
    if not days:
        return "false"
    literals = ", ".join(map(date_literal, days))
    return f"{day or f'to_date({timestamp})'} IN ({literals}) AND {in_date_range(timestamp, min(days), max(days))}"
