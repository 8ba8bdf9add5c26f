"""Helpers for timestamps, time ranges and calendar bucketing, always in UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_like,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Matches exactly dd/MM/yyyy in ASCII digits. Year 0000 is rejected because it isn't a valid calendar year.
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def instant(value: str | datetime) -> datetime:
    """Convert an ISO 8601 string or a datetime to a UTC datetime. Values without an offset are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant_from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` output to a UTC datetime. Collecting a timestamp directly gives naive local time."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive unless ``include_end`` is set)."""

    start: str | datetime
    end: str | datetime
    include_end: bool = False

    def contains(self, column: str) -> Column:
        """Return a simple range predicate that Spark can push down to the file scan."""
        ts, end = col(column), lit(instant(self.end))
        return (ts >= lit(instant(self.start))) & (
            ts <= end if self.include_end else ts < end
        )


def assume_utc(ts_ntz: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. A plain cast would use the session time zone."""
    return concat(ts_ntz.cast("string"), lit("Z")).cast("timestamp")


def _floor_micros(ts: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(ts)
    return micros - pmod(micros, lit(unit_micros))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(ts, HOUR_MICROS))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date((_floor_micros(ts, DAY_MICROS) / DAY_MICROS).cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return unix_micros(ts) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``. For example, 10:00:59 to 10:01:01 is 1."""
    elapsed_micros = _floor_micros(end, MINUTE_MICROS) - _floor_micros(
        start, MINUTE_MICROS
    )
    return (elapsed_micros / MINUTE_MICROS).cast("bigint")


def shift_days(ts: Column | str, days: int) -> Column:
    """Add ``days`` 24-hour days to a timestamp. Negative values shift it backwards."""
    return timestamp_micros(unix_micros(ts) + days * DAY_MICROS)


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date to midnight UTC. Returns null for malformed or invalid dates."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    parsed_date = when(
        regexp_like(text, lit(DAY_FIRST_DATE_PATTERN)), iso_date.try_cast("date")
    )
    return timestamp_micros(unix_date(parsed_date).cast("bigint") * DAY_MICROS)


def format_day_first_date(ts: Column | str) -> Column:
    """Format a timestamp's UTC date as ``dd/MM/yyyy``."""
    return date_format(utc_date(ts), "dd/MM/yyyy")
