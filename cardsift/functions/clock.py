"""Export timestamp conversions and UTC date and time helpers.

Exports store time as seconds since a custom epoch ("export seconds"). Calendar fields are derived from timestamps
arithmetically, because ``date_trunc``, ``to_date`` and ``hour`` depend on the session time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# The epoch shared by all exports.
EXPORT_ORIGIN = datetime(2017, 12, 1, tzinfo=UTC)
EXPORT_ORIGIN_UNIX = int(EXPORT_ORIGIN.timestamp())

# Preserve microseconds in ``to_json`` and ``from_json``, which drop them by default.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_MAX_RANGES = 24


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_export_seconds(value: date | datetime) -> int:
    """Convert a date or datetime to whole seconds since the export epoch."""
    return (as_utc(value) - EXPORT_ORIGIN) // timedelta(seconds=1)


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A half-open UTC time interval, ``[start, end)``."""

    start: date | datetime
    end: date | datetime

    @classmethod
    def month_of(cls, day: date) -> "Period":
        """Return the calendar month containing ``day``."""
        return cls(date(day.year, day.month, 1), next_month(day))

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        months = []
        month = as_utc(self.start).date().replace(day=1)
        while as_utc(month) < as_utc(self.end):
            months.append(month)
            month = next_month(month)
        return months

    def holds(self, instant: Column) -> Column:
        """Build a range predicate for timestamps in the period, which can be pushed down to Parquet scans."""
        return (instant >= F.lit(as_utc(self.start))) & (
            instant < F.lit(as_utc(self.end))
        )

    def holds_seconds(self, seconds: Column) -> Column:
        """Build a range predicate for export seconds in the period."""
        return (seconds >= to_export_seconds(self.start)) & (
            seconds < to_export_seconds(self.end)
        )


# Default range of the fact table's monthly partitions; jobs can override it.
STORED_PERIOD = Period(date(2017, 12, 1), date(2018, 7, 1))


def export_time(seconds: Column) -> Column:
    """Convert export seconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = (seconds >= to_export_seconds(date.min)) & (
        seconds < to_export_seconds(date.max) + DAY
    )
    return F.timestamp_seconds(
        F.when(in_range, seconds) + F.lit(EXPORT_ORIGIN_UNIX).cast("bigint")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), F.lit(DAY)) / HOUR).cast("int")


def unix_hour(instant: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / HOUR)


def start_of_hour(hour: int) -> datetime:
    """Return the UTC datetime at which a :func:`unix_hour` starts."""
    return datetime.fromtimestamp(hour * HOUR, UTC)


def in_hours(instant: str, hours: Collection[int]) -> Column:
    """Build a timestamp predicate covering ``hours``, which can be pushed down to Parquet scans.

    It uses at most ``_MAX_RANGES`` ranges, excluding only the widest gaps, so it may also match other hours.
    """
    if not hours:
        return F.lit(False)
    hours = sorted(hours)
    gaps = sorted(
        ((prev_hour + 1, hour) for prev_hour, hour in pairwise(hours)),
        key=lambda gap: gap[0] - gap[1],
    )
    gap_bounds = (
        bound
        for start, end in sorted(gaps[: _MAX_RANGES - 1])
        if start < end
        for bound in (start, end)
    )
    bounds = [
        f"timestamp_seconds({bound * HOUR})"
        for bound in (hours[0], *gap_bounds, hours[-1] + 1)
    ]
    ranges = (
        f"{instant} >= {start} AND {instant} < {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges))
