"""Helpers for timezone-naive timestamps and calendar months."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

TimestampLike = str | date | datetime


def parse_moment(value: TimestampLike) -> datetime:
    """Parse a date, a datetime, or an ISO string such as ``20160501`` or ``2016-05-01 08:30``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"source timestamps have no time zone, but {value} has one")
    return value


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal suitable for predicate pushdown."""
    return lit(parse_moment(value).isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(column), "month")


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_range(start: TimestampLike, end: TimestampLike) -> list[date]:
    """Return the first day of each month from that of ``start`` through that of ``end``."""
    months = [parse_moment(start).date().replace(day=1)]
    end_date = parse_moment(end).date()
    if end_date < months[0]:
        raise ValueError(f"the range of months ends ({end}) before it starts ({start})")
    while next_month(months[-1]) <= end_date:
        months.append(next_month(months[-1]))
    return months
