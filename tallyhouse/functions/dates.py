"""Date expressions. Timestamps are TIMESTAMP_NTZ, so no result depends on the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def date_sql(day: date) -> str:
    """Return a SQL date literal. Unlike `lit`, this supports any year from 1 to 9999."""
    return f"DATE '{day.isoformat()}'"


def in_dates_sql(column: str, dates: Collection[date]) -> str:
    return f"{column} IN ({', '.join(map(date_sql, dates))})" if dates else "false"


def timestamp_sql(timestamp: date | datetime) -> str:
    """Return a SQL TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def timestamp_lit(timestamp: date | datetime) -> Column:
    return F.expr(timestamp_sql(timestamp))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
