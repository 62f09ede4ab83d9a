"""Date arithmetic for job run dates, and helpers for date literals and filters."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def recent_days(run_date: date, days: int) -> list[date]:
    """Return the last ``days`` dates up to and including ``run_date``, in ascending order."""
    return [run_date - timedelta(days=offset) for offset in reversed(range(days))]


def date_literal(day: date) -> Column:
    """Build a SQL literal for a date read from the data. ``lit`` fails on the very early years caused by feed typos."""
    return expr(f"DATE'{day}'")


def is_in_dates(column: str, dates: Collection[date | str]) -> Column:
    """Check whether a date column is in ``dates``, using a predicate that is pushed down to the Parquet scan."""
    literals = ", ".join(f"DATE'{day}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if dates else lit(False)
