"""Helpers for 'YYYY-MM' month strings in columns and job arguments."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.wallclock import date_of

_MONTH_PATTERN = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def month_of(timestamp: Column | str) -> Column:
    """Return the 'YYYY-MM' month of a date or timestamp."""
    return F.substring_index(date_of(timestamp).cast("string"), "-", 2)


def first_day(month: Column | str) -> Column:
    """Return the first date of a month."""
    return date_of(F.concat(month, F.lit("-01")))


def next_month(month: Column | str) -> Column:
    """Return the calendar month after `month`."""
    return month_of(F.add_months(first_day(month), 1))


def months_since(timestamp: Column | str, month: Column | str) -> Column:
    """Count calendar months from `timestamp` to `month`; negative if `month` is earlier."""
    start, end = date_of(timestamp), first_day(month)
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast(
        "long"
    )


def checked_months(months: Iterable[str]) -> list[str]:
    """Deduplicate, sort and validate months. The format is strict because they appear in paths."""
    months = sorted(set(months))
    for month in months:
        if not _MONTH_PATTERN.fullmatch(month):
            raise ValueError(f"not a month of the form YYYY-MM: {month!r}")
    return months


def month_range(months: Iterable[str]) -> list[str]:
    """Return every calendar month from the earliest to the latest of `months`, inclusive."""
    ordinals = [
        12 * int(month[:4]) + int(month[5:]) - 1 for month in checked_months(months)
    ]
    if not ordinals:
        return []
    return [
        f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(ordinals[0], ordinals[-1] + 1)
    ]
