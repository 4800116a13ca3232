"""Date expressions: reading day text leniently or strictly, formatting days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day text must have exactly this shape before it is read as a date.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def day_prefix(text: Column) -> Column:
    """First 10 characters of a timestamp-like text (cuts off the time)."""
    return F.left(text, F.lit(10))


def lenient_day(text: Column) -> Column:
    """Date of the first 10 characters as yyyy-MM-dd, NULL when invalid.

    Shorter text, other layouts (``03/05/2023``) and impossible calendar
    dates (``2023-02-30``) give NULL.
    """
    prefix = day_prefix(text)
    return F.when(prefix.rlike(ISO_DAY), prefix.try_cast("date"))


def strict_day(text: Column) -> Column:
    """As :func:`lenient_day`, but bad non-NULL text raises an error."""
    prefix = day_prefix(text)
    good = lenient_day(text)
    return F.when(
        text.isNotNull() & good.isNull(),
        F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), prefix)),
    ).otherwise(good)


def iso_day(day: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(day, "yyyy-MM-dd")
