"""Time helpers for ``timestamp_ntz`` columns (shop-local time without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0


def ntz(value: str) -> Column:
    """A ``timestamp_ntz`` literal; constant-folded, so it reaches the parquet
    scan as a pushed filter."""
    return F.lit(value).cast("timestamp_ntz")


def age_days(hour: Column, now: Column) -> Column:
    """(now - hour) in days as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", hour, now).cast("double") / F.lit(_MICROS_PER_DAY)


def decay(age: Column, rate_per_day: float) -> Column:
    """exp(-rate * age)."""
    return F.exp(F.lit(-float(rate_per_day)) * age)


def strict_iso_date(text: Column) -> Column:
    """Date of text written exactly as YYYY-MM-DD that is a real calendar
    date, else null ('2023-02-30', '05-03-2023', 'n/a' and '' give null)."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
