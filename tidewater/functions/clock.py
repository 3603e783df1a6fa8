"""Clock and calendar features for the flight feature table."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
DAYS_PER_WEEK = 7


def minute_of_day(hhmm: Column) -> Column:
    """Clock value ``hhmm`` to minutes after midnight: ``(v div 100) * 60 + v mod 100``.

    ``2400`` gives 1440.
    """
    return F.floor(hhmm / 100).cast("int") * 60 + F.pmod(hhmm, F.lit(100))


def cyclic_sin(x: Column, period: float) -> Column:
    return F.sin(x * F.lit(2 * math.pi / period))


def cyclic_cos(x: Column, period: float) -> Column:
    return F.cos(x * F.lit(2 * math.pi / period))


def is_weekend(day_of_week: Column) -> Column:
    """Saturday or Sunday with Monday = 1; an unknown day is not a weekend."""
    return F.coalesce(day_of_week > 5, F.lit(False))


def epoch_midnight(year: Column, month: Column, day: Column) -> Column:
    """Unix seconds of midnight UTC on year-month-day; null when that is no calendar date."""
    ts = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.unix_seconds(ts)
