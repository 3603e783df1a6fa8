"""Date and time text parsing used by the post export and the stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TEXT = r"\A([0-9]{1,2}):([0-9]{2})\z"


def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text naming a calendar date to a date; anything else to null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def clock_minutes(hour_text: Column) -> Column:
    """``H:MM`` or ``HH:MM`` with hour 0-23 and minute 0-59 to minutes after midnight, else null."""
    h = F.regexp_extract(hour_text, CLOCK_TEXT, 1).try_cast("int")
    m = F.regexp_extract(hour_text, CLOCK_TEXT, 2).try_cast("int")
    ok = hour_text.rlike(CLOCK_TEXT) & (h <= 23) & (m <= 59)
    return F.when(ok, h * 60 + m)


def combine_date_time(date_text: Column, hour_text: Column) -> Column:
    """Export date text plus clock text to a UTC timestamp at minute precision."""
    d = parse_iso_date(date_text)
    minutes = clock_minutes(hour_text)
    seconds = F.unix_date(d).cast("long") * 86400 + minutes.cast("long") * 60
    return F.when(d.isNotNull() & minutes.isNotNull(), F.timestamp_seconds(seconds))
