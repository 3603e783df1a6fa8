"""Lenient numeric reading of text columns.

Raw exports spell missing values as ``NA`` and sometimes carry junk. A text value counts as a
number only when it is an optional minus sign followed by digits; everything else is null. The
checks are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

INTEGER_TEXT = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign followed by digits (null stays null)."""
    return _col(c).rlike(INTEGER_TEXT)


def strict_number(c: Column | str, to: str = "int", source_type: DataType | None = None) -> Column:
    """Text to a number when it is integer text, else null; numbers pass through as ``to``.

    ``try_cast`` also turns values that overflow the target into null.
    """
    col = _col(c)
    if source_type is not None and not isinstance(source_type, StringType):
        return col.try_cast(to)
    return F.when(is_integer_text(col), col.try_cast(to))


def strict_int(c: Column | str, source_type: DataType | None = None) -> Column:
    return strict_number(c, "int", source_type)


def strict_double(c: Column | str, source_type: DataType | None = None) -> Column:
    return strict_number(c, "double", source_type)


def null_if_token(c: Column | str, token: str = "NA") -> Column:
    """Null where the text equals the missing-value token exactly (case-sensitive, untrimmed)."""
    col = _col(c)
    return F.when(col != F.lit(token), col)


def is_missing(c: Column | str, token: str | None = "NA") -> Column:
    """Null, or (for text) exactly the missing-value token."""
    col = _col(c)
    if token is None:
        return col.isNull()
    return col.isNull() | (col.cast("string") == F.lit(token))
