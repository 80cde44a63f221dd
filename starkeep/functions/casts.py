"""Strict text-to-value conversions that return NULL instead of failing.

Each conversion first checks the text against the accepted shape with a regular
expression and only then casts with ``try_cast`` / ``try_to_date``.  The checks
keep Spark's more lenient parsers (exponents, surrounding control characters,
two-digit years, ...) from accepting text the target would reject.  All of it is
built-in column expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and decimal digits; leading zeros allowed.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Optional sign, digits with at most one decimal point, at least one digit.
DECIMAL_TEXT = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Month and day of one or two digits, a four-digit year from 0001 on, nothing else.
MDY_DATE_TEXT = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
MDY_DATE_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Text to a 32-bit integer after trimming surrounding spaces.

    NULL for NULL, blank, fractional, non-numeric or out-of-range text.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.IntegerType()))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half away from zero.

    NULL for NULL, blank or malformed text and for values whose rounded form
    needs more digits than the precision allows.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(T.DecimalType(precision, scale)))


def parse_mdy_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text to a date; NULL unless it names a real calendar day."""
    text = _col(c)
    return F.when(text.rlike(MDY_DATE_TEXT), F.try_to_date(text, MDY_DATE_FORMAT))
