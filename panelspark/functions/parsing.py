"""Strict parsing and typing of raw text: decimals, months and days.

Every function returns a Column and never raises on bad input (ANSI mode stays on): malformed
text becomes NULL, and the ``*_problem`` helpers say why a row cannot be typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits with an optional fraction, no exponent, no spaces.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A month written exactly yyyy-MM, month 01 to 12.
STRICT_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A day written exactly yyyy-MM-dd; the calendar check is done by the date parser.
STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text_to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Type plain-number text as decimal(p, s), rounding half away from zero; else NULL.

    Text that is not a plain number, is empty, or overflows the precision gives NULL.
    """
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(DecimalType(precision, scale)))


def double_to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Type a double as decimal(p, s), rounding half away from zero on its shortest decimal text.

    Spark converts a double through its shortest representation, so 1.005 gives 1.01.
    Overflow gives NULL.
    """
    return value.try_cast(DecimalType(precision, scale))


def strict_month(text: Column) -> Column:
    """The first day of the month written exactly as yyyy-MM, else NULL."""
    return F.when(text.rlike(STRICT_MONTH), F.concat(text, F.lit("-01")).try_cast("date"))


def day_prefix(text: Column) -> Column:
    """The real calendar day given by the first ten characters as yyyy-MM-dd, else NULL.

    Time and zone after the day are ignored, so ``2023-02-03T00:00:00`` and ``2023-02-03 00:00``
    both read as 2023-02-03, while ``2023/02/03`` and ``2023-02-31`` do not parse.
    """
    prefix = F.substring(text, 1, 10)
    # The pattern fixes the shape; the cast then rejects impossible days such as 02-31.
    return F.when(prefix.rlike(STRICT_DAY), prefix.try_cast("date"))


def measure_problem(text: Column, typed: Column) -> Column:
    """True when measure text is present but could not be typed."""
    return text.isNotNull() & typed.isNull()


def midpoint(high: Column, low: Column, precision: int = 10, scale: int = 2) -> Column:
    """(high + low) / 2 on decimals, rounded half away from zero to ``scale`` places."""
    return ((high + low) / F.lit(2)).try_cast(DecimalType(precision, scale))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
