"""Strict parsers for date and numeric strings. Invalid input returns null instead of raising.

Spark's casts alone are too lenient: they accept ``NaN``, ``12d``, hexadecimal numbers and partial
dates such as ``2024``. A regex rejects invalid characters and the cast validates the rest.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

_DECIMAL_CHARS_PATTERN = r"^[0123456789eE+. -]+\z"
_INTEGER_CHARS_PATTERN = r"^[0123456789+ -]+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN without a second cast.
    return nanvl(number % math.inf, lit(None))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer written without a decimal point or exponent."""
    return when(text.rlike(_INTEGER_CHARS_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, so each date has one representation."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
