"""Lenient numeric parsing and range checks."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DoubleType

MAX_DOUBLE = sys.float_info.max

# Match decimal notation only. Spark's cast would also accept "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\s*\z"


def within(value: Column, low: float, high: float) -> Column:
    """Return ``value`` if it is between ``low`` and ``high`` (inclusive), otherwise null."""
    return when(value.between(low, high), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into a mean or maximum."""
    return when(F.abs(value) <= MAX_DOUBLE, value)


def try_parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal string as a double or integer type, returning null on invalid input or overflow.

    Integers are rounded half away from zero. They are cast via decimal to preserve full 64-bit precision.
    """
    if isinstance(data_type, DoubleType):
        number = finite_or_null(text.try_cast(data_type))
    else:
        number = text.try_cast("decimal(20,0)").try_cast(data_type)
    return when(text.rlike(_DECIMAL_PATTERN), number)
