"""Column expressions for validating, parsing and formatting numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    log1p,
    overlay,
    repeat,
    substring_index,
    translate,
    when,
)

from gaugecast.columns import as_column
from gaugecast.functions.evaluation import bind

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_MAX_SIGNIFICANT_DIGITS = 17


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(as_column(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def log_flow(flow: Column | str) -> Column:
    """Return ln(1 + flow), first clipping negative flow (from tidal rivers) to 0."""
    flow = as_column(flow)
    return log1p(when(flow < 0, 0.0).otherwise(flow))


def squared(value: Column) -> Column:
    """Return the square of `value`."""
    return value * value


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, returning null for input such as `Ice`, `NaN` or `1,230`.

    A plain cast would also accept Java literals such as `1d` and `0x1p3`.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def plain_decimal(value: Column) -> Column:
    """Format `value` as the shortest fixed-point string that round-trips, such as `-75.0`."""
    candidates = (
        format_string(f"%.{n}e", value) for n in range(_MAX_SIGNIFICANT_DIGITS)
    )
    shortest = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    return when(is_finite(value), bind(shortest, _expand_scientific_notation))


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), "-.", "")
    integer_digits = substring_index(scientific, "e", -1).cast("int") + 1
    padded = concat(
        repeat(lit("0"), 1 - integer_digits),
        digits,
        repeat(lit("0"), integer_digits + 1 - length(digits)),
    )
    sign = when(scientific.startswith("-"), "-").otherwise("")
    return concat(
        sign, overlay(padded, lit("."), greatest(integer_digits, lit(1)) + 1, 0)
    )
