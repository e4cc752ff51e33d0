"""Numeric helpers: NaN handling, rounding and strict text-to-number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, optional surrounding space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.when(~F.isnan(c), c)


def round2(c: Column, places: int = 2) -> Column:
    """Round halves away from zero on the shortest decimal form of a double.

    Spark's ``round`` on a double goes through the value's shortest decimal
    representation, so 1.005 rounds to 1.01 rather than to 1.0.
    """
    return F.round(c, places)


def parse_decimal_text(c: Column) -> Column:
    """Text that reads as a decimal number becomes that double; anything else NULL.

    Bad text never raises, whatever the ANSI setting: the pattern is checked
    before the cast.
    """
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(DECIMAL_TEXT), trimmed.cast("double"))
