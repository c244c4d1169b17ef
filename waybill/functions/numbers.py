"""Strict integer parsing, and ratios rounded without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, nullif, when

_WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
_EXACT_DECIMAL_TYPE = "decimal(30,3)"


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a BIGINT. Any other input returns null."""
    return when(text.rlike(_WHOLE_NUMBER_PATTERN), text.try_cast("long"))


def exact_sum(column: Column) -> Column:
    """Sum a BIGINT column as a decimal to avoid overflow."""
    return F.sum(column.cast("decimal(20,0)"))


def _decimal_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Return the ratio as a decimal rounded to two places, or null if the denominator is 0.

    Ties round away from zero. Integer division truncates the ratio to thousandths, which is
    enough precision to round correctly. In floating point, 23/160 as a percentage would round
    to 14.37 instead of 14.38.
    """
    divisor = nullif(lit(denominator).cast(_EXACT_DECIMAL_TYPE), lit(0))
    thousandths = call_function(
        "div", numerator.cast(_EXACT_DECIMAL_TYPE) * 1000, divisor
    )
    return (thousandths.cast("decimal(20,0)") / 1000).cast("decimal(20,2)")


def rounded_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Return ``numerator / denominator`` as a double, rounded exactly to two decimal places."""
    return _decimal_ratio(numerator, denominator).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded exactly to two decimal places."""
    return rounded_ratio(part * 100, whole)


def percent_label(part: Column, whole: Column) -> Column:
    """Format :func:`percent` as a string with exactly two decimal places, such as ``0.50%``."""
    return concat(_decimal_ratio(part * 100, whole).cast("string"), lit("%"))
