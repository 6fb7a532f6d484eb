"""Display formats for reports. Null numbers are rendered as "nan" with their unit, e.g. "nan%"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName, as_column


def fixed(number: ColumnOrName, places: int) -> Column:
    """Format a number to `places` decimal places using half-even rounding.

    The value is first rounded to nine decimal places, so that Spark's nondeterministic floating-point
    summation order cannot change the last displayed digit of a mean.
    """
    number = as_column(number).cast("double")
    decimal_str = F.bround(number.try_cast("decimal(38, 9)"), places).cast("string")
    fallback_str = F.replace(
        F.lower(number.cast("string")), F.lit("infinity"), F.lit("inf")
    )
    return F.coalesce(decimal_str, fallback_str, F.lit("nan"))


def percent(fraction: ColumnOrName) -> Column:
    return F.concat(fixed(as_column(fraction) * 100, 1), F.lit("%"))


def dollars(amount: ColumnOrName) -> Column:
    return F.concat(F.lit("$"), fixed(amount, 4))


def one_line(value: ColumnOrName) -> Column:
    return F.translate(as_column(value).cast("string"), "\r\n", "  ")
