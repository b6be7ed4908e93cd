"""Date expressions for months. Each month is represented by its first day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    get,
    lit,
    make_date,
    substring,
    when,
)

from offercast.functions.conditions import any_of
from offercast.functions.literals import literal_array


def month_start(compact: Column) -> Column:
    """Parse the month from a compact date (a number starting with yyyyMM), ignoring trailing digits.

    Returns null if the number is negative, has fewer than six digits, or MM is not a valid month.
    """
    # Keep this expression small: Spark inlines it into every filter on the month, and the JVM does not
    # compile very large methods.
    year_month = _first_six_digits(compact)
    month = get(literal_array(range(1, 13), "int"), year_month % 100 - 1)
    return make_date(_div_by_100(year_month), month, lit(1))


def month_from_parts(year: Column, month: Column) -> Column:
    """Return the first day of the given month, or null unless the year is 1-9999 and the month is 1-12."""
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def shift_month(month: Column, num_months: int) -> Column:
    return add_months(month, num_months)


def is_in_months(compact: Column, months: Iterable[date]) -> Column:
    """Check whether a compact date falls in one of `months`. Avoids building a date to keep the filter cheap."""
    return _first_six_digits(compact).isin([_to_year_month(month) for month in months])


def may_be_in_month_range(
    compact: Column, first_month: date, last_month: date
) -> Column:
    """Build a cheap prefilter for compact dates in an inclusive month range. Dates over eight digits always pass.

    Compares the raw column so that predicate pushdown can skip other months using Parquet statistics.
    """
    low = _to_year_month(first_month)
    high = _to_year_month(last_month)
    ranges = (
        compact.between(low * scale, (high + 1) * scale - 1) for scale in (1, 10, 100)
    )
    return any_of(ranges) | (compact >= 10**8)


def _to_year_month(month: date) -> int:
    return month.year * 100 + month.month


def _first_six_digits(compact: Column) -> Column:
    """Extract the yyyyMM prefix, avoiding a string cast for the common yyyyMMdd format."""
    number = compact.try_cast("long")
    return (
        when(number.between(10**7, 10**8 - 1), _div_by_100(number))
        .when(number >= 10**5, substring(number.cast("string"), 1, 6).cast("long"))
        .cast("int")
    )


def _div_by_100(number: Column) -> Column:
    return call_function("div", number, lit(100))
