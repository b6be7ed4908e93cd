"""Type inference and parsing for string cells from CSV files and workbooks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    regexp_replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Cell values treated as missing (exact match).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for schema inference, narrowest first. Each accepts every cell that the earlier ones accept.
INFERRED_TYPES = ("bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse the cell as `data_type`, returning null if it is missing or invalid.

    Numeric cells must use decimal or scientific notation. Integer types accept `7.0` and `1e3`,
    but return null for fractional values or on overflow.
    """
    if isinstance(data_type, IntegralType):
        fast_path = substring_index(cell, ".", 1).try_cast(data_type)
        # Spark interprets lambdas instead of using codegen. Wrapping this large, rarely needed expression in one
        # keeps the generated per-record code within the JVM's method size limit for compilation.
        fallback = transform(array(cell), _parse_whole_number)[0].try_cast(data_type)
        return when(cell.rlike(_WHOLE_NUMBER_PATTERN), fast_path).when(
            cell.rlike(_DECIMAL_PATTERN), fallback
        )
    if isinstance(data_type, FractionalType):
        return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast(data_type))
    return when(~is_missing(cell), cell.try_cast(data_type))


def narrowest_type(cell: Column) -> Column:
    """Return the index of the cell's narrowest type in `INFERRED_TYPES`. Missing values widen integers to double."""
    return (
        when(cell.rlike(_INTEGER_PATTERN) & cell.try_cast("long").isNotNull(), 0)
        .when(is_missing(cell) | cell.rlike(_DECIMAL_PATTERN), 1)
        .otherwise(2)
    )


def _parse_whole_number(cell: Column) -> Column:
    """Parse an integer-valued decimal string exactly. A double would lose precision on 64-bit ids."""
    digits = _significant_digits(cell)
    rounded = cell.try_cast("decimal(20,0)")
    in_range = F.abs(cell.try_cast("double")).between(1, 1e19)
    return when(digits == "", 0).when(
        in_range & (digits == _significant_digits(rounded)), rounded
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number.cast("string"), r"[eE].*|[+.-]", ""), lit("0"))
