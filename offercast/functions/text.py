"""Text cleaning expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    length,
    lit,
    octet_length,
    replace,
    try_validate_utf8,
    upper,
    when,
)


def scrub(text: Column) -> Column:
    """Sanitize text for delimited files by replacing commas with `|` and line feeds with spaces."""
    return replace(replace(text, lit(","), lit("|")), lit("\n"), lit(" "))


def repair_encoding(text: Column) -> Column:
    """Fix one layer of mojibake (UTF-8 decoded as Latin-1), so that `aÃ±o` becomes `año`.

    The repair is all-or-nothing per value, so valid text such as `año` or `€` is left unchanged.
    """
    has_non_ascii = octet_length(text) > length(text)
    decoded = try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    return coalesce(when(has_non_ascii & ~text.rlike(r"[^\x00-\xFF]"), decoded), text)


def canonicalize(text: Column, variants: Iterable[str], canonical_value: str) -> Column:
    """Return `canonical_value` if the uppercased text is in `variants`, otherwise the original text."""
    return when(upper(text).isin(*variants), canonical_value).otherwise(text)
