"""Literals that are too large to pass to Spark one element at a time."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal_array(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal of strings or numbers. Values are hex-encoded so they need no SQL escaping."""
    items = (f"string(X'{str(value).encode().hex()}')" for value in values)
    return expr(f"array({', '.join(items)})").cast(f"array<{element_type}>")
