"""Shared column expressions for text and arrays."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    from_json,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Build a null-safe join key from the document id and text hash."""
    return struct(col("doc_id"), text_hash())


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal from lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. If inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return transform(array, lambda _, index: index)


def slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return the elements in `[start, end)`. Unlike `slice` in a lambda, this does not copy the whole array."""
    return transform(
        array_repeat(start, end - start),
        lambda start_idx, offset: array[start_idx + offset],
    )


def prefix_scan(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride each step (Hillis-Steele) to scale to long arrays."""

    def scan_step(values: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            values,
            lambda x, i: when(i >= stride, combine(values[i - stride], x)).otherwise(x),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(array, scan)
