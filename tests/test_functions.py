import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from offercast.functions.cells import MISSING_TOKENS, parse_cell
from offercast.functions.dates import (
    is_in_months,
    may_be_in_month_range,
    month_from_parts,
    month_start,
    shift_month,
)
from offercast.functions.keys import composite_key
from offercast.functions.literals import literal_array
from offercast.functions.numbers import finite, predicted_label, probability_decimal
from offercast.functions.text import canonicalize, repair_encoding, scrub
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


def assert_function_outputs(function, input_type: str, cases: dict) -> None:
    df = table(f"value {input_type}", [(value,) for value in cases])
    results = [row[0] for row in df.select(function(col("value"))).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def test_month_start_parses_compact_dates_of_any_length():
    july = date(2023, 7, 1)
    valid = dict.fromkeys(
        [202307, 2023079, 20230731, 20230799, 20230731235959, 2023079999999999999], july
    )
    invalid = dict.fromkeys(
        [None, 0, 20237, -202307, 202300, 202313, 20231301, 2**63 - 1, -(2**63)]
    )
    assert_function_outputs(
        month_start,
        "bigint",
        valid | invalid | {100001: date(1000, 1, 1), 999912: date(9999, 12, 1)},
    )


def test_month_start_accepts_doubles_and_strings():
    assert_function_outputs(
        month_start, "double", {20230731.0: date(2023, 7, 1), math.inf: None}
    )
    assert_function_outputs(
        month_start, "string", {"202307": date(2023, 7, 1), "July": None}
    )


def test_month_range_matches_compact_dates_of_any_length():
    in_range = dict.fromkeys(
        [202412, 20241200, 202501, 20250199, 2025019999999999999], True
    )
    out_of_range = dict.fromkeys([202411, 20241199, 202502, 20250200, 20241], False)
    assert_function_outputs(
        lambda c: may_be_in_month_range(c, date(2024, 12, 1), date(2025, 1, 1)),
        "bigint",
        in_range | out_of_range,
    )
    assert_function_outputs(
        lambda c: may_be_in_month_range(c, date(2024, 1, 1), date(9999, 12, 1)),
        "bigint",
        {99991231: True},
    )


def test_is_in_months_matches_only_listed_months():
    cases = {
        202412: True,
        20250299: True,
        2025029999999999999: True,
        202501: False,
        202413: False,
        20241: None,
    }
    assert_function_outputs(
        lambda c: is_in_months(c, [date(2024, 12, 1), date(2025, 2, 1)]),
        "bigint",
        cases,
    )


def test_month_from_parts_is_null_for_invalid_parts():
    df = table(
        "year int, month int",
        [(2023, 7), (1, 1), (2023, 13), (2023, 0), (0, 1), (10000, 1), (None, 1)],
    )
    months = [
        row[0]
        for row in df.select(month_from_parts(col("year"), col("month"))).collect()
    ]
    assert months == [date(2023, 7, 1), date(1, 1, 1), None, None, None, None, None]


def test_shift_month_crosses_year_boundary():
    assert_function_outputs(
        lambda month: shift_month(month, -1),
        "date",
        {date(2024, 1, 1): date(2023, 12, 1), None: None},
    )


def test_composite_key_is_null_if_any_component_is_null():
    df = table(
        "a bigint, b bigint, c date",
        [(1, 10, date(2023, 12, 1)), (1, None, date(2023, 12, 1))],
    )
    assert [row[0] for row in df.select(composite_key("a", "b", "c")).collect()] == [
        "1#10#2023-12-01",
        None,
    ]


def test_scrub_replaces_only_commas_and_line_feeds():
    assert_function_outputs(
        scrub,
        "string",
        {"a,b\nc\r": "a|b c\r", '\t"ñ",😀': '\t"ñ"|😀', "": "", None: None},
    )


def test_repair_encoding_reverses_one_level_of_mojibake_on_whole_values():
    # The mojibake strings are deliberate test data.
    double_mojibake = "aÃ±o".encode().decode("latin-1")
    unchanged = {
        text: text
        for text in [
            "año",
            "€",
            "aÃ±o €",
            "aÃ±o año",
            "Ã",
            "À\x80",
            "í\xa0\x80",
            "plain",
            "",
            None,
        ]
    }
    assert_function_outputs(
        repair_encoding,
        "string",
        unchanged | {"aÃ±o": "año", double_mojibake: "aÃ±o", "ð\x9f\x98\x80\n": "😀\n"},
    )


def test_canonicalize_matches_exactly_except_for_case():
    unchanged = {
        text: text for text in ["Medio", "PEQUEÑA", "PEQUENA ", "PEQUENA\n", None]
    }
    cases = unchanged | {"Pequena": "PEQUE#O", "peque#o": "PEQUE#O"}
    assert_function_outputs(
        lambda text: canonicalize(text, ["PEQUENA", "PEQUE#O"], "PEQUE#O"),
        "string",
        cases,
    )


def test_non_finite_values_become_null():
    assert_function_outputs(
        finite,
        "double",
        {-1e308: -1e308, 0.0: 0.0, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_predicted_label_is_zero_at_threshold():
    assert_function_outputs(
        predicted_label, "double", {0.5: 0, math.nextafter(0.5, 1): 1, None: None}
    )


def test_probabilities_round_to_five_decimal_places():
    cases = {
        0.999994: Decimal("0.99999"),
        0.999995: Decimal(1),
        1.0: Decimal(1),
        0.000005: Decimal("0.00001"),
    }
    assert_function_outputs(probability_decimal, "double", cases)
    assert_function_outputs(
        lambda p: probability_decimal(p, precision=5),
        "double",
        {0.999994: Decimal("0.99999"), 1.0: None},
    )


def test_integer_cells_parse_without_precision_loss():
    integers = {
        "7": 7,
        "+007": 7,
        "7.0": 7,
        "7.": 7,
        "-1.5e1": -15,
        "700E-2": 7,
        "-0.0": 0,
        "0e999999999": 0,
    }
    large = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    fractions = [
        "7.5",
        "0.95",
        "1e-30",
        "7.00000000000000000000001",
        "0.99999999999999999999",
        "1e-999999999",
    ]
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e999999999",
        "seven",
        "1,5",
        " 7",
        "7\n",
        "0x7",
        "٧",
        ".",
        "-",
        "",
        None,
    ]
    assert_function_outputs(
        lambda c: parse_cell(c, LongType()),
        "string",
        integers | large | dict.fromkeys(fractions + invalid),
    )
    assert_function_outputs(
        lambda c: parse_cell(c, IntegerType()),
        "string",
        {"2147483647.0": 2**31 - 1, "2147483648": None},
    )


def test_double_cells_must_be_decimal_numbers():
    invalid = dict.fromkeys(
        ["inf", "Infinity", "NaN", "1d", "1f", "0x1p3", "1e", "1.234,5", "1_000"]
    )
    assert_function_outputs(
        lambda c: parse_cell(c, DoubleType()),
        "string",
        invalid | {".5": 0.5, "-2.5E+3": -2500.0, "7": 7.0},
    )


def test_missing_tokens_match_exactly():
    unchanged = {text: text for text in [" NA", "na", "none", " "]}
    assert_function_outputs(
        lambda c: parse_cell(c, StringType()),
        "string",
        dict.fromkeys(MISSING_TOKENS) | unchanged,
    )


def test_literal_array_preserves_arbitrary_strings(spark):
    texts = ["it's", "\\", "${spark.master}", "😀", ""]
    df = spark.range(1).select(
        literal_array(texts, "string"),
        literal_array([0.1, 1e-300], "double"),
        literal_array([], "int"),
    )
    assert tuple(df.first()) == (texts, [0.1, 1e-300], [])
