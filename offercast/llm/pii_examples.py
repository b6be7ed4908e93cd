"""Labelled examples to bootstrap the span model when no annotated data is available. All values are synthetic."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from offercast.llm.expressions import constant, let
from offercast.llm.pii_candidates import extract_digits, luhn_remainder

# In a template, each placeholder becomes a random character from its alphabet, and "!" becomes a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "~": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "&": string.ascii_letters + string.digits,
}
# Each case lists the PII kind (None for a hard negative), its value templates and its possible prefixes.
_CASES = (
    (
        "email",
        [
            "?????[at]????[dot]org",
            "???.???? (at) ??????.com",
            "???## [at] ????? [dot] net",
        ],
        ["", "mail "],
    ),
    (
        "ip",
        [
            "2###:%%%:%%%%::%%%",
            "2%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%",
            "fe80::%%%%:%%%%",
        ],
        ["", "client "],
    ),
    (
        "card",
        [
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ],
        ["", "card "],
    ),
    (
        "card",
        [
            "4##############!",
            "5##############!",
            "6011-####-####-###!",
            "37############!",
        ],
        [""],
    ),
    (
        "card",
        ["4###############", "5### #### #### ####"],
        ["card number: ", "Visa ", "tarjeta ", "Karte "],
    ),
    (
        "phone",
        ["+1 (~##) ###-####", "(~##) ###-####", "~##-###-####", "~##.###.####"],
        ["", "", "call "],
    ),
    (
        "phone",
        ["+## (##) #### ####", "+1 ~## ### ####", "+1-~##-###-####", "(0##) #### ####"],
        ["", "fax: "],
    ),
    (
        "phone",
        ["0## #######", "0# ## ## ## ##", "6## ### ###", "~#########"],
        ["Tel. ", "phone: ", "teléfono "],
    ),
    ("national_id", ["###-##-####"], ["", "SSN "]),
    ("national_id", ["#########", "### ## ####"], ["SSN: ", "social security no. "]),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "ES######################",
            "GB## ^^^^ #### #### #### ##",
        ],
        ["", "IBAN "],
    ),
    ("secret", ["AKIA" + "^" * 16, "ghp_" + "&" * 36], ["", "key "]),
    (
        "secret",
        ["%" * 32, "%" * 40, "#" + "&" * 29],
        ['token = "', "Bearer ", "api_key=", "secret key "],
    ),
    (
        "secret",
        ["%" * 18, "&" * 10, "??????##", "&&&&&_&&&&&&&&"],
        ["password=", "pwd: ", "Passwort: "],
    ),
    (
        None,
        ["#" * 16, "#" * 9, "#" * 10, "###-###-####", "###-##-####"],
        ["order ", "invoice no. ", "serial ", "SKU "],
    ),
    (
        None,
        ["978##########", "978-#-###-#####-#", "1###########!", "9##############!"],
        ["", "ISBN ", "ref "],
    ),
    (
        None,
        ["202#-0~-1#", "1#.0~.19##", "0~/2#/201#", "19##-20##", "1#:3#:4#", "0#:1#:2#"],
        ["", "on ", "call at "],
    ),
    (
        None,
        [
            "## ### ###",
            "~##.###.###",
            "#####.####",
            "#" * 9,
            "17########",
            "0." + "#" * 15,
        ],
        ["", "total ", "$"],
    ),
    (
        None,
        ["##", "####", "1#.#.~####.###", "19## 19## 20## 20##"],
        ["", "version ", "card ", "call "],
    ),
    (
        None,
        ["%" * 32, "%" * 40, "%" * 64, "????????????#????????????"],
        ["", "commit ", "sha256: ", "checksum "],
    ),
    (None, ["AB##########", "PO## #### ####"], ["", "part ", "order "]),
    (
        None,
        ["<password>", "${??????}", "********", "required", "xxxxxxxx", "get_?????()"],
        ["password=", "token: "],
    ),
)
_CONTEXT_TEMPLATES = (
    "",
    "????? ??? ?????",
    "?? ????, ???????",
    "??????. ????:",
    "???? ???????.",
)


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate short texts with one value each, as `text` and `spans` (structs of `start`, `end` and `kind`)."""

    def sample_element(options: Column, *salt: Column) -> Column:
        return options[pmod(F.hash(lit(seed), "id", *salt), size(options))]

    def render_random_template(templates: Column, salt: str) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            return coalesce(sample_element(alphabets[char], lit(salt), index), char)

        return array_join(
            transform(
                split(sample_element(templates, lit(salt)), ""), fill_placeholder
            ),
            "",
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_remainder(concat(extract_digits(value), lit("0")))
        ) % 10
        return replace(value, lit("!"), check_digit.cast("string"))

    alphabets = constant(
        {placeholder: list(chars) for placeholder, chars in _ALPHABETS.items()},
        "map<string,array<string>>",
    )
    context_templates = constant(_CONTEXT_TEMPLATES, "array<string>")
    cases = [
        {"kind": kind, "formats": templates, "leads": prefixes}
        for kind, templates, prefixes in _CASES
    ]
    case = sample_element(
        constant(
            cases,
            "array<struct<kind:string,formats:array<string>,leads:array<string>>>",
        )
    )
    text_parts = spark.range(rows, numPartitions=2).select(
        case["kind"].alias("kind"),
        concat_ws(
            " ",
            render_random_template(context_templates, "opening"),
            render_random_template(case["leads"], "lead"),
        ).alias("before"),
        let(render_random_template(case["formats"], "value"), with_check_digit).alias(
            "value"
        ),
        render_random_template(context_templates, "closing").alias("after"),
    )
    start = length("before")
    span = struct(start.alias("start"), (start + length("value")).alias("end"), "kind")
    spans = array_compact(array(when(col("kind").isNotNull(), span)))
    return text_parts.select(
        concat("before", "value", lit(" "), "after").alias("text"), spans.alias("spans")
    )
