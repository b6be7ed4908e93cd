"""Generate candidate PII spans with regexes and extract the features used to classify them."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    flatten,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from offercast.functions.conditions import any_of
from offercast.llm.expressions import constant, let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|adresse",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|bearer|passwort|mot de passe|contraseña",
}
# Keywords that typically precede a non-PII number or code.
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|sku|part|version|build|commit|sha[0-9]*|md5|checksum|total|timestamp|ref"
_PLACEHOLDER_PATTERN = (
    r"(?i)^[<${%*]|[(\[]|^(?:x+|none|null|true|false|required|your.*)$"
)
_DATE_PATTERN = r"^(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2})"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the last digit is a valid check digit."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), compute_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates. Matches of different generators may overlap.

    The cheap `trigger` regex prefilters the texts to search. Matches that pass `is_certain` are always accepted.
    Patterns use possessive quantifiers and match only from the start of a run, so long runs take linear time and
    constant stack space.
    """

    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


_DIGIT_PATTERN = "[0-9]"
_SECRET_NAMES = "password|passwd|passwort|pwd|secret|token|api_key|apikey"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?:{_OCTET_PATTERN}\b\.?)+$"),
    ),
    CandidateGenerator("card", _DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"[(\[]at[)\]]",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        r"[0-9](?<!\w\w)[0-9]{3}(?:[0-9]{9,15}|(?:[ .-][0-9]{4,6}){2,3})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?=[+(0-9])(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", _DIGIT_PATTERN, r"[0-9](?<![\w./-][0-9])(?:[ ./-]?[0-9]){6,12}+(?!\w)"
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT_PATTERN,
        r"[0-9](?<![\w-][0-9])[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT_PATTERN,
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "AKIA|gh[po]_", r"(?:AKIA[A-Z0-9]{16}|gh[po]_[A-Za-z0-9]{36})(?!\w)"
    ),
    CandidateGenerator(
        "secret",
        _DIGIT_PATTERN,
        r"[A-Za-z0-9](?<!\w\w)(?=[A-Za-z]{0,32}+[0-9])[A-Za-z0-9]{23,}+(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[=:]",
        rf"""(?i)(?<=[=: "'])(?<=(?:{_SECRET_NAMES})"? ?[=:] ?["']?)[^\s"']{{5,}}[^\s"'.,;]""",
    ),
)


def with_candidates(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, `text` and `candidates`: structs of `start`, `end`, `kind`, `certain` and `features`.

    Offsets are zero-based and measured in code points; `end` is exclusive.
    """
    triggers = list(
        dict.fromkeys(generator.trigger for generator in CANDIDATE_GENERATORS)
    )

    def run_generators(trigger_flags: Column) -> Column:
        return array(
            *(
                _find_matches(
                    generator, trigger_flags[triggers.index(generator.trigger)]
                )
                for generator in CANDIDATE_GENERATORS
            )
        )

    search_results = array_compact(
        let(
            array(*(col("text").rlike(trigger) for trigger in triggers)), run_generators
        )
    )
    candidates = transform(
        flatten(transform(search_results, _locate_matches)), _build_candidate
    )
    return docs.select(*passthrough_cols, "text", candidates.alias("candidates"))


def _find_matches(generator: CandidateGenerator, is_triggered: Column) -> Column:
    """Return a struct of the generator's index, its matches and the gaps around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        generator_index = lit(CANDIDATE_GENERATORS.index(generator))
        gaps = split("text", generator.pattern)
        return when(
            size(values) > 0,
            struct(
                generator_index.alias("number"),
                values.alias("values"),
                gaps.alias("gaps"),
            ),
        )

    return when(
        is_triggered,
        let(regexp_extract_all("text", lit(generator.pattern), 0), with_gaps),
    )


def _locate_matches(search: Column) -> Column:
    """Compute each match's end offset from cumulative match and gap lengths, and its context from adjacent gaps."""
    values, gaps = search["values"], search["gaps"]

    def build_match(end: Column, index: Column) -> Column:
        return struct(
            search["number"].alias("generator"),
            end.alias("end"),
            values[index].alias("value"),
            right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(prefix_scan(segment_lengths, add), build_match)


def _build_candidate(match: Column) -> Column:
    generator_index = match["generator"]
    value = match["value"]
    kind = constant(
        [generator.kind for generator in CANDIDATE_GENERATORS], "array<string>"
    )[generator_index]
    certainty_checks = (
        (generator_index == i) & generator.is_certain(value)
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.is_certain
    )
    return struct(
        (match["end"] - length(value)).alias("start"),
        match["end"].alias("end"),
        kind.alias("kind"),
        any_of(certainty_checks).alias("certain"),
        _extract_features(match, kind).alias("features"),
    )


def _extract_features(match: Column, kind: Column) -> Column:
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]{{0,12}}$"
        )

    has_context_keyword = any_of(
        (kind == name) & is_preceded_by(keywords)
        for name, keywords in _CONTEXT_KEYWORDS.items()
    )
    format_features = (
        match["generator"],
        length(value),
        *map(count_matches, ("[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", "[./]", ":")),
        F.ascii(value),
        _is_card(value),
        value.rlike(_DATE_PATTERN),
        value.rlike(_PLACEHOLDER_PATTERN),
    )
    context_features = (
        has_context_keyword,
        is_preceded_by(_NON_PII_KEYWORDS),
        left_context.rlike(r"[\w.+$€-]\z"),
        right_context.rlike(r"^(?:\w| ?[%€])"),
    )
    return array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
