"""Detect and redact PII using only built-in Spark functions, without a shuffle.

Each recognizer finds candidate spans with a regex and checks them with a validator. Context words
around a span raise or lower its score. Every pattern is written to run in linear time and without
stack growth on long runs of letters or digits.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.once import let, with_computed
from tallydock.llm.arrays import inclusive_scan
from tallydock.llm.documents import text_or_empty

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.15

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "build",
    "isbn",
    "sku",
    "tracking",
)
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "ipv4", "ipv6", "host", "server", "client", "address")

_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"

# IBAN lengths for common countries. Other countries are matched in groups of four characters.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "CY HU PL",
}


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _passes_luhn(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def validate(digits: Column) -> Column:
        values = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(values, lambda digit, i: digit * (i % 2 + 1))
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        return F.when(
            F.length(digits).between(min_digits, max_digits), total % 10 == 0
        ).otherwise(False)

    return lambda match: let(_extract_digits(match), validate)


def _passes_mod_97(match: Column) -> Column:
    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return (F.length(rotated) >= 15) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _has_valid_ipv6_groups(match: Column) -> Column:
    groups = F.regexp_count(match, F.lit("[^:]+"))
    double_colons = F.regexp_count(match, F.lit(":(?=:)"))
    return ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(3, 7)
    )


def _iban_pattern() -> str:
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ]
    generic_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join([*country_patterns, generic_pattern])})(?!\w)"


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. Matches are leftmost and disjoint; invalid ones are not retried.

    `clue` is a character class used as a prefilter: every match contains one of its characters,
    and texts without one are skipped. A `fallback` recognizer reports only spans that are not
    contained in another span.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    confirms: Callable[[Column], Column] = F.isnotnull
    clue: str = "0-9"
    fallback: bool = False


# High-confidence patterns: negative context cannot lower their score below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _IP_CONTEXT_WORDS,
        _has_valid_octets,
    ),
    Recognizer("card", _DIGIT_RUN, 0.8, _CARD_CONTEXT_WORDS, _passes_luhn(16, 19)),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _has_digit_count(8, 15),
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _passes_mod_97,
    ),
    # A card number adjacent to another number; the core pattern matches both as one digit run.
    Recognizer(
        "adjoined_card",
        r"(?<![\w.])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        0.6,
        _CARD_CONTEXT_WORDS,
        _passes_luhn(16, 16),
        fallback=True,
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        0.3,
        _CARD_CONTEXT_WORDS,
        _passes_luhn(13, 15),
        fallback=True,
    ),
    Recognizer(
        "us_phone",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        0.6,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])[0-9]{2,5}+(?:[ ./-][0-9]{2,8}+){1,4}+(?!\w)",
        0.3,
        _PHONE_CONTEXT_WORDS,
        _has_digit_count(9, 12),
        fallback=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        _has_valid_ipv6_groups,
        clue=":",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the PII detected in the full `text`, sorted by position.

    Each span has a `kind`, a `score`, code point offsets `start` and `end`, and UTF-8 offsets
    `byte_start` and `byte_end`. End offsets are exclusive. Spans of different kinds may overlap;
    for equal starts, the longer span comes first. Null or empty text has no spans. Rows are
    processed independently, so ids, duplicate rows and other columns do not affect the result.
    Empty input produces empty output.
    """

    def detect_spans(text: Column) -> Column:
        candidates = F.concat(
            *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
        )
        accepted = F.filter(candidates, lambda span: span.score >= min_score)
        return _sort_and_filter_spans(
            accepted, [r.kind for r in recognizers if r.fallback]
        )

    prefilter_chars = "".join(
        dict.fromkeys(recognizer.clue for recognizer in recognizers)
    )
    spans = F.when(
        text_or_empty().rlike(f"[{prefilter_chars}]"),
        let(F.make_valid_utf8("text"), detect_spans),
    )
    return with_computed(docs, "spans", F.coalesce(spans, F.array()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` with tags such as `<EMAIL>`; overlapping spans share one tag.

    Text without spans, including null text, is left unchanged.
    """
    spans = F.col("spans")

    def replace_spans(inputs: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(inputs.reach, i - 1), F.lit(0))
            prefix = F.substring(
                inputs.data, prev_end + 1, span.byte_start - prev_end
            ).cast("string")
            tag = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(span.byte_start >= prev_end, F.concat(prefix, tag))

        suffix = F.substr(inputs.data, F.array_max(inputs.reach) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    # Slicing by byte offset takes constant time, unlike slicing by code point.
    inputs = F.struct(
        F.make_valid_utf8("text").cast("binary").alias("data"),
        inclusive_scan(spans.byte_end, F.greatest).cast("array<int>").alias("reach"),
    )
    text = F.when(F.size(spans) > 0, let(inputs, replace_spans)).otherwise(
        F.col("text")
    )
    return docs.withColumn("text", text)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each match that passes the recognizer's validator.

    Spark does not report match offsets, so they are cumulative sums of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return inclusive_scan(lengths, operator.add)

        def to_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_BEFORE))
            context = F.concat_ws(
                " ", before, F.left(gaps[i + 1], F.lit(CONTEXT_AFTER))
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end[0] - F.length(matches[i])).alias("start"),
                end[0].alias("end"),
                _score(recognizer, context).alias("score"),
                (end[1] - F.octet_length(matches[i])).alias("byte_start"),
                end[1].alias("byte_end"),
            )
            return F.when(recognizer.confirms(matches[i]), span)

        ends = F.zip_with(
            end_offsets(F.length),
            end_offsets(F.octet_length),
            lambda a, b: F.array(a, b),
        )
        return F.filter(F.transform(ends, to_span), lambda span: span.isNotNull())

    def validate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), validate_matches
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(map(re.escape, words)) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = SUPPORT * contains_any(
        recognizer.supporting_words
    ) - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _sort_and_filter_spans(spans: Column, fallback_kinds: Sequence[str]) -> Column:
    """Sort spans by position and drop fallback spans contained in another span."""

    def with_sort_key(span: Column, i: Column) -> Column:
        return F.struct(span.start, -span.end, i, span.alias("span"))

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                ~span.kind.isin(*fallback_kinds)
                | (i == 0)
                | (span.end > F.get(max_ends, i - 1))
            )

        return F.filter(sorted_spans, should_keep)

    return let(
        F.sort_array(F.transform(spans, with_sort_key)).span,
        lambda sorted_spans: let(
            inclusive_scan(sorted_spans.end, F.greatest),
            lambda ends: drop_contained(sorted_spans, ends),
        ),
    )
