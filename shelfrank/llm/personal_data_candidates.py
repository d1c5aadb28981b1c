"""Proposing spans that may be personal data, and describing them by format and context, in column expressions.

The patterns never backtrack far or recurse, so a run of a million digits or letters is read like any other text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    flatten,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from shelfrank.llm.spans import evaluate_once, split_at_matches, locate_matches

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
_CONTEXT_CHARS = 32

# Keywords that precede each kind of personal data, then keywords and units that indicate non-personal numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|from|to|cc|courriel|correo",
    "ip": "ip|host|server|client|address|login|logged|ping",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|reach|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|bank|konto|compte|cuenta",
}
_NEGATIVE_KEYWORDS = "version|release|build|section|order|invoice|isbn|serial|tracking|sku|part|ref|total|price|date|clone|npm"
_UNITS = "%|usd|eur|kg|km|ms|bytes|items|people|units"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"
_AT = r"(?:@| ?[\[({] ?(?i:at) ?[\])}] ?)"
_DOT = r"(?:\.| ?[\[({] ?(?i:dot) ?[\])}] ?)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column, min_length: int) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1)
        doubled = translate(digit, "0123456789", "0246813579")
        return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
    return when(length(digits).between(min_length, 19), checksum % 10 == 0).otherwise(
        False
    )


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class _CandidateGenerator:
    """Generates candidates from ``pattern``. Matches that satisfy ``rule(value, digits)`` need no model score."""

    kind: str
    pattern: str
    rule: Callable[[Column, Column], Column] | None = None


_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value, digits: lit(True),
    ),
    _CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value, digits: value.rlike(_IPV4_PATTERN),
    ),
    _CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", lambda value, digits: _passes_luhn(digits, 14)
    ),
    _CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: length(digits).between(10, 15),
    ),
    _CandidateGenerator(
        "email",
        rf"(?<![\pL0-9._%+-])[\pL0-9._%+-]++{_AT}[\pL0-9-]++(?:{_DOT}[\pL0-9-]++)++",
    ),
    _CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    _CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4}))",
    ),
    _CandidateGenerator(
        "phone", r"(?<![0-9])[+(]{0,2}[0-9]{1,15}+(?:[ ()./-]{1,2}+[0-9]{1,8}+){0,5}+"
    ),
    _CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    _CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+(?![a-z]))?"
    ),
)
# Every candidate contains this pattern, so texts without it can be skipped.
_CANDIDATE_PREFILTER = r"[0-9@:]|[\[({] ?[Aa][Tt]"
_MIN_NUMBER_LENGTH = len("1.1.1.1")


def candidates(text: Column) -> Column:
    """Return the matches of all generators, including overlaps, as ``kind, start, end, by_rule, features``."""

    def build_candidate(
        generator_index: Column, match: Column, digits: Column
    ) -> Column:
        indexed_rules = [
            (i, generator.rule)
            for i, generator in enumerate(_CANDIDATE_GENERATORS)
            if generator.rule
        ]
        by_rule = coalesce(
            *(
                when(generator_index == i, rule(match["value"], digits))
                for i, rule in indexed_rules
            )
        )
        return struct(
            kinds[generator_index].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            by_rule.eqNullSafe(True).alias("by_rule"),
            _extract_features(kinds[generator_index], match, digits).alias("features"),
        )

    def extract_candidates(segments: Column, generator_index: Column) -> Column:
        matches = locate_matches(segments, _CONTEXT_CHARS)
        matches = F.filter(
            matches,
            lambda match: (kinds[generator_index] == "email")
            | (length(match["value"]) >= _MIN_NUMBER_LENGTH),
        )
        return transform(
            matches,
            lambda match: evaluate_once(
                _extract_digits(match["value"]),
                partial(build_candidate, generator_index, match),
            ),
        )

    def scan_text(full_text: Column) -> Column:
        splits = array(
            *(
                split_at_matches(full_text, generator.pattern)
                for generator in _CANDIDATE_GENERATORS
            )
        )
        return when(
            full_text.rlike(_CANDIDATE_PREFILTER),
            flatten(transform(splits, extract_candidates)),
        ).otherwise(array())

    kinds = lit([generator.kind for generator in _CANDIDATE_GENERATORS])
    return evaluate_once(text, scan_text)


def _extract_features(kind: Column, match: Column, digits: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    keyword_matches = [
        when(kind == name, before.rlike(rf"(?iU)\b({keywords})\b"))
        for name, keywords in _CONTEXT_KEYWORDS.items()
    ]
    features = {
        **{f"is {name}": kind == name for name in KINDS},
        "length": length(value),
        "digits": length(digits),
        "groups of digits": regexp_count(value, lit("[0-9]+")),
        "first digit": coalesce(left(digits, lit(1)).try_cast("int"), lit(10)),
        "dots": regexp_count(value, lit(r"\.")),
        "hyphens": regexp_count(value, lit("-")),
        "colons": regexp_count(value, lit(":")),
        "dialling marks": value.rlike(r"\A\+|\([0-9]+\)"),
        "grouped like a phone number": value.rlike(
            r"[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}\z|\A0[1-9][0-9]{0,3}\W"
        ),
        "grouped like a date": value.rlike(
            r"\A((19|20)[0-9]{2}\W[01][0-9]\W|([0-3]?[0-9]\W){2}(19|20)[0-9]{2})"
        ),
        "whole IPv6 address": value.rlike(
            r"\A(\p{XDigit}{1,4}:){7}|\A\p{XDigit}{4}(:\p{XDigit}{1,4}){0,6}::"
        ),
        "whole IPv4 address": value.rlike(_IPV4_PATTERN),
        "issued social security number": value.rlike(
            r"\A(?!000|666|9)[0-9]{3}\W?(?!00)[0-9]{2}\W?(?!0000)[0-9]{4}\z"
        ),
        "ends in a file type or number": value.rlike(
            r"(?i)\.(png|jpe?g|gif|svg|webp|js|css|[0-9]++)\z"
        ),
        "Luhn check": _passes_luhn(digits, 13),
        "IBAN check": when(kind == "iban", _passes_iban_check(value)).otherwise(False),
        "cue for its kind": coalesce(*keyword_matches),
        "cue for something else": before.rlike(rf"(?iU)\b({_NEGATIVE_KEYWORDS})\b"),
        "joined to what precedes": before.rlike(r"(?U)([\w$€£#]|[0-9][ .,/-])\z"),
        "joined to what follows": after.rlike(r"(?U)\A(\w|[.,:/-][0-9])"),
        "unit follows": after.rlike(rf"(?i)\A ?({_UNITS})(?![\w%])"),
    }
    return array(*(feature.cast("int") for feature in features.values()))
