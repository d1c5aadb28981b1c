"""Secret detection using three fixed regex rules, plus decoding and structural validation of encoded candidates."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.key_formats import (
    detect_basic_auth,
    from_base64,
    detect_private_key,
    detect_signed_jwt,
)
from shelfrank.llm.rows import with_arrow_columns
from shelfrank.llm.spans import kind_marker, replace_spans


@dataclass(frozen=True)
class _Rule:
    """Detection rule that reports a match of ``pattern`` if ``evidence`` returns a label for it.

    ``hint`` is a regex that every match must contain. It is applied to whole batches as a vectorized prefilter,
    so only a few texts are scanned row by row.
    """

    kind: str
    hint: str
    pattern: str
    evidence: Callable[[re.Match], str | None] = lambda match: "pattern"


def _detect_base64_key(match: re.Match) -> str | None:
    return detect_private_key(from_base64(match["body"]))


def _detect_hex_key(match: re.Match) -> str | None:
    return detect_private_key(bytes.fromhex(match[0].replace(":", "")))


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]"""
_RULES = (
    _Rule(
        "assign",
        _ASSIGNMENT,
        _ASSIGNMENT + r""" *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: "pattern" if len(match[2]) >= 6 else None,
    ),
    _Rule("access", "AKIA", "AKIA[A-Z0-9]{16,}"),
    _Rule("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}"),
    _Rule(
        "key",
        "-----BEGIN ",
        r"-----BEGIN [A-Z0-9 ]++-----(?P<body>[A-Za-z0-9+/=\s\\]++)-----END [A-Z0-9 ]++-----",
        _detect_base64_key,
    ),
    _Rule("key", r"[\w+/-]{52}", r"(?P<body>[\w+/-]{52,}={0,2})", _detect_base64_key),
    _Rule(
        "key",
        r"[A-Za-z0-9+/]{60}\r?\n",
        r"(?<![A-Za-z0-9+/])(?P<body>(?:[A-Za-z0-9+/]{60,80}+\r?\n[ \t]*+)++[A-Za-z0-9+/]*+={0,2})",
        _detect_base64_key,
    ),
    _Rule(
        "key",
        "30(:?[0-9A-Fa-f]{2}){30}",
        "(?<![0-9A-Fa-f])30(?::?[0-9A-Fa-f]{2}){30,}+",
        _detect_hex_key,
    ),
    _Rule(
        "token",
        r"\be[wy][\w-]{14,}\.",
        r"(?<![\w-])e[wy][\w-]{14,}+\.[\w-]*+\.[\w-]++",
        lambda match: detect_signed_jwt(match[0]),
    ),
    _Rule(
        "login",
        "Basic ",
        r"\bBasic ([A-Za-z0-9+/]{4,}={0,2})",
        lambda match: detect_basic_auth(from_base64(match[1])),
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in _RULES))
FIXED_KINDS = ("assign", "access", "hex")


def find_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``secrets`` (``kind, start, end, evidence`` spans sorted by start, then kind) and ``redacted_text``.

    Fixed-rule matches are reported without decoding, with the evidence ``pattern``, and may overlap:

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters;
    - ``access``: an AWS access key id;
    - ``hex``: 24 or more lowercase hex digits.

    Other candidates are decoded and reported only if their format is recognized, with its name as the evidence:

    - ``key``: a private key in base64 or hex, with or without PEM armor, with consistent nested length fields;
    - ``token``: a signed JSON Web Token (JWT);
    - ``login``: HTTP Basic auth credentials.

    A null text yields no spans and a null ``redacted_text``.
    """
    output_schema = (
        "secrets array<struct<kind: string, start: int, end: int, evidence: string>>"
    )
    annotated_docs = with_arrow_columns(docs, output_schema, _scan_secrets, text)
    return annotated_docs.withColumn(
        "redacted_text", replace_spans(col(text), col("secrets"), kind_marker)
    )


def _scan_secrets(texts: pa.Array) -> list[list]:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for rule in _RULES:
        for row_index in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)):
            for match in re.finditer(rule.pattern, texts[row_index].as_py(), re.ASCII):
                if evidence := rule.evidence(match):
                    spans_by_row[row_index].append((rule.kind, *match.span(), evidence))
    return [[spans and _drop_nested_spans(spans) for spans in spans_by_row]]


def _drop_nested_spans(spans: list[tuple]) -> list[tuple]:
    """Sort spans and drop those contained in another span of the same kind, such as the body of a PEM key."""
    outer_spans = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for kind, start, end, evidence in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]), -span[2])
    ):
        if end > max_end_by_kind[kind]:
            outer_spans.append((kind, start, end, evidence))
            max_end_by_kind[kind] = end
    return outer_spans
