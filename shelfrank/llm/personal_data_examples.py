"""Labelled sentences for bootstrapping a personal data model. All names, addresses and numbers are synthetic."""

import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.layout import create_local_dataframe

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, O an octet (0-255) and W a word.
# Maps each kind to its value templates and the context keywords that precede them.
_PII_TEMPLATES = {
    "email": (
        [
            "W@W.com",
            "W.W##@W#.W.org",
            "Wé@W.fr",
            "W [at] W [dot] com",
            "W(at)W.de",
            "W.W {AT} W {DOT} net",
        ],
        ["email", "E-mail:", "write to", "Contact", "From:"],
    ),
    "ip": (
        [
            "O.O.O.O",
            "2001:HHH:HHHH:H:HHHH:HH:HHH:HHHH",
            "2aHH:HHHH::HH",
            "fe80::HHHH:HHH:HHHH",
        ],
        ["IP", "client", "logged in from", "host"],
    ),
    "card": (
        [
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "37## ###### #####",
            "#" * 16,
        ],
        ["card", "Visa", "paid with", "credit card no."],
    ),
    "phone": (
        [
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (###) N##-####",
            "+N# ## #### ####",
            "+N##########",
        ]
        + ["0N ## ## ## ##", "0N## #######", "0N#/########", "0N# #### ####"],
        ["call", "Tel.", "phone:", "reach me on", "Fax", "Telefon"],
    ),
    "ssn": (
        ["1##-N#-N###", "3##-N#-###N", "5##-#N-N###"],
        ["SSN", "social security number", "taxpayer id"],
    ),
    "iban": (
        [
            "DE00 #### #### #### #### ##",
            "DE00" + "#" * 18,
            "GB00 ABCD #### #### #### ##",
            "ES00" + " ####" * 5,
        ],
        ["IBAN", "transfer to", "bank account"],
    ),
}
# Formats that count as personal data only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ["N#########", "N##-####", "N## ### ###"],
    "ssn": ["4##N#N###", "2## N# N###"],
}
# Hard negatives that resemble personal data, as (context keywords, value templates).
_NON_PII_TEMPLATES = [
    (
        ["version", "release", "build", "section"],
        ["#.##.#.####", "N##.N##.4##.##", "#.#.##.#", "##.#.#####"],
    ),
    (
        ["order", "invoice", "tracking", "serial", "ref", "part", "SKU"],
        ["N##-#######-#######", "#" * 16, "#" * 13],
    ),
    (
        ["order", "invoice", "part", "SKU"],
        ["N##-N##-####", "N##-##-####", "N#########", "N##-####", "AB##" + "#" * 12],
    ),
    (["ISBN", ""], ["978-#-###-#####-#", "978##########", "#-###-#####-#"]),
    (
        ["on", "date:", ""],
        [
            "20##-0N-1#",
            "0N.0N.19##",
            "1#/0N/20##",
            "19##-20##",
            "1#:3#:4#",
            "20##-1#-2# 1#:3#:0#",
        ],
    ),
    (
        ["total", "price", "about", ""],
        ["N ### ###", "N.###.###", "N######.##", "N## ### ###", "N######## bytes"],
    ),
    (
        [""],
        [
            "#" * 16,
            "#" * 16 + " " + "#" * 16,
            "#### #### #### ####",
            "#" * 9,
            "#" * 10,
            "## ## ## ##",
            "H" * 40,
        ],
    ),
    (
        ["see", "npm install", ""],
        [
            "W@2x.png",
            "W@#.##.#",
            "W@3x.jpg",
            "HH:HH:HH:HH:HH:HH",
            "AKIA##ABCD####EFGH##",
        ],
    ),
]
_FILLER_PHRASES = [
    "",
    "",
    "Thanks for your note.",
    "as we said before,",
    "Voilà",
    "und dann",
    "see below",
    "It was late and",
]


def generate_training_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Sentences as ``text, spans``, half with one piece of personal data and half with a look-alike."""
    rng = random.Random(seed)
    rows = [
        (_generate_positive_example if i % 2 else _generate_negative_example)(rng)
        for i in range(count)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_positive_example(dice: random.Random) -> tuple[str, list[tuple]]:
    kind = dice.choice(list(_PII_TEMPLATES))
    templates, keywords = _PII_TEMPLATES[kind]
    keyword = dice.choice(keywords) if dice.random() < 0.6 else ""
    value = _fill_template(
        dice.choice(
            templates + (_CONTEXT_DEPENDENT_FORMATS.get(kind, []) if keyword else [])
        ),
        dice,
    )
    value = {"card": _with_luhn_digit, "iban": _with_iban_check_digits}.get(kind, str)(
        value
    )
    prefix = _random_prefix(keyword, dice)
    return prefix + value + _random_suffix(dice), [
        (kind, len(prefix), len(prefix + value))
    ]


def _generate_negative_example(dice: random.Random) -> tuple[str, list[tuple]]:
    keywords, templates = dice.choice(_NON_PII_TEMPLATES)
    value = _fill_template(dice.choice(templates), dice)
    if value[-1].isdigit() and value == _with_luhn_digit(value):
        return _generate_negative_example(dice)
    return (
        _random_prefix(dice.choice(keywords), dice) + value + _random_suffix(dice),
        [],
    )


def _random_prefix(keyword: str, dice: random.Random) -> str:
    return "".join(
        f"{part} " for part in (dice.choice(_FILLER_PHRASES), keyword) if part
    )


def _random_suffix(dice: random.Random) -> str:
    return f"{dice.choice(['', '', '.', ',', '!'])} {dice.choice(_FILLER_PHRASES)}"


def _fill_template(template: str, dice: random.Random) -> str:
    generators: dict[str, Callable[[], str]] = {
        "#": lambda: dice.choice(string.digits),
        "N": lambda: dice.choice("23456789"),
        "H": lambda: dice.choice("0123456789abcdef"),
        "O": lambda: str(dice.randrange(256)),
        "W": lambda: "".join(
            dice.choices(string.ascii_lowercase, k=dice.randint(3, 9))
        ),
    }
    return re.sub(
        r"[#NHW]|\bO\b", lambda placeholder: generators[placeholder[0]](), template
    )


def _with_luhn_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{number[:-1]}{-checksum % 10}"


def _with_iban_check_digits(account: str) -> str:
    numeric_iban = "".join(
        str(int(char, 36)) for char in (account[4:] + account[:4]).replace(" ", "")
    )
    return f"{account[:2]}{98 - int(numeric_iban) % 97:02}{account[4:]}"
