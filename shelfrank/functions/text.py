"""Strict string parsing. Spark's casts trim whitespace and accept more formats than the feeds allow."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    contains,
    lit,
    regexp_replace,
    substring_index,
    when,
)


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null. Other strings are returned untrimmed."""
    return when(text.rlike(r"(?U)\S"), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def as_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional sign. Return null for any other format or an out-of-range value."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast(data_type))


def whole_part(text: Column) -> Column:
    """Truncate a number in decimal or scientific notation to a long. Return null if it is invalid or overflows."""
    from_decimal = substring_index(text, ".", 1).try_cast("long")
    from_scientific = text.try_cast("double").try_cast("long")
    return when(text.rlike(r"\A[+-]?\d++(\.\d++)?\z"), from_decimal).when(
        text.rlike(r"\A[+-]?\d++(\.\d++)?[eE][+-]?\d++\z"), from_scientific
    )


def contains_normalized(text: Column, keyword: str) -> Column:
    """Check whether ``text`` contains the literal ``keyword``, ignoring case and accents."""
    return contains(collate(text, "UNICODE_CI_AI"), lit(keyword))
