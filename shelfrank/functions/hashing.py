"""Feature hashing and deterministic pseudorandom values.

Random values come from hashing a seed and the row's key columns, never from ``rand``. They are therefore
stable across row orderings, partitionings and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfrank.settings import UNKNOWN_TOKEN

_MAX_VOCABULARY_SIZE = 2**31
_DIGEST_DIGITS = 32
_DIGITS_PER_LONG = 15


def vocabulary_index(
    value: Column, size: int, unknown_token: str = UNKNOWN_TOKEN
) -> Column:
    """Return 0 for null, empty and unknown values, otherwise 1 + (MD5 of the string modulo ``size - 1``)."""
    return _digest_to_index(_digest(value, unknown_token), size)


def vocabulary_indexes(
    values: Column, size: int, unknown_token: str = UNKNOWN_TOKEN
) -> Column:
    """Apply :func:`vocabulary_index` to each element of an array."""
    digests = transform(values, lambda value: _digest(value, unknown_token))
    return transform(digests, lambda digest: _digest_to_index(digest, size))


def _digest(value: Column, unknown_token: str) -> Column:
    text = value.cast("string")
    return md5(when(~text.isin("", unknown_token), text))


def _digest_to_index(digest: Column, size: int) -> Column:
    """Map a hex digest to a vocabulary index.

    No Spark numeric type holds 128 bits, so the modulo is computed in chunks, each weighted by its place value.
    """
    if size > _MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"a vocabulary holds at most {_MAX_VOCABULARY_SIZE} entries, not {size}"
        )
    modulus = max(1, size - 1)
    total = lit(0)
    for start in range(0, _DIGEST_DIGITS, _DIGITS_PER_LONG):
        end = min(start + _DIGITS_PER_LONG, _DIGEST_DIGITS)
        chunk = conv(substring(digest, start + 1, end - start), 16, 10).cast("long")
        total = (
            total + chunk % modulus * pow(16, _DIGEST_DIGITS - end, modulus) % modulus
        )
    return coalesce(total % modulus + 1, lit(0))


def seeded_hash(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit value per key. Values in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def uniform(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) per key."""
    return shiftrightunsigned(seeded_hash(namespace, seed, *keys), 11) / float(2**53)


def seeded_randint(
    bound: Column | int, namespace: str, seed: int, *keys: Column | str
) -> Column:
    """Return a pseudorandom integer in [0, bound) per key."""
    return pmod(seeded_hash(namespace, seed, *keys), lit(bound))
