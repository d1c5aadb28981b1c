"""Geohash decoding and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    conv,
    cos,
    floor,
    least,
    length,
    lit,
    lpad,
    radians,
    regexp_replace,
    rpad,
    sin,
    sqrt,
    translate,
)

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_GEOHASH_LENGTH = 12
EARTH_RADIUS_KM = 6371.0

_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"
_AXIS_BITS = 5 * MAX_GEOHASH_LENGTH // 2


def is_geohash(text: Column) -> Column:
    return text.rlike(rf"\A[{GEOHASH_ALPHABET}]{{1,{MAX_GEOHASH_LENGTH}}}\z")


def geohash_center(geohash: Column) -> dict[str, Column]:
    """Decode a valid geohash to the ``lat`` and ``lon`` of its cell center, in radians.

    A geohash interleaves longitude and latitude bits, each of which halves the remaining range.
    """
    digits = rpad(
        translate(geohash, GEOHASH_ALPHABET, _BASE32_DIGITS), MAX_GEOHASH_LENGTH, "0"
    )
    bits = lpad(conv(digits, 32, 2), 2 * _AXIS_BITS, "0")
    bits_per_axis = length(geohash) * 2.5

    def decode_axis(
        bit_pattern: str, precision_bits: Column, range_degrees: float
    ) -> Column:
        lower_bound = (
            conv(regexp_replace(bits, bit_pattern, "$1"), 2, 10).cast("long")
            / 2**_AXIS_BITS
        )
        return radians(
            (lower_bound + F.pow(0.5, precision_bits + 1) - 0.5) * range_degrees
        )

    return {
        "lat": decode_axis(".(.)", floor(bits_per_axis), 180.0),
        "lon": decode_axis("(.).", ceil(bits_per_axis), 360.0),
    }


def to_unit_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_length(distance_km: Column) -> Column:
    """Convert a great-circle distance on Earth to a chord length on the unit sphere."""
    return 2 * sin(least(distance_km / EARTH_RADIUS_KM, lit(math.pi)) / 2)


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    sin_half_dlat = sin((other_lat - lat) / 2)
    sin_half_dlon = sin((other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(lat) * cos(other_lat) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
