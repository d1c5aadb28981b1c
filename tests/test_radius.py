import math
import random

from shelfrank.functions.geo import GEOHASH_ALPHABET
from shelfrank.operators.radius import top_items_within_radius
from tests.by_hand import with_ranks
from tests.compare import assert_same_rows
from tests.shops import make_dataframe

# Geohash cells around latitude/longitude (0, 0), on both sides of the antimeridian, and at the North Pole.
AREAS = ["s000", "kpbp", "7zzz", "ebpb", "xbpb", "8000", "zzzz", "bpbp"]


def geohash_to_unit_vector(geohash: str) -> tuple[float, float, float]:
    bits = "".join(f"{GEOHASH_ALPHABET.index(char):05b}" for char in geohash)
    lon, lat = (
        ((int(part, 2) + 0.5) / 2 ** len(part) - 0.5) * math.pi
        for part in (bits[::2], bits[1::2])
    )
    return (
        math.cos(lat) * math.cos(2 * lon),
        math.cos(lat) * math.sin(2 * lon),
        math.sin(lat),
    )


def test_radius_search_matches_brute_force(spark):
    rng = random.Random(4)

    def generate_geohash() -> str:
        full_geohash = rng.choice(AREAS) + "".join(rng.choices(GEOHASH_ALPHABET, k=8))
        return (
            "s00001"
            if rng.random() < 0.3
            else full_geohash[: rng.choice([2, 5, 6, 7, 12])]
        )

    items = [
        (str(i), generate_geohash(), float(rng.randrange(20))) for i in range(1500)
    ]
    queries = sorted(
        {
            (generate_geohash(), rng.choice([0.0, 3.0, 12.0, 40.0, 15_000.0, 1e9]))
            for _ in range(150)
        }
    )
    within_radius = [
        {
            "geohash": query_geohash,
            "max_km": int(max_km),
            "item_id": item_id,
            "distance_km": distance,
            "score": score,
        }
        for query_geohash, max_km in queries
        for item_id, item_geohash, score in items
        if (
            distance := 2
            * 6371
            * math.asin(
                min(
                    1,
                    math.dist(
                        geohash_to_unit_vector(query_geohash),
                        geohash_to_unit_vector(item_geohash),
                    )
                    / 2,
                )
            )
        )
        <= max_km
    ]
    expected = [
        row
        for row in with_ranks(within_radius, ["geohash", "max_km"], "score")
        if row["rank"] <= 4
    ]

    actual_df = top_items_within_radius(
        make_dataframe(
            spark,
            [*queries, ("S000", 1e9), ("s000", -1.0)],
            "geohash string, max_km double",
        ),
        make_dataframe(
            spark,
            [*items, ("invalid", "s00a", 99.0)],
            "item_id string, item_geohash string, score double",
        ),
        n=4,
    )
    assert_same_rows(
        actual_df.withColumn("max_km", actual_df.max_km.cast("long")), expected, 1e-7
    )
