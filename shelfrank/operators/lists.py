"""Ranked lists in the serving store, including the recall cache.

An entry is ``list_kind, list_key, list_subkey, item_id, score, times_served, expires_ms``. The list keys are
``('hot', '', '')``, ``('tag', type, value)``, ``('geo', cell, '')``, ``('cache', user, '')`` and
``('candidates', user, scene)``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from shelfrank.functions.scores import ranking_order, lookup_constant
from shelfrank.operators.merges import replace_by_key
from shelfrank.operators.ranks import scale_by_max, top_n_per_key
from shelfrank.settings import (
    CACHE_MAX_SERVES,
    CACHE_SIZE,
    CACHE_TTL_MS,
    DEFAULT_SCENE,
    LIST_TTL_MS,
)

LIST_KEY = ["list_kind", "list_key", "list_subkey"]
FEED_KEY = ["user_id", "scene"]


def filter_unexpired(entries: DataFrame, as_of: int) -> DataFrame:
    return entries.filter(col("expires_ms") > as_of)


def select_hot_list(entries: DataFrame) -> DataFrame:
    is_hot_list = (
        (col("list_kind") == "hot")
        & (col("list_key") == "")
        & (col("list_subkey") == "")
    )
    return entries.filter(is_hot_list).select("item_id", "score")


def select_tag_lists(entries: DataFrame) -> DataFrame:
    return entries.filter(col("list_kind") == "tag").select(
        col("list_key").alias("tag_type"),
        col("list_subkey").alias("tag_value"),
        "item_id",
        "score",
    )


def select_geo_lists(entries: DataFrame) -> DataFrame:
    geo_entries = entries.filter(
        (col("list_kind") == "geo") & (col("list_subkey") == "")
    )
    return geo_entries.select(
        col("list_key").alias("geohash_prefix"), "item_id", "score"
    )


def select_cache_lists(entries: DataFrame) -> DataFrame:
    cache_entries = entries.filter(
        (col("list_kind") == "cache") & (col("list_subkey") == "")
    )
    return cache_entries.select(
        col("list_key").alias("user_id"),
        "item_id",
        "score",
        "times_served",
        "expires_ms",
    )


def select_candidate_lists(entries: DataFrame) -> DataFrame:
    return entries.filter(col("list_kind") == "candidates").select(
        col("list_key").alias("user_id"),
        col("list_subkey").alias("scene"),
        "item_id",
        "score",
    )


def with_list_key(
    df: DataFrame, kind: str, key_col: str | None = None, subkey_col: str | None = None
) -> DataFrame:
    """Add the ``LIST_KEY`` columns from the literal ``kind`` and the columns ``key_col`` and ``subkey_col``."""
    key_exprs = [
        lit(kind),
        *[col(name) if name else lit("") for name in (key_col, subkey_col)],
    ]
    return df.withColumns(dict(zip(LIST_KEY, key_exprs)))


def build_list_entries(
    df: DataFrame, as_of: int, ttl_ms: int = LIST_TTL_MS
) -> DataFrame:
    """Convert scored rows from :func:`with_list_key` to entries that expire ``ttl_ms`` after ``as_of``."""
    return df.withColumns(
        {
            "times_served": lit(None).cast("int"),
            "expires_ms": lit(as_of + ttl_ms).cast("long"),
        }
    )


def upsert_lists(
    existing: DataFrame,
    incoming: DataFrame,
    as_of: int,
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Fully replace existing lists with incoming ones. Other lists are marked ``carried`` and kept until expiry."""
    unexpired = filter_unexpired(existing, as_of).withColumn("carried", lit(True))
    return replace_by_key(
        unexpired,
        build_list_entries(incoming, as_of).withColumn("carried", lit(False)),
        LIST_KEY,
        affected_keys,
    )


def top_entries_per_list(entries: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top ``limits[kind]`` entries of each list, with ``rank`` and ``scaled_score``."""
    top_entries = top_n_per_key(
        entries.filter(col("list_kind").isin(*limits)),
        LIST_KEY,
        ranking_order(),
        max(limits.values()),
    )
    return top_entries.filter(
        col("rank") <= lookup_constant(col("list_kind"), limits)
    ).withColumn("scaled_score", scale_by_max(LIST_KEY))


def evict_exposed_items(cache: DataFrame, exposures: DataFrame) -> DataFrame:
    """Remove the items that each user has already been shown in any request."""
    join_keys = ["user_id", "item_id"]
    return cache.join(exposures.select(*join_keys).distinct(), join_keys, "left_anti")


def count_serves(cache: DataFrame, requests: DataFrame) -> DataFrame:
    """Increment ``times_served`` once per request for the entries recall reads: each user's top ``CACHE_SIZE``."""
    request_counts = requests.groupBy("user_id").agg(count("*").alias("serves"))
    top_entries = top_n_per_key(cache, ["user_id"], ranking_order(), CACHE_SIZE)
    serve_counts = top_entries.join(request_counts, "user_id").select(
        "user_id", "item_id", "serves"
    )
    updated_count = (coalesce("times_served", lit(0)) + col("serves")).cast("int")
    joined = cache.join(serve_counts, ["user_id", "item_id"], "left")
    return joined.withColumn(
        "times_served", coalesce(updated_count, "times_served")
    ).drop("serves")


def refill_cache(
    cache: DataFrame, candidates: DataFrame, exposures: DataFrame, as_of: int
) -> DataFrame:
    """Return each user's top unseen items from their cache and home feed, dropping those that hit the serve limit.

    A cached item keeps its score, expiry and serve count even if it was recommended again.
    """
    home_candidates = candidates.filter(
        col("scene") == DEFAULT_SCENE
    ).withColumnRenamed("score", "offered_score")
    merged = cache.join(home_candidates, ["user_id", "item_id"], "full").select(
        "user_id",
        "item_id",
        coalesce("score", "offered_score").alias("score"),
        coalesce("times_served", lit(0)).alias("times_served"),
        coalesce("expires_ms", lit(as_of + CACHE_TTL_MS)).alias("expires_ms"),
    )
    eligible = evict_exposed_items(
        merged.filter(col("times_served") < CACHE_MAX_SERVES), exposures
    )
    return top_n_per_key(eligible, ["user_id"], ranking_order(), CACHE_SIZE)
