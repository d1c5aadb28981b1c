"""Defaults, channel flags and size limits for recommendation requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, coalesce, col, greatest, lit

from shelfrank.functions.arrays import coalesce_empty_array
from shelfrank.operators.lists import FEED_KEY
from shelfrank.operators.merges import last_per_key
from shelfrank.runtime import repartition_by_keys
from shelfrank.settings import (
    DEFAULT_LIST_SIZE,
    DEFAULT_RADIUS_KM,
    DEFAULT_SCENE,
    DEFAULT_TAG_DIMENSIONS,
    DEFAULT_TRIGGER,
    MAX_LIST_SIZE,
    PAGE_SIZE,
)

SWITCHABLE_CHANNELS = ("vector", "lbs", "tag")
# Requests with the same values in these columns share candidates and scores.
AUDIENCE_KEY = ["user_id", *[f"enable_{channel}" for channel in SWITCHABLE_CHANNELS]]


def normalize_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, flatten their options into columns and fill in defaults."""
    defaults = {
        "scene": DEFAULT_SCENE,
        "trigger_type": DEFAULT_TRIGGER,
        "recall_size": DEFAULT_LIST_SIZE,
        "page_size": PAGE_SIZE,
        "recall_options.max_km": DEFAULT_RADIUS_KM,
        "recall_options.tag_dimensions": list(DEFAULT_TAG_DIMENSIONS),
        **{f"recall_options.enable_{channel}": True for channel in SWITCHABLE_CHANNELS},
    }
    return (
        repartition_by_keys(raw_requests, "request_id")
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            "user_id",
            "requested_at",
            array_compact(coalesce_empty_array("exclude_item_ids")).alias("excluded"),
            greatest("page_cursor", lit(0)).alias("page_cursor"),
            *[
                coalesce(path, lit(value)).alias(path.split(".")[-1])
                for path, value in defaults.items()
            ],
        )
    )


def is_channel_enabled(channel: str) -> Column:
    """Return whether a request has the given recall channel enabled."""
    return col(f"enable_{channel}") if channel in SWITCHABLE_CHANNELS else lit(True)


def get_requesting_users(requests: DataFrame, channel: str | None = None) -> DataFrame:
    """Return the distinct requesting users, optionally only those with ``channel`` enabled."""
    return (
        (requests.filter(is_channel_enabled(channel)) if channel else requests)
        .select("user_id")
        .distinct()
    )


def has_valid_size() -> Column:
    return col("recall_size").between(1, MAX_LIST_SIZE)


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request ID per user and scene. That request determines the stored list."""
    order_by = ["requested_at", "request_id"]
    return last_per_key(requests.select(*FEED_KEY, *order_by), FEED_KEY, order_by).drop(
        "requested_at"
    )
