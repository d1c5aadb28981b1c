"""Shared job inputs derived from a shop's tables."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from shelfrank.models.model import Model, ModelStore, import_model
from shelfrank.operators.events import decode_for_features, to_feature_events
from shelfrank.operators.lists import (
    select_cache_lists,
    select_candidate_lists,
    select_hot_list,
    filter_unexpired,
)
from shelfrank.operators.requests import normalize_requests
from shelfrank.runtime import materialize, ensure_scan_parallelism
from shelfrank.settings import SECOND_MS, SHOP_TIME_ZONE
from shelfrank.sources.shop import Shop


def read_decoded_messages(shop: Shop) -> DataFrame:
    return decode_for_features(
        ensure_scan_parallelism(shop.source("track_messages"), "message_id")
    )


def read_message_events(shop: Shop) -> DataFrame:
    return to_feature_events(read_decoded_messages(shop))


def read_open_requests(shop: Shop) -> DataFrame:
    return materialize(normalize_requests(shop.source("feed_requests")))


def read_live_hot_list(shop: Shop, as_of: int) -> DataFrame:
    return select_hot_list(filter_unexpired(shop.lists("hot").read(), as_of))


def read_live_caches(shop: Shop, as_of: int) -> DataFrame:
    return select_cache_lists(filter_unexpired(shop.lists("cache").read(), as_of))


def live_candidates(shop: Shop, as_of: int) -> DataFrame:
    return select_candidate_lists(
        filter_unexpired(shop.lists("candidates").read(), as_of)
    )


def read_candidate_pairs(shop: Shop, as_of: int) -> DataFrame:
    """Return the distinct user-item pairs across all unexpired candidate lists."""
    return materialize(
        live_candidates(shop, as_of).select("user_id", "item_id").distinct()
    )


def get_model_store(shop: Shop) -> ModelStore:
    return ModelStore(shop.spark, shop.path("models"))


def load_model(shop: Shop, network: str, version: str | None) -> Model:
    """Load a model from the model store, or from the ``model_weights`` table if ``version`` is None."""
    if version is None:
        return import_model(shop.source("model_weights"), network)
    return get_model_store(shop).load(version, network)


def format_model_version(as_of: int, variant: str | None = None) -> str:
    """The name for a model trained at ``as_of``, such as ``20250616_0000``."""
    timestamp = datetime.fromtimestamp(
        as_of / SECOND_MS, ZoneInfo(SHOP_TIME_ZONE)
    ).strftime("%Y%m%d_%H%M")
    return f"{timestamp}_{variant}" if variant else timestamp
