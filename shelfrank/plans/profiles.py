"""Batch jobs that rebuild user features from the behavior log and archived event messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.functions.scores import ranking_order
from shelfrank.operators.exposures import exclusion_lists, first_showings
from shelfrank.operators.profiles import (
    behavior_counts,
    category_preferences,
    build_item_sequences,
    last_places,
    tag_preferences,
    filter_valid_events,
    build_user_feature_records,
    with_user_last_event_time,
)
from shelfrank.operators.ranks import rank_all
from shelfrank.operators.requests import get_requesting_users
from shelfrank.operators.skew import lookup_join
from shelfrank.operators.timeline import state_lifetimes
from shelfrank.plans.inputs import read_decoded_messages, read_message_events
from shelfrank.runtime import materialize
from shelfrank.settings import DEFAULT_AS_OF
from shelfrank.sources.shop import Shop

_PREFERENCE_SCHEMA = "user_id string, tag_type string, tag_value string, score double, feature_time bigint"


def feature_event_decode(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode all event messages for the feature jobs, including the reason for each skipped message."""
    return read_decoded_messages(Shop(spark, data_dir, store_dir))


def user_counters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's event counts by behavior type and last event time over the full log."""
    return with_user_last_event_time(
        behavior_counts(
            filter_valid_events(Shop(spark, data_dir, store_dir).log.read())
        )
    )


def user_sequences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's last 50 clicked, carted and purchased items from the log, newest first."""
    return build_item_sequences(
        filter_valid_events(Shop(spark, data_dir, store_dir).log.read())
    )


def user_last_geo(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's latest location from the event messages."""
    return last_places(read_message_events(Shop(spark, data_dir, store_dir)))


def user_category_preferences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank all categories in each user's event messages by engagement score."""
    scores = materialize(
        category_preferences(read_message_events(Shop(spark, data_dir, store_dir)))
    )
    return rank_all(scores, ["user_id"], ranking_order(tie_break="item_category"))


def user_bundle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a feature record for each user with an open request: counters, sequences, location and top tags."""
    shop = Shop(spark, data_dir, store_dir)
    users = materialize(get_requesting_users(shop.source("feed_requests")))
    return build_user_feature_records(
        users,
        materialize(
            lookup_join(read_message_events(shop), users, ["user_id"], "left_semi")
        ),
    )


def user_state_lifetimes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute start and expiry times for each user's counters and sequences, treating the log as the event stream."""
    return state_lifetimes(
        filter_valid_events(Shop(spark, data_dir, store_dir).log.read()), as_of
    )


def multi_tag_preferences(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Overwrite and return the daily snapshot of user tag preferences across all tag types."""
    shop = Shop(spark, data_dir, store_dir)
    preferences = tag_preferences(shop.log.read(), shop.tags.read(), as_of).withColumn(
        "feature_time", lit(as_of)
    )
    return shop.snapshot_table("tag_preferences", _PREFERENCE_SCHEMA).replace(
        preferences
    )


def first_exposures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each item's first exposure per request, deduplicating repeats caused by scrolling back."""
    return first_showings(Shop(spark, data_dir, store_dir).log.read())


def recently_shown(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the last 1,500 distinct items shown to each user, for exclusion from their next feed."""
    return exclusion_lists(
        filter_valid_events(Shop(spark, data_dir, store_dir).log.read())
    )
