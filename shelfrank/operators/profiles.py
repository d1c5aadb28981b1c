"""User profile features derived from events: counters, sequences, location and preferences.

``events`` has ``event_id, user_id, item_id, behavior_type, event_ms`` and, where needed, ``geohash`` and
``item_category``. Recency is determined by ``event_ms``, then ``event_id``, never by arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.arrays import collect_ordered_list, coalesce_empty_array
from shelfrank.functions.scores import ranking_order, lookup_constant
from shelfrank.operators.ranks import top_n_per_key
from shelfrank.operators.skew import salted_join
from shelfrank.runtime import materialize
from shelfrank.settings import (
    CROSS_FEATURES,
    MODEL_SEQUENCE_LENGTH,
    PREFERENCE_WEIGHTS,
    SEQUENCES,
    STORED_SEQUENCE_LENGTH,
    TAGS_PER_USER,
    USER_COUNTS,
)


def filter_valid_events(log: DataFrame) -> DataFrame:
    """Return the log rows valid for features: non-empty user and item IDs and a non-negative behavior code."""
    return log.filter(
        (col("user_id") != "") & (col("item_id") != "") & (col("behavior_type") >= 0)
    )


def behavior_counts(events: DataFrame) -> DataFrame:
    """Compute ``event_count`` and ``last_event_ms`` per user and behavior. ``events`` may be a stream."""
    return events.groupBy("user_id", "behavior_type").agg(
        count("*").alias("event_count"), F.max("event_ms").alias("last_event_ms")
    )


def with_user_last_event_time(counts: DataFrame) -> DataFrame:
    """Replace ``last_event_ms`` from :func:`behavior_counts` with the user's maximum across all behaviors."""
    return counts.withColumn(
        "last_event_ms", F.max("last_event_ms").over(Window.partitionBy("user_id"))
    )


def count_recent_behaviors(log: DataFrame, as_of: int) -> DataFrame:
    """Compute behavior counts for every user in the log, each over ``[as_of - lookback_ms, as_of)``."""
    behavior = col("behavior_type")
    event_ms = col("event_ms")
    counts = [
        count_if(
            (behavior == code) & event_ms.between(as_of - lookback_ms, as_of - 1)
        ).alias(name)
        for name, (code, lookback_ms) in USER_COUNTS.items()
    ]
    return log.groupBy("user_id").agg(*counts)


def build_item_sequences(
    events: DataFrame, max_length: int = STORED_SEQUENCE_LENGTH
) -> DataFrame:
    """Collect each user's latest clicked, carted and purchased items, newest first, keeping duplicates."""
    behavior = col("behavior_type")
    latest = top_n_per_key(
        events.filter(behavior.isin(*SEQUENCES.values())),
        ["user_id", "behavior_type"],
        [desc("event_ms"), desc("event_id")],
        max_length,
    )
    return latest.groupBy("user_id").agg(
        *[
            collect_ordered_list("rank", "item_id", behavior == code).alias(name)
            for name, code in SEQUENCES.items()
        ]
    )


def _latest_location() -> Column:
    return F.max(
        when(isnotnull("geohash"), struct("event_ms", "event_id", "geohash"))
    ).alias("latest")


def last_places(events: DataFrame) -> DataFrame:
    """Return each user's latest geohash as ``last_geo``, with its event time. ``events`` may be a stream."""
    latest = events.dropna(subset="geohash").groupBy("user_id").agg(_latest_location())
    return latest.select(
        "user_id", col("latest.geohash").alias("last_geo"), "latest.event_ms"
    )


def _preference_score() -> Column:
    return F.sum(lookup_constant(col("behavior_type"), PREFERENCE_WEIGHTS)).alias(
        "score"
    )


def _filter_engagements(events: DataFrame) -> DataFrame:
    return events.filter(col("behavior_type").isin(*PREFERENCE_WEIGHTS))


def category_preferences(events: DataFrame) -> DataFrame:
    """Score each user's preference for the item categories in their events. ``events`` may be a stream."""
    return (
        _filter_engagements(events)
        .dropna(subset="item_category")
        .groupBy("user_id", "item_category")
        .agg(_preference_score())
    )


def categories_as_tags(preferences: DataFrame) -> DataFrame:
    tag_type = lit("item_category").alias("tag_type")
    return preferences.select(
        "user_id", tag_type, col("item_category").alias("tag_value"), "score"
    )


def tag_preferences(
    log: DataFrame, tags: DataFrame, as_of: int, users: DataFrame | None = None
) -> DataFrame:
    """Score each user's tag preferences from item engagements before ``as_of``, optionally only for ``users``."""
    engagements = _filter_engagements(log).filter(
        (col("user_id") != "") & (col("event_ms") < as_of)
    )
    item_scores = engagements.groupBy("user_id", "item_id").agg(_preference_score())
    if users is not None:
        item_scores = salted_join(
            item_scores, users, ["user_id"], "left_semi", keys_like=engagements
        )
    tagged = salted_join(item_scores, tags, ["item_id"], keys_like=engagements)
    return tagged.groupBy("user_id", "tag_type", "tag_value").agg(
        F.sum("score").alias("score")
    )


def top_tag_preferences(preferences: DataFrame, n: int = TAGS_PER_USER) -> DataFrame:
    """Return each user's top ``n`` tag preferences, with ``rank``."""
    order = [
        *ranking_order(tie_break=concat_ws(":", "tag_type", "tag_value")),
        desc("tag_type"),
    ]
    return top_n_per_key(preferences, ["user_id"], order, n)


def compute_locations_and_preferences(
    events: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`last_places` and :func:`category_preferences` for ``users`` in one pass over ``events``."""
    summary = events.groupBy("user_id", "item_category").agg(
        _latest_location(), _preference_score()
    )
    summary = materialize(summary.join(users, "user_id"))
    return (
        last_places(summary.select("user_id", "latest.*")),
        summary.drop("latest").dropna(),
    )


def with_cross_features(pairs: DataFrame, preferences: DataFrame) -> DataFrame:
    """Add each user-item pair's category, brand and price bucket preference scores, defaulting to 0.

    ``pairs`` must already have those three attributes. Both inputs are read once per attribute.
    """
    enriched = pairs
    for attribute, feature in CROSS_FEATURES.items():
        scores = preferences.filter(col("tag_type") == attribute).select(
            "user_id", col("tag_value").alias(attribute), col("score").alias(feature)
        )
        enriched = salted_join(
            enriched, scores, ["user_id", attribute], "left", keys_like=pairs
        )
    return enriched.fillna(0.0, list(CROSS_FEATURES.values()))


def build_user_feature_records(
    users: DataFrame, events: DataFrame, sequence_length: int = MODEL_SEQUENCE_LENGTH
) -> DataFrame:
    """Build the online feature record for each user in ``users``. Features without events are empty or null."""
    counts = (
        behavior_counts(events)
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("behavior_type", "event_count"))).alias(
                "behavior_counts"
            ),
            F.max("last_event_ms").alias("last_event_ms"),
        )
    )
    top_tags = (
        top_tag_preferences(categories_as_tags(category_preferences(events)))
        .groupBy("user_id")
        .agg(
            collect_ordered_list(
                "rank", struct("tag_type", "tag_value", "score")
            ).alias("top_tags")
        )
    )
    for features in (
        counts,
        build_item_sequences(events, sequence_length),
        last_places(events),
        top_tags,
    ):
        users = users.join(features, "user_id", "left")

    def fill_null_array(name: str) -> Column:
        return coalesce_empty_array(name).alias(name)

    return users.select(
        "user_id",
        fill_null_array("behavior_counts"),
        "last_event_ms",
        *map(fill_null_array, SEQUENCES),
        "last_geo",
        fill_null_array("top_tags")
    )
