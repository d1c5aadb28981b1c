"""Model features: current values, point-in-time values for past events, and encoded model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    isnotnull,
    raise_error,
    split,
    when,
)

from shelfrank.models.features import (
    ITEM_CATEGORICAL,
    ITEM_CONTINUOUS,
    SETTINGS_SCHEMA,
    USER_CATEGORICAL,
    USER_CONTINUOUS,
    FeatureSettings,
    as_item_features,
    as_user_features,
    encode_items,
    encode_pairs,
    encode_users,
    fit_moments,
)
from shelfrank.models.model import import_scaling
from shelfrank.operators.merges import last_per_key
from shelfrank.operators.popularity import item_popularity, popularity_history
from shelfrank.operators.profiles import (
    build_item_sequences,
    count_recent_behaviors,
    tag_preferences,
    filter_valid_events,
    with_cross_features,
)
from shelfrank.operators.samples import (
    EVENT_COLUMNS,
    label_exposures,
    filter_positives,
    filter_training_window,
)
from shelfrank.operators.skew import salted_join
from shelfrank.operators.timeline import (
    with_earlier_sequences,
    with_latest_earlier,
    with_rolling_counts,
)
from shelfrank.plans.inputs import read_candidate_pairs
from shelfrank.plans.samples import trainable_samples
from shelfrank.runtime import materialize, ensure_scan_parallelism
from shelfrank.settings import (
    CROSS_FEATURES,
    DAY_MS,
    DEFAULT_AS_OF,
    TRAINING_DAYS,
    USER_COUNTS,
)
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import SnapshotTable


def rolling_user_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each event, count the user's clicks, cart adds and purchases in the preceding hour, day or week."""
    log = Shop(spark, data_dir, store_dir).log.read()
    return with_rolling_counts(log.select("event_id", "user_id", "event_ms"), log)


def point_in_time_item_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Join each event to its item's counts from the latest nightly popularity snapshot before the event."""
    log = Shop(spark, data_dir, store_dir).log.read()
    return with_latest_earlier(
        log.select("event_id", "item_id", "event_ms"),
        _build_item_feature_history(log, as_of),
        ["item_id"],
    )


def point_in_time_sequences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each positive event, return the last 20 items its user had clicked, added to cart and bought before it."""
    events = filter_positives(
        filter_valid_events(Shop(spark, data_dir, store_dir).log.read())
    )
    return with_earlier_sequences(events.select(*EVENT_COLUMNS), events)


def cross_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """For each stored candidate, return the user's affinity for the item's category, brand and price bucket."""
    shop = Shop(spark, data_dir, store_dir)
    return _build_cross_features(shop, read_candidate_pairs(shop, as_of), as_of).select(
        "user_id", "item_id", *CROSS_FEATURES.values()
    )


def normalizer_fit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit each count feature's mean and standard deviation, and save them to ``feature_settings`` for the encoders."""
    shop = Shop(spark, data_dir, store_dir)
    user_moments = fit_moments(
        as_user_features(rolling_user_counts(spark, data_dir, store_dir)),
        USER_CONTINUOUS,
    )
    moments = materialize(
        user_moments.union(
            fit_moments(_build_item_count_features(shop, as_of), ITEM_CONTINUOUS)
        )
    )
    _feature_settings_table(shop).replace(
        FeatureSettings().scaled_by(moments).to_table(spark)
    )
    name_parts = split("feature", "_", 2)
    return moments.select(
        name_parts[0].alias("side"),
        name_parts[1].alias("feature"),
        "value_count",
        "mean",
        "std",
    )


def user_model_inputs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    fitted: bool = False,
) -> DataFrame:
    """Encode all known users, with scaling from ``normalizer_fit`` if ``fitted``, else from ``model_weights``."""
    shop = Shop(spark, data_dir, store_dir)
    settings = _load_scaling_settings(shop, fitted)
    sequences = build_item_sequences(
        filter_valid_events(shop.log.read()), settings.sequence_length
    )
    return encode_users(
        _build_user_features(shop, as_of).join(sequences, "user_id", "left"), settings
    )


def item_model_inputs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    fitted: bool = False,
) -> DataFrame:
    """Encode all catalog items, with scaling from ``normalizer_fit`` if ``fitted``, else from ``model_weights``."""
    shop = Shop(spark, data_dir, store_dir)
    items = shop.catalog.read().join(
        _build_item_count_features(shop, as_of), "item_id", "left"
    )
    return encode_items(items, _load_scaling_settings(shop, fitted))


def training_examples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode the stored ranking samples as model inputs, enriched with user profiles and item attributes."""
    shop = Shop(spark, data_dir, store_dir)
    samples = trainable_samples(shop, "ranking").select(
        "event_id", "label", "cvr_label", "user_id", "item_id"
    )
    encoded = encode_pairs(
        with_attributes(shop, ensure_scan_parallelism(samples, "event_id")),
        FeatureSettings(),
    )
    return encoded.select(*samples.columns, "user_cat", "item_cat", "dense_values")


def ranking_training_set(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    days: int = TRAINING_DAYS,
) -> DataFrame:
    """Write and return the logged exposures of the last ``days`` days, with labels and point-in-time counts."""
    return write_ranking_training_set(Shop(spark, data_dir, store_dir), as_of, days)


def write_ranking_training_set(
    shop: Shop, as_of: int, days: int = TRAINING_DAYS
) -> DataFrame:
    log = shop.log.read().filter(col("event_ms") < as_of)
    exposures = materialize(filter_training_window(label_exposures(log), as_of, days))
    max_window_ms = max(window_ms for _, window_ms in USER_COUNTS.values())
    with_user_counts = with_rolling_counts(
        exposures, log.filter(col("event_ms") >= as_of - days * DAY_MS - max_window_ms)
    )
    item_history = as_item_features(_build_item_feature_history(log, as_of))
    enriched = with_latest_earlier(
        materialize(as_user_features(with_user_counts)), item_history, ["item_id"]
    )

    leakage_error = raise_error(
        format_string("the features of event %d do not predate its label", "event_id")
    )
    validated_counts = when(
        col("feature_time") < col("event_ms"), array(*ITEM_CONTINUOUS)
    ).otherwise(leakage_error)
    training_set = enriched.select(
        *exposures.columns,
        array(*USER_CONTINUOUS).alias("user_counts"),
        when(isnotnull("feature_time"), validated_counts).alias("item_counts"),
    )
    return shop.overwrite_folder("ranking_training_set", training_set)


def with_attributes(shop: Shop, pairs: DataFrame) -> DataFrame:
    """Add the categorical features from accounts and catalog. Guests and unknown items get nulls."""
    with_profiles = salted_join(
        pairs, shop.accounts.read().select(*USER_CATEGORICAL), ["user_id"], "left"
    )
    return with_item_attributes(shop, with_profiles, keys_like=pairs)


def with_item_attributes(
    shop: Shop, df: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    return salted_join(
        df,
        shop.catalog.read().select(*ITEM_CATEGORICAL),
        ["item_id"],
        "left",
        keys_like=keys_like,
    )


def with_features_as_of(shop: Shop, pairs: DataFrame, as_of: int) -> DataFrame:
    """Add the profile, attributes and counts that the training set would have for an exposure at ``as_of``.

    ``pairs`` is read several times. ``feature_time`` is the timestamp of the item's latest snapshot, if any.
    """
    snapshots = _build_item_feature_history(shop.log.read(), as_of).filter(
        col("feature_time") < as_of
    )
    counts = as_item_features(last_per_key(snapshots, ["item_id"], ["feature_time"]))
    item_features = (
        shop.catalog.read().select(*ITEM_CATEGORICAL).join(counts, "item_id", "full")
    )
    with_user_features = salted_join(
        pairs, _build_user_features(shop, as_of), ["user_id"], "left"
    ).fillna(0, USER_CONTINUOUS)
    return salted_join(
        with_user_features, item_features, ["item_id"], "left", keys_like=pairs
    )


def build_candidate_features(shop: Shop, as_of: int) -> DataFrame:
    """Return the stored candidates with one column per ranker feature. Only catalog items have counts."""
    pairs = read_candidate_pairs(shop, as_of)
    item_counts = _build_item_count_features(shop, as_of).join(
        shop.catalog.read(), "item_id", "left_semi"
    )
    pair_features = _build_cross_features(shop, pairs, as_of)
    with_user_features = salted_join(
        pair_features,
        _build_user_features(shop, as_of),
        ["user_id"],
        "left",
        keys_like=pairs,
    )
    return salted_join(
        with_user_features, item_counts, ["item_id"], "left", keys_like=pairs
    )


def _build_user_features(shop: Shop, as_of: int) -> DataFrame:
    """Return the profile and recent behavior counts for every user with an account or a logged event."""
    profiles = shop.accounts.read().select(*USER_CATEGORICAL)
    counts = as_user_features(count_recent_behaviors(shop.log.read(), as_of))
    return profiles.join(counts, "user_id", "full").fillna(0, USER_CONTINUOUS)


def _build_item_count_features(shop: Shop, as_of: int) -> DataFrame:
    return as_item_features(
        item_popularity(shop.recent_log(as_of), as_of).drop("score")
    )


def _build_cross_features(shop: Shop, pairs: DataFrame, as_of: int) -> DataFrame:
    tags = shop.tags.read().filter(col("tag_type").isin(*CROSS_FEATURES))
    preferences = tag_preferences(
        shop.log.read(), tags, as_of, pairs.select("user_id").distinct()
    )
    return with_cross_features(
        materialize(with_item_attributes(shop, pairs)), materialize(preferences)
    )


def _build_item_feature_history(log: DataFrame, as_of: int) -> DataFrame:
    return materialize(
        popularity_history(log, as_of)
        .withColumnRenamed("snapshot_ms", "feature_time")
        .drop("score")
    )


def _feature_settings_table(shop: Shop) -> SnapshotTable:
    return shop.snapshot_table("feature_settings", SETTINGS_SCHEMA)


def _load_scaling_settings(shop: Shop, fitted: bool) -> FeatureSettings:
    if fitted:
        return FeatureSettings.from_table(_feature_settings_table(shop).read())
    return import_scaling(shop.source("model_weights"))
