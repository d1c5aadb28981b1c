"""Labeling, negative sampling and downsampling for training. All randomness is a seeded hash of the event ID."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    struct,
    try_subtract,
    when,
)

from shelfrank.functions.arrays import index_range
from shelfrank.functions.hashing import seeded_randint, seeded_hash, uniform
from shelfrank.functions.scores import ranking_order
from shelfrank.operators.exposures import EXPOSURE_KEY, within_requests
from shelfrank.operators.ranks import top_n_distributed, position, rank_all, top_n
from shelfrank.operators.skew import with_running_aggregates, salted_join
from shelfrank.runtime import materialize, repartition_by_keys
from shelfrank.settings import (
    BATCH_SIZE,
    CLICKED_BEHAVIORS,
    DAY_MS,
    EXPOSURE,
    NEGATIVE_POOL_SIZE,
    POSITIVE_BEHAVIORS,
    PURCHASE,
    TRAINING_DAYS,
    UNKNOWN_TOKEN,
    UNKNOWN_USER_RATE,
)

RECALL_SEED = 7
RANKING_SEED = 11
SAMPLING_SEED = 42
EVENT_COLUMNS = ["event_id", "user_id", "item_id", "event_ms"]

_MAX_POOL_SIZE = 1_000_000
_BATCHES_PER_LANE = 16


def filter_positives(events: DataFrame) -> DataFrame:
    return events.filter(col("behavior_type").isin(*POSITIVE_BEHAVIORS))


def filter_training_window(
    events: DataFrame, as_of: int, days: int = TRAINING_DAYS
) -> DataFrame:
    """Return the events in ``[as_of - days, as_of)``."""
    return events.filter(
        (col("event_ms") >= as_of - days * DAY_MS) & (col("event_ms") < as_of)
    )


def with_feature_time(samples: DataFrame) -> DataFrame:
    """Add ``feature_time``, the inclusive cutoff for a sample's point-in-time features."""
    return samples.withColumn("feature_time", try_subtract("event_ms", lit(1)))


def with_purchase_label(events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Add ``cvr_label``: 1 if the user purchased the item at any time in ``event_log``, otherwise 0."""
    join_keys = ["user_id", "item_id"]
    purchases = (
        event_log.filter(col("behavior_type") == PURCHASE).select(*join_keys).distinct()
    )
    return salted_join(
        events, purchases.withColumn("cvr_label", lit(1)), join_keys, "left"
    ).fillna(0, ["cvr_label"])


def build_negative_pool(events: DataFrame, n: int = NEGATIVE_POOL_SIZE) -> DataFrame:
    """Build the negative sampling pool from the ``n`` items with the most events, numbered by ``rank``."""
    if n > _MAX_POOL_SIZE:
        raise ValueError(
            f"the pool is broadcast and holds at most {_MAX_POOL_SIZE} items"
        )
    counts = events.groupBy("item_id").agg(count("*").alias("event_count"))
    return top_n(
        counts.filter(col("event_count") >= _nth_highest_count(counts, n)),
        ranking_order("event_count"),
        n,
    )


def _nth_highest_count(counts: DataFrame, n: int) -> Column:
    """Return the ``n``-th highest ``event_count``, or 0. Filtering on it avoids shuffling ``n`` rows per task."""
    histogram = (
        counts.groupBy("event_count").count().orderBy(desc("event_count")).limit(n)
    )
    cumulative = histogram.withColumn(
        "items", F.sum("count").over(Window.orderBy(desc("event_count")))
    )
    return (
        cumulative.filter(col("items") >= n)
        .agg(coalesce(F.max("event_count"), lit(0)))
        .scalar()
    )


def _replicate_samples(samples: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Repeat each sample ``ratio`` times, indexed by ``draw_no``. The fractional part is the probability of an extra copy."""
    if ratio < 0:
        raise ValueError("the negative ratio cannot be below 0")
    draws = samples.withColumn(
        "draw_no", explode(index_range(max(1, math.ceil(ratio))))
    )
    return draws.filter(
        uniform("negative ratio", seed, "event_id") < ratio - col("draw_no")
    )


def _with_pool_item(draws: DataFrame, pool: DataFrame) -> DataFrame:
    return (
        draws.drop("item_id")
        .join(broadcast(pool.select("rank", "item_id")), "rank")
        .drop("rank")
    )


def sample_random_negatives(
    samples: DataFrame, pool: DataFrame, ratio: float, seed: int
) -> DataFrame:
    """Copy the samples, replacing each item with one drawn uniformly from :func:`build_negative_pool`."""
    rank = (
        seeded_randint(max(1, pool.count()), "negative", seed, "event_id", "draw_no")
        + 1
    )
    return _with_pool_item(
        _replicate_samples(samples, ratio, seed).withColumn("rank", rank), pool
    ).select(*samples.columns)


def sample_uniform_negatives(
    samples: DataFrame, items: DataFrame, seed: int
) -> DataFrame:
    """Copy the samples, replacing each item with one drawn uniformly from ``items``, which can be any size."""
    indexed_items = materialize(
        rank_all(items.select("item_id"), [], ["item_id"], data_type="long")
    )
    rank = (
        seeded_randint(max(1, indexed_items.count()), "negative", seed, "event_id") + 1
    )
    return salted_join(
        samples.drop("item_id").withColumn("rank", rank), indexed_items, ["rank"]
    ).select(*samples.columns)


def _with_random_negatives(
    events: DataFrame,
    label_cols: Sequence[str],
    pool: DataFrame,
    ratio: float,
    seed: int,
) -> DataFrame:
    positive_cols = {
        "label": lit(1),
        "event_item_id": col("item_id"),
        "draw_no": lit(0),
    }
    positives = with_feature_time(events.withColumns(positive_cols))
    negatives = sample_random_negatives(positives, pool, ratio, seed).withColumns(
        dict.fromkeys(label_cols, lit(0))
    )
    return positives.unionByName(negatives)


def build_recall_samples(
    events: DataFrame, pool: DataFrame, ratio: float = 1.0
) -> DataFrame:
    """Retrieval samples: every sign of interest with ``label`` 1, and random negatives."""
    return _with_random_negatives(
        filter_positives(events).select(*EVENT_COLUMNS),
        ["label"],
        pool,
        ratio,
        RECALL_SEED,
    )


def build_ranking_samples(
    events: DataFrame, pool: DataFrame, ratio: float = 1.0
) -> DataFrame:
    """Ranking samples: clicks and purchases with ``label`` 1 and ``cvr_label``, and random negatives."""
    clicks = events.filter(col("behavior_type").isin(*CLICKED_BEHAVIORS)).select(
        *EVENT_COLUMNS
    )
    return _with_random_negatives(
        with_purchase_label(clicks, events),
        ["label", "cvr_label"],
        pool,
        ratio,
        RANKING_SEED,
    )


def sample_unseen_negatives(
    events: DataFrame, pool: DataFrame, ratio: float = 1.0, seed: int = RANKING_SEED
) -> DataFrame:
    """Copy the events, replacing each item with a pool item that the user has no events for.

    This avoids rejection sampling, so no draw is lost even if a user has seen nearly the whole pool. Each
    draw picks an index (``place``) into the user's unseen items. Its pool rank is that index plus the number
    of seen items before it, computed with a running sum over the draws and seen items.
    """
    pool_events = events.join(broadcast(pool.select("item_id", "rank")), "item_id")
    seen_items = materialize(pool_events.select("user_id", "rank").distinct())
    seen_counts = seen_items.groupBy("user_id").agg(count("*").alias("touched"))

    unseen_count = pool.count() - coalesce("touched", lit(0))
    eligible_events = salted_join(events, seen_counts, ["user_id"], "left").filter(
        unseen_count > 0
    )
    unseen_index = (
        seeded_randint(unseen_count, "untouched negative", seed, "event_id", "draw_no")
        + 1
    )
    draws = _replicate_samples(eligible_events, ratio, seed).select(
        *events.columns, unseen_index.alias("place"), lit(0).alias("skipped")
    )

    # The window is bounded: each user has at most one row per pool item.
    next_unseen_index = col("rank") - position(["user_id"], ["rank"]) + 1
    skip_markers = seen_items.select(
        "user_id", next_unseen_index.alias("place"), lit(1).alias("skipped")
    )
    order_by = ["place", asc_nulls_first("event_id")]
    merged = with_running_aggregates(
        draws.unionByName(skip_markers, allowMissingColumns=True),
        ["user_id"],
        order_by,
        sums=["skipped"],
        keys_like=events,
    )
    ranked = merged.dropna(subset="event_id").withColumn(
        "rank", col("place") + col("skipped")
    )
    return _with_pool_item(ranked, pool).select(*events.columns)


def shuffled_batches(
    events: DataFrame, size: int = BATCH_SIZE, seed: int = RECALL_SEED
) -> DataFrame:
    """Assign a random ``batch_id``, with at most ``size`` events per batch.

    Events are hashed into buckets (``lane``), and each bucket is split into a few batches. This avoids a
    global sort, and only the last batch in a bucket can be partial.
    """
    num_buckets = max(1, events.count() // (size * _BATCHES_PER_LANE))
    bucketed = repartition_by_keys(
        events.withColumn(
            "lane", seeded_randint(num_buckets, "batch lane", seed, "event_id")
        ),
        "lane",
    )
    row_index = (
        position(["lane"], [seeded_hash("batch order", seed, "event_id"), "event_id"])
        - 1
    )
    return bucketed.withColumn(
        "batch_id", floor(row_index / size) * num_buckets + col("lane")
    )


def with_batch_negatives(batched: DataFrame) -> DataFrame:
    """Add ``negative_item_ids``, the other distinct items in the batch, to the output of :func:`shuffled_batches`."""
    batch_items = collect_set("item_id").over(Window.partitionBy("lane", "batch_id"))
    return batched.withColumn(
        "negative_item_ids", array_remove(batch_items, col("item_id"))
    ).drop("lane")


def label_exposures(events: DataFrame) -> DataFrame:
    """Label each item's first exposure in a request with whether it was clicked or purchased in that request."""
    behavior = col("behavior_type")
    outcomes = (
        within_requests(events)
        .filter(behavior.isin(EXPOSURE, *CLICKED_BEHAVIORS))
        .groupBy(*EXPOSURE_KEY)
        .agg(
            F.min(when(behavior == EXPOSURE, struct("event_ms", "event_id"))).alias(
                "first"
            ),
            F.max((behavior != EXPOSURE).cast("int")).alias("ctr_label"),
            F.max((behavior == PURCHASE).cast("int")).alias("cvr_label"),
        )
    )
    return outcomes.dropna(subset="first").select(
        "first.event_id", *EXPOSURE_KEY, "first.event_ms", "ctr_label", "cvr_label"
    )


def aggregate_user_item_outcomes(events: DataFrame) -> DataFrame:
    """Compute ``shown``, ``engaged`` and ``clicked`` counts and a ``bought`` flag per user and item."""
    behavior = col("behavior_type")
    return (
        events.filter(behavior.isin(EXPOSURE, *POSITIVE_BEHAVIORS))
        .groupBy("user_id", "item_id")
        .agg(
            count_if(behavior == EXPOSURE).alias("shown"),
            count_if(behavior != EXPOSURE).alias("engaged"),
            count_if(behavior.isin(*CLICKED_BEHAVIORS)).alias("clicked"),
            bool_or(behavior == PURCHASE).alias("bought"),
        )
    )


def mask_users(
    events: DataFrame, rate: float = UNKNOWN_USER_RATE, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Add ``masked`` and ``model_user_id``, which is the unknown token for a random fraction of events."""
    flagged = events.withColumn(
        "masked", uniform("unknown user", seed, "event_id") < rate
    )
    return flagged.withColumn(
        "model_user_id", when(col("masked"), UNKNOWN_TOKEN).otherwise(col("user_id"))
    )


def downsample_events(
    events: DataFrame, max_rows: int, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Return a uniform sample of ``max_rows`` events, or all events if they are within that limit.

    Keeps the events with the lowest random values. Pre-filtering at ten standard deviations above the
    expected cutoff leaves only slightly more than ``max_rows`` rows to sort.
    """
    total_rows = events.count()
    if total_rows <= max_rows:
        return events
    random_value = uniform("row cap", seed, "event_id")
    prefiltered = events.filter(
        random_value < (max_rows + 10 * math.sqrt(max_rows) + 50) / total_rows
    )
    return top_n_distributed(prefiltered, [random_value, "event_id"], max_rows)


def enforce_time_split(
    samples: DataFrame, enabled: bool = True
) -> tuple[DataFrame, int]:
    """Return the samples whose ``feature_time`` is before their ``event_ms``, and the number of dropped rows.

    Samples with a null feature time are also dropped. A DataFrame missing either column is returned unchanged.
    """
    if not enabled or not {"feature_time", "event_ms"} <= set(samples.columns):
        return samples, 0
    is_before_event = col("feature_time") < col("event_ms")
    return (
        samples.filter(is_before_event),
        samples.filter(~is_before_event.eqNullSafe(True)).count(),
    )
