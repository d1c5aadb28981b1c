"""Item popularity scores and the ranked indexes built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    substring,
    try_subtract,
)

from shelfrank.functions.arrays import index_range
from shelfrank.functions.scores import ranking_order
from shelfrank.functions.times import period_index
from shelfrank.operators.catalog import active_items
from shelfrank.operators.ranks import top_n
from shelfrank.operators.skew import HotKeys, salted_join
from shelfrank.settings import (
    DAY_MS,
    GEO_CELL_LENGTH,
    HOT_LIST_SIZE,
    ITEM_COUNTS,
    POPULARITY_DAYS,
    POPULARITY_WEIGHTS,
)

POPULARITY_SCHEMA = """item_id string, exposure_cnt_7d bigint, click_cnt_7d bigint, cart_cnt_7d bigint,
                       purchase_cnt_7d bigint, score double"""

# In the geo index, items with no events yet rank above items with exposures but no engagement.
_DEFAULT_GEO_SCORE = 1.0


def _behavior_counts() -> list[Column]:
    return [
        count_if(col("behavior_type") == code).alias(name)
        for name, code in ITEM_COUNTS.items()
    ]


def _popularity_score() -> Column:
    return sum(
        col(name) * POPULARITY_WEIGHTS[code]
        for name, code in ITEM_COUNTS.items()
        if code in POPULARITY_WEIGHTS
    )


def filter_recent_events(
    log: DataFrame, as_of: int, days: int = POPULARITY_DAYS
) -> DataFrame:
    """Return events from the last ``days`` days. There is no upper bound, since client clocks may run ahead."""
    return log.filter(col("event_ms") >= as_of - days * DAY_MS)


def item_popularity(
    log: DataFrame, as_of: int, days: int = POPULARITY_DAYS
) -> DataFrame:
    """Compute recent behavior counts and their weighted ``score`` per item. ``log`` may be a stream."""
    return (
        filter_recent_events(log, as_of, days)
        .groupBy("item_id")
        .agg(*_behavior_counts())
        .withColumn("score", _popularity_score())
    )


def top_popular_items(popularity: DataFrame, n: int = HOT_LIST_SIZE) -> DataFrame:
    return top_n(popularity, ranking_order(), n)


def popularity_history(
    log: DataFrame, last_snapshot_ms: int, days: int = POPULARITY_DAYS
) -> DataFrame:
    """Compute popularity over the trailing ``days`` for each nightly ``snapshot_ms`` through ``last_snapshot_ms``.

    Events are pre-aggregated by item and day, so only the daily counts are exploded across snapshots, and
    only after the final shuffle.
    """
    day_offset = period_index(try_subtract("event_ms", lit(last_snapshot_ms)), DAY_MS)
    next_snapshot_ms = last_snapshot_ms + (day_offset + 1) * DAY_MS
    past_events = log.filter(col("event_ms") < last_snapshot_ms)
    daily_counts = past_events.groupBy(
        "item_id", next_snapshot_ms.alias("next_night")
    ).agg(*_behavior_counts())
    return (
        daily_counts.repartition("item_id")
        .withColumn("age", explode(index_range(days)))
        .withColumn("snapshot_ms", col("next_night") + col("age").cast("long") * DAY_MS)
        .filter(col("snapshot_ms") <= last_snapshot_ms)
        .groupBy("snapshot_ms", "item_id")
        .agg(*[F.sum(name).alias(name) for name in ITEM_COUNTS])
        .withColumn("score", _popularity_score())
    )


def build_tag_index(
    tags: DataFrame, popularity: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Build the tag index, scoring each tagged item by tag weight plus popularity."""
    scored = salted_join(
        tags, popularity.select("item_id", "score"), ["item_id"], "left", hot=hot
    )
    score = col("weight") + coalesce("score", lit(0.0))
    return scored.select("tag_type", "tag_value", "item_id", score.alias("score"))


def geo_cell(geohash_col: str, length: int = GEO_CELL_LENGTH) -> Column:
    return substring(geohash_col, 1, length)


def build_geo_index(
    catalog: DataFrame, popularity: DataFrame, cell_length: int = GEO_CELL_LENGTH
) -> DataFrame:
    """Build the geo index from active items that have a geohash, scored by popularity."""
    geotagged_items = active_items(catalog).dropna(subset="item_geohash")
    return geotagged_items.join(
        popularity.select("item_id", "score"), "item_id", "left"
    ).select(
        "item_id",
        "item_geohash",
        geo_cell("item_geohash", cell_length).alias("geohash_prefix"),
        "item_category",
        coalesce("score", lit(_DEFAULT_GEO_SCORE)).alias("score"),
    )
