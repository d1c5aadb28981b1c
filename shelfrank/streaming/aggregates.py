"""Non-expiring features maintained with Spark's built-in streaming aggregation.

Counts, sums and maxima do not depend on arrival order, so there is no watermark and late events are never
dropped. Spark's partial aggregation before the shuffle also mitigates skew from hot users or items.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.events import (
    OK,
    decode_for_features,
    decode_for_log,
    to_feature_events,
)
from shelfrank.operators.popularity import (
    POPULARITY_SCHEMA,
    top_popular_items,
    item_popularity,
)
from shelfrank.runtime import empty_dataframe
from shelfrank.sources.store import KeyedTable, SnapshotTable
from shelfrank.streaming.sinks import Run, observe_counts

Aggregate = Callable[[DataFrame], DataFrame]

EVENT_SCHEMA = """event_id bigint, user_id string, item_id string, behavior_type int, event_ms bigint,
                  geohash string, item_category string"""


def parse_events_with_metrics(messages: DataFrame) -> DataFrame:
    """Parse messages into valid events, reporting the valid and skipped counts as observed metrics."""
    is_valid = col("status") == OK
    decoded = decode_for_features(messages, keep=["message_id", "received_at"])
    return to_feature_events(observe_counts(decoded, ok=is_valid, skipped=~is_valid))


class UserAggregate:
    """Materializes ``aggregate(events)`` as a table, upserting the groups changed by each micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, aggregate: Aggregate, keys: Sequence[str]
    ):
        self.aggregate = aggregate
        self.table = KeyedTable(
            path, aggregate(empty_dataframe(spark, EVENT_SCHEMA)), keys
        )

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        return run.for_each_batch(
            "aggregate",
            self.aggregate(parse_events_with_metrics(messages)),
            self.table.upsert,
        )


class HotItems:
    """Maintains item popularity over the last nightly build's window, and the resulting list of top items."""

    def __init__(self, spark: SparkSession, path: str):
        self.popularity = KeyedTable(
            f"{path}/popularity", empty_dataframe(spark, POPULARITY_SCHEMA), ["item_id"]
        )
        self.hot = SnapshotTable(
            f"{path}/hot", empty_dataframe(spark, f"{POPULARITY_SCHEMA}, rank int")
        )

    def start(self, messages: DataFrame, run: Run, as_of: int) -> StreamingQuery:
        events = decode_for_log(messages).filter(col("readable"))
        return run.for_each_batch(
            "popularity", item_popularity(events, as_of), self._write
        )

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        self.popularity.upsert(updates, batch_id)
        # Scores only increase, so only the current top items and the updated items need to be ranked.
        unchanged_top_items = (
            self.hot.read().drop("rank").join(updates, "item_id", "left_anti")
        )
        self.hot.replace(top_popular_items(updates.unionByName(unchanged_top_items)))
