"""Structured Streaming jobs.

Each job reads a source table as a stream and incrementally updates tables in the store. By default it stops
after processing all available data and returns the stored result; with ``continuous`` it keeps running on a
30-second trigger. When restarted with the same store, it resumes from its checkpoint without applying any
update twice.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.events import OK, decode_for_features, parse_forwarded_messages
from shelfrank.operators.ingest import as_next_events
from shelfrank.operators.profiles import (
    behavior_counts,
    category_preferences,
    last_places,
    with_user_last_event_time,
)
from shelfrank.plans.inputs import live_candidates
from shelfrank.runtime import ensure_scan_parallelism
from shelfrank.settings import DEFAULT_AS_OF, EXPOSURE
from shelfrank.sources.kafka import Topic
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import find_paths
from shelfrank.streaming.aggregates import Aggregate, HotItems, UserAggregate
from shelfrank.streaming.collector import Collector, LogWriter
from shelfrank.streaming.exposure_sets import ExposureSets
from shelfrank.streaming.login_watch import LoginMonitor
from shelfrank.streaming.sinks import Run, await_all
from shelfrank.streaming.user_state import UserFeatures, UserSequences


class _StreamingJob:
    """A streaming job with a dedicated store directory for its output tables and checkpoints."""

    def __init__(self, name: str, shop: Shop, continuous: bool = False):
        self.shop = shop
        self.tables = shop.path(f"streams/{name}/tables")
        self.run = Run(shop.path(f"streams/{name}/progress"), continuous)

    def log_writer(self) -> LogWriter:
        return LogWriter(self.shop.spark, f"{self.tables}/log")

    def user_features(
        self, as_of: int, max_delay_ms: int | None = None
    ) -> UserFeatures:
        return UserFeatures(
            self.shop.spark,
            f"{self.tables}/features",
            self.run.clock(as_of),
            max_delay_ms,
        )

    def messages(self) -> DataFrame:
        """Return the consumers' input stream: the Kafka topic if configured, otherwise the tracking posts."""
        topic = Topic.configured(self.shop.spark)
        return topic.read(self.shop.spark) if topic else self.posts()

    def start_collector(self, collector: Collector) -> list[StreamingQuery]:
        """Start the collector and return its active queries. Unless continuous, await it and return an empty list."""
        query = collector.start(self.posts(), self.run)
        if self.run.continuous:
            return [query]
        await_all(query)
        return []

    def posts(self) -> DataFrame:
        return ensure_scan_parallelism(
            self.shop.source_stream("track_messages"),
            "message_id",
            like=self.shop.source("track_messages"),
        )

    def keep_aggregate(self, aggregate: Aggregate, keys: Sequence[str]) -> DataFrame:
        user_aggregate = UserAggregate(self.shop.spark, self.tables, aggregate, keys)
        await_all(user_aggregate.start(self.messages(), self.run))
        return user_aggregate.table.read()


def stream_collect_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Validate, enrich and forward tracking posts. Return each post's ``accepted`` flag and forwarded fields."""
    job = _StreamingJob("collector", Shop(spark, data_dir, store_dir), continuous)
    collector = Collector(spark, job.tables)
    queries = job.start_collector(collector)
    if topic := Topic.configured(spark):
        queries.append(collector.relay(topic, job.run))
    await_all(*queries)
    forwarded = parse_forwarded_messages(collector.forwarded()).withColumn(
        "accepted", lit(True)
    )
    return (
        collector.quarantined()
        .select("message_id", "accepted")
        .unionByName(forwarded, allowMissingColumns=True)
    )


def stream_behavior_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Append every event message that is a JSON object to a log, filling missing fields with defaults."""
    job = _StreamingJob("behavior_log", Shop(spark, data_dir, store_dir), continuous)
    writer = job.log_writer()
    await_all(writer.start(job.messages(), job.run))
    return writer.log.read()


def stream_user_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    continuous: bool = False,
    max_delay_ms: int | None = None,
) -> DataFrame:
    """Maintain each user's online features. Each feature group has an idle TTL of 7 days (30 for purchases).

    By default all late events are accepted. ``max_delay_ms`` sets the allowed lateness so that expired state
    can be evicted; events that exceed it are counted and quarantined.
    """
    job = _StreamingJob("user_state", Shop(spark, data_dir, store_dir), continuous)
    features = job.user_features(as_of, max_delay_ms)
    await_all(*features.start(job.messages(), job.run))
    return features.table.read().drop("last_writes")


def stream_event_path(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    continuous: bool = False,
    max_delay_ms: int | None = None,
) -> DataFrame:
    """Run the collector and its two consumers (log and user features), then reconcile event counts per user.

    Each consumer has its own checkpoint, so one can be stopped or lag without blocking the other.
    """
    job = _StreamingJob("event_path", Shop(spark, data_dir, store_dir), continuous)
    collector = Collector(spark, f"{job.tables}/forwarded")
    writer = job.log_writer()
    features = job.user_features(as_of, max_delay_ms)

    queries = job.start_collector(collector)
    queries.append(writer.start(collector.forwarded_stream(), job.run))
    await_all(*queries, *features.start(collector.forwarded_stream(), job.run))
    return _reconcile_event_counts(
        collector.forwarded(), writer.log.read(), features.table.read()
    )


def stream_user_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain each user's event count per behavior type and latest event time."""
    job = _StreamingJob("user_counters", Shop(spark, data_dir, store_dir), continuous)
    return with_user_last_event_time(
        job.keep_aggregate(behavior_counts, ["user_id", "behavior_type"])
    )


def stream_user_sequences(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain each user's last 50 clicked, carted and purchased items. Late events are merged by event time."""
    job = _StreamingJob("user_sequences", Shop(spark, data_dir, store_dir), continuous)
    sequences = UserSequences(spark, job.tables)
    await_all(sequences.start(job.messages(), job.run))
    return sequences.table.read()


def stream_last_geo(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain each user's latest reported location. A late event never overwrites a newer location."""
    return _StreamingJob(
        "last_geo", Shop(spark, data_dir, store_dir), continuous
    ).keep_aggregate(last_places, ["user_id"])


def stream_category_preferences(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain each user's preference score per category."""
    job = _StreamingJob(
        "category_preferences", Shop(spark, data_dir, store_dir), continuous
    )
    return job.keep_aggregate(category_preferences, ["user_id", "item_category"])


def stream_hot_items(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    continuous: bool = False,
) -> DataFrame:
    """Maintain item popularity and the hot list between nightly builds. Each ``as_of`` runs as a separate job."""
    job = _StreamingJob(
        f"hot_items/{as_of}", Shop(spark, data_dir, store_dir), continuous
    )
    hot_items = HotItems(spark, job.tables)
    await_all(hot_items.start(job.messages(), job.run, as_of))
    return hot_items.hot.read()


def stream_exposure_completion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    continuous: bool = False,
) -> DataFrame:
    """Count the items exposed for each recent request and flag exhausted feeds."""
    job = _StreamingJob("exposures", Shop(spark, data_dir, store_dir), continuous)
    exposure_sets = ExposureSets(
        spark, job.tables, job.run.clock(as_of), partial(live_candidates, job.shop)
    )
    await_all(exposure_sets.start(job.shop.source_stream("behavior_log"), job.run))
    return exposure_sets.table.read()


def stream_login_lockouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain IP address and username lockouts as login attempts arrive, with no limit on lateness."""
    job = _StreamingJob("login_lockouts", Shop(spark, data_dir, store_dir), continuous)
    monitor = LoginMonitor(spark, job.tables)
    await_all(monitor.start(job.shop.source_stream("login_log"), job.run))
    return monitor.table.read()


def streamed_events_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    event_path: bool = False,
) -> DataFrame:
    """Append events streamed since the last run to the log that batch jobs read, assigning event IDs.

    The source is ``stream_behavior_log``, or ``stream_event_path`` if ``event_path`` is set. Returns all events
    merged from that source so far. Without a ``store_dir``, the stream is first run over all available data.
    """
    shop = Shop(spark, data_dir, store_dir)
    if shop.is_scratch:
        (stream_event_path if event_path else stream_behavior_log)(
            spark, data_dir, shop.store_dir
        )
    stream_log = (
        _start_job("event_path" if event_path else "behavior_log", shop)
        .log_writer()
        .log
    )
    merged_log = shop.log.part("event_path" if event_path else "stream")
    # Each merged batch uses the ID of the last micro-batch it contains.
    last_merged_id = max(merged_log.numbers(), default=-1)
    if pending_ids := [
        batch_id for batch_id in stream_log.numbers() if batch_id > last_merged_id
    ]:
        merged_log.append(
            as_next_events(
                stream_log.batches(*pending_ids), "message_id", shop.log.read(), as_of
            ),
            pending_ids[-1],
        )
    return merged_log.read()


def read_live_user_features(
    shop: Shop, as_of: int, event_path: bool = False
) -> DataFrame:
    """Read features unexpired at ``as_of`` from ``stream_user_state``, or ``stream_event_path`` if ``event_path``."""
    return (
        _start_job("event_path" if event_path else "user_state", shop)
        .user_features(as_of)
        .table.read()
    )


def _start_job(name: str, shop: Shop) -> _StreamingJob:
    job = _StreamingJob(name, shop)
    if not find_paths(shop.spark, job.run.progress_dir):
        raise FileNotFoundError(
            f"the stream {name} has never run with the store {shop.store_dir}"
        )
    return job


def _reconcile_event_counts(
    forwarded: DataFrame, log: DataFrame, features: DataFrame
) -> DataFrame:
    is_valid = col("status") == OK
    decoded = decode_for_features(
        forwarded.withColumnRenamed("value", "body"), keep=["key"]
    )
    forwarded_counts = decoded.groupBy(col("key").alias("user_id")).agg(
        F.count("*").alias("forwarded"),
        count_if(is_valid).alias("featured"),
        count_if(~is_valid).alias("skipped"),
    )
    logged_counts = log.groupBy("user_id").agg(
        F.count("*").alias("logged"),
        count_if(col("behavior_type") == EXPOSURE).alias("logged_exposures"),
    )
    live_events = F.aggregate(
        "behavior_counts.event_count",
        lit(0).cast("long"),
        lambda total, count: total + count,
    )
    live_counts = features.select("user_id", live_events.alias("live_events"))
    counts = (
        forwarded_counts.join(logged_counts, "user_id", "left")
        .join(live_counts, "user_id", "left")
        .fillna(0)
    )
    return counts.select(
        "user_id",
        "forwarded",
        "logged",
        "logged_exposures",
        "featured",
        "skipped",
        "live_events",
    )
