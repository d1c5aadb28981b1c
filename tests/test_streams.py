"""Streaming tests across micro-batches, restarts and failed writes, using synthetic messages and logins."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC
from pathlib import Path

import pytest

from shelfrank.plans import streams, streams_sql
from shelfrank.plans.inputs import live_candidates
from shelfrank.settings import DAY_MS, HOUR_MS
from shelfrank.sources.kafka import SERVERS, TOPIC, Topic, records_to_messages
from shelfrank.sources.schemas import SOURCE_SCHEMAS
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import AppendTable
from shelfrank.streaming import sinks
from shelfrank.streaming.collector import Collector, LogWriter
from shelfrank.streaming.exposure_sets import ExposureSets
from shelfrank.streaming.sinks import Run, await_all
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples
from tests.shops import (
    NOW,
    at,
    awkward_tables,
    make_dataframe,
    make_serving_list,
    post,
    write_tables,
)

STREAM_JOBS = [name for name in vars(streams) if name.startswith("stream_")]


def delete_last_commits(store: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written but before it commits."""
    for commits_dir in store.glob("streams/**/progress/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each selected job on two out-of-order input splits with a crash in between; return futures by job name."""

    def run_job(name: str, work_dir: Path) -> list[dict]:
        job = getattr(streams, name)
        tables = awkward_tables()
        for split in range(2):
            delete_last_commits(work_dir / "store")
            data = write_tables(
                work_dir / "data",
                **{table: rows[split::2] for table, rows in tables.items()},
            )
            result = job(spark, data, str(work_dir / "store"))
        return collect_rows(result)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_after_late_data_and_crash(
    interrupted_runs, awkward_data, name
):
    assert_same_rows(
        interrupted_runs[name].result(),
        run_sql(awkward_data, getattr(streams_sql, name.upper())),
    )


def test_collector_preserves_extra_fields_and_quarantines_invalid_messages(
    spark, shop_with, store
):
    payload = '{"userId":1.50,"itemId":"","behaviorType":"x","scene":null,"clientIp":"forged","extra":{"a":[true]}}'
    data = shop_with(track_messages=[{"body": payload}, {"body": '{"userId":"u"}'}])
    collector = Collector(spark, f"{store}/forwarded")
    counts = await_all(
        collector.start(
            Shop(spark, data).source_stream("track_messages"), Run(f"{store}/progress")
        )
    )
    assert counts == {"forwarded": 1, "quarantined": 1}
    assert collect_sorted_tuples(collector.quarantined(), "value") == [
        ('{"userId":"u"}',)
    ]
    ((key, value),) = collect_sorted_tuples(collector.forwarded(), "key", "value")
    added_fields = {
        "scene": "home",
        "timestamp": NOW,
        "clientIp": "192.0.2.1",
        "userAgent": "",
    }
    assert (
        key == "1.50"
        and json.loads(value) == json.loads(payload) | added_fields
        and "forged" not in value
    )


def test_failed_write_is_retried_and_events_are_merged_exactly_once(
    spark, shop_with, store, monkeypatch
):
    data = shop_with(
        track_messages=[post("u", "a", 1, NOW), {"body": "ping"}],
        behavior_log=[{"event_id": 1}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        streams.stream_behavior_log(spark, data, store)
    for item in "bc":
        streams.stream_behavior_log(
            spark, shop_with(track_messages=[post("u", item, 1, NOW)]), store
        )
        streams.streamed_events_merge(spark, data, store)
    streams.streamed_events_merge(spark, data, store)
    assert [
        item
        for _, item in collect_sorted_tuples(
            Shop(spark, data, store).log.read(), "event_id", "item_id"
        )
    ] == list("iabc")
    assert collect_sorted_tuples(
        LogWriter(spark, f"{store}/streams/behavior_log/tables/log").dropped.read()
    ) == [(2, "ping")]


def test_consumers_process_new_collector_output_in_continuous_mode(
    spark, shop_with, store, monkeypatch
):
    def send_message_and_stop(*queries):
        shop_with(track_messages=[post("u", "b", 0, 4 * NOW)])
        for query in queries:
            query.processAllAvailable()
            query.stop()

    monkeypatch.setattr(sinks, "FLUSH_INTERVAL", "200 milliseconds")
    monkeypatch.setattr(streams, "await_all", send_message_and_stop)
    data = shop_with(track_messages=[post("u", "a", 1, 0), {"body": "ping"}])
    assert collect_sorted_tuples(
        streams.stream_event_path(spark, data, store, continuous=True)
    ) == [("u", 2, 2, 1, 2, 0, 1)]


def test_late_event_restores_expired_state_until_ttl_elapses(spark, shop_with, store):
    def add_clicks(*days: int) -> str:
        return shop_with(
            track_messages=[
                post("u", str(day), 1, NOW + (day - 21) * DAY_MS) for day in days
            ]
        )

    assert collect_sorted_tuples(
        streams.stream_user_state(spark, add_clicks(0, 6, 12, 20), store), "click_seq"
    ) == [(["20"],)]
    data = add_clicks(15)
    assert collect_sorted_tuples(
        streams.stream_user_state(spark, data, store), "click_seq"
    ) == [(["20", "15", "12", "6", "0"],)]
    assert streams.read_live_user_features(
        Shop(spark, data, store), NOW + 6 * DAY_MS
    ).isEmpty()


def test_max_delay_enables_state_eviction_for_idle_users(spark, shop_with, store):
    events = [
        ("gone", NOW - 60 * DAY_MS),
        ("here", NOW - 60 * DAY_MS),
        ("here", NOW - 1),
        ("wrong clock", 2**63 - 1),
    ]
    data = shop_with(
        track_messages=[
            post(user, "i", 1, ms) | {"received_at": at(min(ms, NOW))}
            for user, ms in events
        ]
    )
    features = streams.stream_user_state(spark, data, store, max_delay_ms=3 * DAY_MS)
    assert collect_sorted_tuples(features, "user_id", "click_seq") == [
        ("here", ["i"]),
        ("wrong clock", ["i"]),
    ]
    state = spark.read.format("statestore").load(
        f"{store}/streams/user_state/progress/features"
    )
    assert collect_sorted_tuples(state, "key.user_id") == [("here",), ("wrong clock",)]


def test_events_exceeding_max_delay_are_counted_and_quarantined(
    spark, shop_with, store
):
    streams.stream_user_state(
        spark,
        shop_with(track_messages=[post("u", "a", 1, NOW)]),
        store,
        max_delay_ms=HOUR_MS,
    )
    backlog_message = post("u", "prompt", 1, NOW - DAY_MS) | {
        "received_at": at(NOW - DAY_MS)
    }
    data = shop_with(
        track_messages=[post("u", "late", 1, NOW - DAY_MS), backlog_message]
    )
    features = streams.stream_user_state(spark, data, store, max_delay_ms=HOUR_MS)
    assert collect_sorted_tuples(features, "click_seq") == [(["a", "prompt"],)]
    late_events = spark.read.parquet(
        f"{store}/streams/user_state/tables/features_too_late/*"
    )
    assert collect_sorted_tuples(late_events, "item_id") == [("late",)]
    assert collect_sorted_tuples(
        spark.read.json(f"{store}/streams/user_state/progress/too_late-counts")
    ) == [(0, 0), (1, 1)]


def test_counts_include_batches_beyond_recent_progress_limit(
    spark, shop_with, store, configure
):
    configure("spark.sql.streaming.numRecentProgressUpdates", 2)
    for _ in range(5):
        data = shop_with(track_messages=[post("u", "a", 1, NOW)])
    reader = spark.readStream.schema(SOURCE_SCHEMAS["track_messages"]).option(
        "maxFilesPerTrigger", 1
    )
    query = Collector(spark, f"{store}/out").start(
        reader.parquet(f"{data}/track_messages.parquet"), Run(store)
    )
    assert await_all(query) == {"forwarded": 5}


def test_exposure_table_flags_exhausted_feeds_and_drops_expired_sets(
    spark, shop_with, store, monkeypatch
):
    def process_exposure(request_id: str, item_id: str) -> list[tuple]:
        shop_with(
            behavior_log=[
                {
                    "behavior_type": 0,
                    "request_id": request_id,
                    "item_id": item_id,
                    "event_ms": now,
                }
            ]
        )
        query.processAllAvailable()
        return collect_sorted_tuples(
            exposure_sets.table.as_stored(),
            "request_id",
            "exposed_count",
            "all_exposed",
        )

    monkeypatch.setattr(sinks, "FLUSH_INTERVAL", "200 milliseconds")
    now, shop = NOW, Shop(
        spark,
        shop_with(serving_lists=make_serving_list("candidates", "u", "home", "a", "b")),
    )
    exposure_sets = ExposureSets(
        spark, store, lambda: now, lambda _: live_candidates(shop, NOW)
    )
    query = exposure_sets.start(
        shop.source_stream("behavior_log"), Run(f"{store}/progress", continuous=True)
    )
    try:
        assert process_exposure("r", "a") == [("r", 1, False)]
        assert process_exposure("r", "b") == [("r", 2, True)]
        now += DAY_MS
        assert process_exposure("next", "a") == [("next", 1, False)]
    finally:
        query.stop()


def test_each_exposure_refreshes_exposure_set_ttl(spark, shop_with, store):
    def ingest_and_count_exposures(*steps: int) -> int:
        exposure = {"behavior_type": 0, "request_id": "r"}
        data = shop_with(
            behavior_log=[
                exposure | {"item_id": str(n), "event_ms": NOW - 20 * n * HOUR_MS}
                for n in steps
            ]
        )
        return (
            streams.stream_exposure_completion(spark, data, store).first().exposed_count
        )

    assert ingest_and_count_exposures(0, *range(2, 12)) == 1
    assert ingest_and_count_exposures(1) == 12


def test_only_long_lived_exposure_sets_replay_full_history(
    spark, shop_with, monkeypatch
):
    def replay_spy(exposure_sets: ExposureSets, history, affected_keys):
        replayed_keys.append(collect_sorted_tuples(affected_keys, "request_id"))
        return original_replay(exposure_sets, history, affected_keys)

    original_replay = ExposureSets._replay
    replayed_keys = []
    monkeypatch.setattr(ExposureSets, "_replay", replay_spy)
    events = [
        {"behavior_type": 0, "request_id": "old", "event_ms": NOW - 20 * step * HOUR_MS}
        for step in range(12)
    ]
    streams.stream_exposure_completion(
        spark, shop_with(behavior_log=[*events, events[0] | {"request_id": "new"}])
    )
    assert replayed_keys == [[("new",), ("old",)], [("old",)]]


def test_late_login_attempts_trigger_and_retract_lockouts(spark, shop_with, store):
    def ingest_and_get_lockout_starts(
        seconds: list[int], success: int = 0
    ) -> list[int]:
        data = shop_with(
            login_log=[
                {"created_at": at(1000 * second), "success": success}
                for second in seconds
            ]
        )
        lockouts = collect_rows(streams.stream_login_lockouts(spark, data, store))
        return sorted(lockout["locked_from_ms"] // 1000 for lockout in lockouts)

    assert ingest_and_get_lockout_starts([0, 1, 2, 3, 4, 5000, 5001, 5002, 5003]) == [4]
    assert ingest_and_get_lockout_starts([5899]) == [4, 5899]
    assert ingest_and_get_lockout_starts([5100], success=1) == [4]


def test_late_login_attempts_read_only_affected_day_partitions(
    spark, shop_with, store, monkeypatch
):
    def ingest_and_get_lockout_starts(seconds: list[int]) -> list[int]:
        data = shop_with(
            login_log=[
                {"created_at": at(1000 * second), "success": 0} for second in seconds
            ]
        )
        lockouts = collect_rows(streams.stream_login_lockouts(spark, data, store))
        return sorted(lockout["locked_from_ms"] // 1000 for lockout in lockouts)

    scanned_days = set()
    original_read_days = AppendTable.read_days
    monkeypatch.setattr(
        AppendTable,
        "read_days",
        lambda table, days: scanned_days.update(days)
        or original_read_days(table, days),
    )
    day1, day5, day9 = (day * DAY_MS // 1000 for day in (1, 5, 9))
    below_threshold = [day1 + 5000 + second for second in range(4)]
    window_to_shift = [day5 + second for second in (-500, 100, 200, 300, 350)]
    window_from_pruned_day = [day9 + second for second in (-100, 1, 2, 3, 4)]
    assert ingest_and_get_lockout_starts(
        below_threshold + window_to_shift + window_from_pruned_day
    ) == [day5 + 350, day9 + 4]
    assert ingest_and_get_lockout_starts([day1 + 5004, day5 - 1000, day9 + 40_000]) == [
        day1 + 5004,
        day9 + 4,
    ]
    assert scanned_days == {1, 4, 5, 9}


def test_converts_kafka_records_to_messages(spark):
    sent_at = at(NOW).replace(tzinfo=UTC)
    records = make_dataframe(
        spark,
        [(0, 2, sent_at, b"{}"), (1, 0, sent_at, None)],
        "offset bigint, partition int, timestamp timestamp, value binary",
    )
    assert collect_sorted_tuples(records_to_messages(records)) == [
        (2, at(NOW), "{}"),
        (65536, at(NOW), None),
    ]


def test_collector_output_reaches_consumers_through_configured_topic(
    spark, shop_with, store, configure, monkeypatch
):
    """Use a Parquet directory as a fake Kafka broker."""

    def fake_writer(topic: Topic, forwarded):
        return forwarded.writeStream.format("parquet").option(
            "path", f"{store}/{topic.name}"
        )

    def fake_read(topic: Topic, session):
        records = session.readStream.schema(Collector.SCHEMA).parquet(
            f"{store}/{topic.name}"
        )
        return records.withColumnRenamed("value", "body")

    monkeypatch.setattr(Topic, "writer", fake_writer)
    monkeypatch.setattr(Topic, "read", fake_read)
    configure(SERVERS, "broker.example:9092")
    configure(TOPIC, "events")
    data = shop_with(track_messages=[post("u", "a", 1, NOW), {"body": "{}"}])
    streams.stream_collect_events(spark, data, store)
    assert collect_sorted_tuples(
        streams.stream_behavior_log(spark, data, store), "item_id", "scene"
    ) == [("a", "home")]
