"""Per-user online features in Spark's state store, each with its own idle timeout.

Expiry is based on event time, and events may arrive arbitrarily late. A late event can even bridge an idle
gap and restore expired state. The store therefore holds a summary of every lifetime, not just the latest:
its first and last update times, and either its most recent values or its totals per member. Summaries can
be merged in any order, so each task pre-aggregates its events before the shuffle, which reduces a hot user
to one row per task.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    get,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank.functions.arrays import coalesce_empty_array
from shelfrank.functions.scores import lookup_constant
from shelfrank.functions.times import epoch_ms
from shelfrank.operators.events import decode_for_features, to_feature_events
from shelfrank.runtime import empty_dataframe
from shelfrank.settings import (
    MAX_TIMESTAMP_MS,
    PREFERENCE_WEIGHTS,
    SEQUENCES,
    STATE_IDLE_MS,
)
from shelfrank.sources.store import AppendTable, KeyedTable
from shelfrank.streaming.aggregates import EVENT_SCHEMA, parse_events_with_metrics
from shelfrank.streaming.sinks import Run, observe_counts
from shelfrank.streaming.summaries import (
    ENTRIES_SCHEMA,
    NO_IDLE_TIMEOUT_MS,
    STATES,
    Entries,
    summarize,
)

# Number of state updates a task buffers before it aggregates and emits them.
_MAX_BUFFERED_UPDATES = 200_000
_CURRENT_STATE_COLUMNS = ["state", "last_ms", "member", "amount"]
_CURRENT_STATE_SCHEMA = """user_id string, state array<bigint>, last_ms array<bigint>, member array<string>,
                     amount array<double>"""


def _build_state_updates(events: DataFrame, states: Iterable[str]) -> DataFrame:
    """Explode each event into one :class:`Entries` row for each of the ``states`` that it updates."""

    def build_update(
        state: Column | int, member_column: str, amount: Column | float = 1.0
    ) -> Column:
        member = col(member_column).cast("string")
        return struct(
            lit(state).cast("long").alias("state"),
            member.alias("member"),
            lit(amount).alias("amount"),
        )

    behavior = col("behavior_type")
    updates = array(
        build_update(STATES.index("counters"), "behavior_type"),
        build_update(
            lookup_constant(
                behavior, {code: STATES.index(name) for name, code in SEQUENCES.items()}
            ),
            "item_id",
        ),
        build_update(STATES.index("last_geo"), "geohash"),
        build_update(
            STATES.index("category_scores"),
            "item_category",
            lookup_constant(behavior, PREFERENCE_WEIGHTS),
        ),
    )
    return (
        events.select("user_id", "received_at", "event_id", "event_ms", inline(updates))
        .where(
            col("state").isin(*map(STATES.index, states))
            & isnotnull("member")
            & isnotnull("amount")
        )
        .withColumns({"first_ms": col("event_ms"), "last_ms": col("event_ms")})
        .select(
            "user_id",
            epoch_ms(col("received_at")).alias("received_ms"),
            *Entries._fields,
        )
    )


def _summarize_partition(
    idle_ms: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's updates into one summary row per user, plus a sentinel row with a null user.

    Only the sentinel has a timestamp (the latest arrival time), so it alone advances the watermark and no
    summary can be dropped as late.
    """

    def flush(updates: pa.RecordBatch) -> pa.RecordBatch:
        users = updates["user_id"].dictionary_encode()
        entries = Entries(
            *(updates[name].to_numpy(zero_copy_only=False) for name in Entries._fields)
        )
        user_indices, summaries = summarize(users.indices.to_numpy(), entries, idle_ms)
        row_ids = np.arange(len(users.dictionary) + 1)
        offsets = np.append(
            np.searchsorted(user_indices, row_ids), len(user_indices)
        ).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, column)
            for name, column in summaries._asdict().items()
        }
        received_ms = pa.array(
            np.full(len(row_ids), updates["received_ms"].to_numpy().max()),
            mask=row_ids < row_ids[-1],
        )
        user_ids = pa.concat_arrays(
            [users.dictionary, pa.nulls(1, users.dictionary.type)]
        )
        return pa.record_batch(
            {"user_id": user_ids, "received_ms": received_ms, **list_columns}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_UPDATES:
            yield flush(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield flush(pa.concat_batches(buffer))


def current_states(
    events: DataFrame, idle_ms: Mapping[str, int], max_delay_ms: int | None = None
) -> DataFrame:
    """For each user with new events, return the ``entries`` of the latest lifetime of every state in ``idle_ms``.

    If ``max_delay_ms`` is set, a watermark is defined on arrival time, so client clock skew cannot affect it.
    Lifetimes that have expired as of the watermark are evicted, as are users with no remaining lifetimes.
    """
    idle_timeouts = np.array([idle_ms.get(state, 0) for state in STATES], np.uint64)

    def update_state(
        key: tuple[str | None], batches: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if group_state.hasTimedOut:
            group_state.remove()
        if group_state.hasTimedOut or key[0] is None:
            return
        accumulated = [group_state.get] if group_state.exists else []
        for pdf in batches:
            entries = Entries.joined(
                [*accumulated, *pdf.to_numpy()[:, -len(Entries._fields) :]]
            )
            accumulated = [
                summarize(np.zeros_like(entries.state), entries, idle_timeouts)[1]
            ]
        [entries] = accumulated
        latest_end_ms = entries.last_ms[
            np.searchsorted(entries.state, entries.state, side="right") - 1
        ]
        current = entries.take(entries.last_ms == latest_end_ms)
        if max_delay_ms is not None:
            watermark = group_state.getCurrentWatermarkMs()
            ttl_ms = idle_timeouts[entries.state].astype(np.int64)
            expires_ms = np.minimum(entries.last_ms, MAX_TIMESTAMP_MS - ttl_ms) + ttl_ms
            entries = entries.take(expires_ms > watermark)
            group_state.setTimeoutTimestamp(max(int(expires_ms.max()), watermark + 1))
        group_state.update(tuple(column.tolist() for column in entries))
        yield pd.DataFrame(
            [[key[0], *(getattr(current, name) for name in _CURRENT_STATE_COLUMNS)]],
            columns=["user_id", *_CURRENT_STATE_COLUMNS],
        )

    schema = f"user_id string, received_ms bigint, {ENTRIES_SCHEMA}"
    summaries = _build_state_updates(events, idle_ms).mapInArrow(
        partial(_summarize_partition, idle_timeouts), schema
    )
    if max_delay_ms is None:
        timeout = GroupStateTimeout.NoTimeout
        summaries = summaries.drop("received_ms")
    else:
        timestamped = summaries.select(
            "user_id",
            timestamp_millis("received_ms").alias("received"),
            *Entries._fields,
        )
        timeout = GroupStateTimeout.EventTimeTimeout
        summaries = timestamped.withWatermark(
            "received", f"{max_delay_ms} milliseconds"
        )
    updates = summaries.groupBy("user_id").applyInPandasWithState(
        update_state, _CURRENT_STATE_SCHEMA, ENTRIES_SCHEMA, "update", timeout
    )
    state_names = transform(
        "state", lambda state_index: lit(list(STATES))[state_index.cast("int")]
    )
    return updates.withColumn("state", state_names).select(
        "user_id", arrays_zip(*_CURRENT_STATE_COLUMNS).alias("entries")
    )


def _filter_state_entries(state: str) -> Column:
    return F.filter("entries", lambda entry: entry["state"] == state)


def _sequence_columns() -> list[Column]:
    return [_filter_state_entries(name)["member"].alias(name) for name in SEQUENCES]


class UserSequences:
    """Maintains each user's most recently clicked, carted and purchased items, with no expiry."""

    SCHEMA = "user_id string, click_seq array<string>, cart_seq array<string>, purchase_seq array<string>"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(path, empty_dataframe(spark, self.SCHEMA), ["user_id"])

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        updates = current_states(
            parse_events_with_metrics(messages),
            dict.fromkeys(SEQUENCES, NO_IDLE_TIMEOUT_MS),
        )
        return run.for_each_batch(
            "sequences",
            updates.select("user_id", *_sequence_columns()),
            self.table.upsert,
        )


class UserFeatures:
    """Maintains per-user counters, sequences, last location and category scores that are unexpired at ``now``.

    If ``max_delay_ms`` is set, events that arrive later than that are not applied, since the state they belong
    to may have been evicted. A second query counts these late events and writes them to ``too_late``.
    """

    SCHEMA = """user_id string, behavior_counts array<struct<behavior_type: int, event_count: bigint>>,
                last_event_ms bigint, click_seq array<string>, cart_seq array<string>,
                purchase_seq array<string>, last_geo string,
                category_scores array<struct<item_category: string, score: double>>,
                last_writes map<string, bigint>"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        now: Callable[[], int],
        max_delay_ms: int | None = None,
    ):
        self.now = now
        self.max_delay_ms = max_delay_ms
        self.table = KeyedTable(
            path, empty_dataframe(spark, self.SCHEMA), ["user_id"], self._surviving
        )
        self.too_late = AppendTable(
            f"{path}_too_late", empty_dataframe(spark, EVENT_SCHEMA)
        )

    def start(self, messages: DataFrame, run: Run) -> list[StreamingQuery]:
        if self.max_delay_ms is None:
            return [self._apply(parse_events_with_metrics(messages), run)]
        is_late = col("event_ms") < epoch_ms(col("received_at")) - self.max_delay_ms
        events = to_feature_events(
            decode_for_features(messages, keep=["message_id", "received_at"])
        )
        late_query = run.for_each_batch(
            "too_late",
            observe_counts(events, too_late=is_late).where(is_late),
            self.too_late.append,
        )
        return [
            self._apply(parse_events_with_metrics(messages).where(~is_late), run),
            late_query,
        ]

    def _apply(self, events: DataFrame, run: Run) -> StreamingQuery:
        def build_totals(column: str, state: str) -> Column:
            pairs = arrays_zip(
                _filter_state_entries(state)["member"],
                _filter_state_entries(state)["amount"],
            )
            return sort_array(
                pairs.cast(self.table.initial.schema[column].dataType)
            ).alias(column)

        last_writes = array_distinct(arrays_zip("entries.state", "entries.last_ms"))
        updates = current_states(events, STATE_IDLE_MS, self.max_delay_ms).select(
            "user_id",
            build_totals("behavior_counts", "counters"),
            get(_filter_state_entries("counters")["last_ms"], 0).alias("last_event_ms"),
            *_sequence_columns(),
            get(_filter_state_entries("last_geo")["member"], 0).alias("last_geo"),
            build_totals("category_scores", "category_scores"),
            map_from_entries(last_writes).alias("last_writes"),
        )
        return run.for_each_batch("features", updates, self._write)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self._without_idle_states(updates),
            batch_id,
            delete=size("last_writes") == 0,
        )

    def _surviving(self, users: DataFrame) -> DataFrame:
        return self._without_idle_states(users).where(size("last_writes") > 0)

    def _without_idle_states(self, users: DataFrame) -> DataFrame:
        def null_if_expired(column: str, state: str | None = None) -> Column:
            return when(map_contains_key("last_writes", state or column), col(column))

        now = self.now()
        expiry_cutoffs = {
            state: now - idle_ms for state, idle_ms in STATE_IDLE_MS.items()
        }
        active_states = map_filter(
            "last_writes",
            lambda state, last_ms: last_ms > lookup_constant(state, expiry_cutoffs),
        )
        return users.withColumn("last_writes", active_states).withColumns(
            {
                "behavior_counts": coalesce_empty_array(
                    null_if_expired("behavior_counts", "counters")
                ),
                "last_event_ms": null_if_expired("last_event_ms", "counters"),
                "last_geo": null_if_expired("last_geo"),
                **{
                    name: coalesce_empty_array(null_if_expired(name))
                    for name in (*SEQUENCES, "category_scores")
                },
            }
        )
