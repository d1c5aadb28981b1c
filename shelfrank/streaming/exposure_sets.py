"""Per-request sets of exposed items, which reset after a day without a write.

A request's set is unbounded, so its members are stored as table rows rather than as a single value in the
state store. Each micro-batch appends its pre-aggregated writes and recounts only the affected sets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.exposures import (
    EXPOSURE_KEY,
    REQUEST_KEY,
    shown,
    with_completion,
    within_requests,
)
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.operators.timeline import lifetimes, merge_spans, write_spans
from shelfrank.runtime import materialize, empty_dataframe
from shelfrank.settings import EXPOSURE_IDLE_MS
from shelfrank.sources.store import AppendTable, KeyedTable
from shelfrank.streaming.sinks import Run

# Nearly every active set started within this lookback window. Older writes are read only for those that did not.
_TYPICAL_AGE_MS = 3 * EXPOSURE_IDLE_MS


class ExposureSets:
    """Tracks the size and expiry of each set active at ``now``, and whether it has exhausted its user's feed.

    ``candidates`` returns the stored candidate lists that are active at a given timestamp.
    """

    SCHEMA = """user_id string, request_id string, exposed_count bigint, candidate_total bigint,
                all_exposed boolean, expires_ms bigint"""
    WRITE_SCHEMA = """user_id string, request_id string, item_id string, period bigint,
                      first_ms bigint, last_ms bigint, write_count bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        now: Callable[[], int],
        candidates: Callable[[int], DataFrame],
    ):
        self.now = now
        self.candidates = candidates
        self.writes = AppendTable(
            f"{path}/writes", empty_dataframe(spark, self.WRITE_SCHEMA), "last_ms"
        )
        self.table = KeyedTable(
            f"{path}/sets",
            empty_dataframe(spark, self.SCHEMA),
            REQUEST_KEY,
            self._alive,
        )

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        exposures = shown(within_requests(log)).select(*EXPOSURE_KEY, "event_ms")
        return run.for_each_batch("exposures", exposures, self._write)

    def _alive(self, sets: DataFrame) -> DataFrame:
        return sets.filter(col("expires_ms") > self.now())

    def _write(self, exposures: DataFrame, batch_id: int) -> None:
        """Upsert the sets whose size or feed has changed, and delete those that have expired."""
        appended = self.writes.append(
            write_spans(exposures, EXPOSURE_KEY, EXPOSURE_IDLE_MS), batch_id
        )
        now = self.now()
        stored = self.table.as_stored(before=batch_id)
        recounted = self._recount(appended.select(*REQUEST_KEY).distinct(), now)
        unaffected = stored.join(recounted, REQUEST_KEY, "left_anti").select(
            *recounted.columns
        )
        sets = with_completion(
            materialize(recounted.union(unaffected)), self.candidates(now)
        )
        is_expired = col("expires_ms") <= now
        self.table.upsert(
            sets.join(stored.filter(~is_expired), stored.columns, "left_anti"),
            batch_id,
            delete=is_expired,
        )

    def _recount(self, affected_keys: DataFrame, now: int) -> DataFrame:
        """Recount the affected active sets, replaying full history only for those that predate the lookback window."""
        lookback_start_ms = now - _TYPICAL_AGE_MS
        writes, active_sets = self._replay(
            self.writes.read(lookback_start_ms - EXPOSURE_IDLE_MS), affected_keys
        )
        is_old = col("began_ms") < lookback_start_ms
        sizes = self._sizes(writes, active_sets.filter(~is_old))
        old_keys = active_sets.filter(is_old).select(*REQUEST_KEY)
        return (
            sizes
            if old_keys.isEmpty()
            else sizes.union(self._sizes(*self._replay(self.writes.read(), old_keys)))
        )

    @staticmethod
    def _sizes(writes: DataFrame, active_sets: DataFrame) -> DataFrame:
        members = salted_join(writes, active_sets, REQUEST_KEY).filter(
            col("last_ms") >= col("began_ms")
        )
        return members.groupBy(*REQUEST_KEY, "expires_ms").agg(
            count_distinct("item_id").alias("exposed_count")
        )

    def _replay(
        self, history: DataFrame, affected_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the writes for ``affected_keys``, and the start and expiry times of their active sets."""
        writes = materialize(
            lookup_join(history, affected_keys, REQUEST_KEY, "left_semi")
        )
        spans = merge_spans(writes, [*REQUEST_KEY, "period"])
        active_sets = self._alive(
            lifetimes(spans, REQUEST_KEY, EXPOSURE_IDLE_MS).filter(col("is_last"))
        )
        return writes, materialize(
            active_sets.select(
                *REQUEST_KEY, col("first_ms").alias("began_ms"), "expires_ms"
            )
        )
