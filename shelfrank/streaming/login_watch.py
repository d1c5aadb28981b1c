"""Lockout detection over a stream of login attempts that may arrive arbitrarily late.

A late attempt can shift every later window for its key, creating or retracting lockouts. Each attempt is
therefore stored with its assigned window. A micro-batch replays a key only from the start of the window
that a new attempt may belong to, up to the next day boundary that none of the key's windows can cross.
Results outside those ranges cannot change, so the days between a late attempt and the present are not read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import period_index
from shelfrank.operators.lockouts import (
    ATTEMPT_KEY,
    ATTEMPT_ORDER,
    ATTEMPT_SCHEMA,
    LOCKOUT_SCHEMA,
    LOCKOUT_RULES,
    explode_attempts_by_key,
    lockouts,
    with_window_state,
)
from shelfrank.operators.merges import last_per_key
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.runtime import materialize, empty_dataframe
from shelfrank.settings import DAY_MS
from shelfrank.sources.store import AppendTable, KeyedTable
from shelfrank.streaming.sinks import Run

_LOCKOUT_KEY = ["key_kind", "login_id"]
_DAY_RANGE_KEY = [*ATTEMPT_KEY, "stretch"]
_LONGEST_WINDOW_MS = max(rule.window_ms for rule in LOCKOUT_RULES.values())


class LoginMonitor:
    """Maintains a table of all lockouts. Attempts are partitioned by day, so a batch reads only the days it needs."""

    def __init__(self, spark: SparkSession, path: str):
        empty_attempts = empty_dataframe(
            spark, f"{ATTEMPT_SCHEMA}, until_ms bigint, failures bigint, batch bigint"
        )
        self.attempts = AppendTable(f"{path}/attempts", empty_attempts, "at_ms")
        self.table = KeyedTable(
            f"{path}/lockouts", empty_dataframe(spark, LOCKOUT_SCHEMA), _LOCKOUT_KEY
        )

    def start(self, logins: DataFrame, run: Run) -> StreamingQuery:
        return run.for_each_batch(
            "lockouts", explode_attempts_by_key(logins), self._write
        )

    def _write(self, new_attempts: DataFrame, batch_id: int) -> None:
        affected = self._affected(new_attempts, batch_id)
        replayed = materialize(
            with_window_state(
                new_attempts.unionByName(affected.select(*new_attempts.columns))
            )
        )
        detected = lockouts(replayed).withColumn("withdrawn", lit(False))
        retracted = (
            lockouts(affected)
            .join(detected, _LOCKOUT_KEY, "left_anti")
            .withColumn("withdrawn", lit(True))
        )
        self.attempts.append(replayed.withColumn("batch", lit(batch_id)), batch_id)
        self.table.upsert(
            detected.unionByName(retracted), batch_id, delete=col("withdrawn")
        )

    def _affected(self, new_attempts: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest version of each stored attempt that must be replayed with the new ones."""
        if batch_id == 0 or new_attempts.isEmpty():
            return self.attempts.initial
        candidates = self._within_reach(new_attempts, batch_id)
        sort_key = struct(*ATTEMPT_ORDER)
        last_window_start = F.max(
            when((col("failures") == 1) & (sort_key < col("first_new")), sort_key)
        )
        replay_starts = candidates.groupBy(*_DAY_RANGE_KEY).agg(
            coalesce(last_window_start, F.min("first_new")).alias("start")
        )
        return materialize(
            salted_join(candidates, replay_starts, _DAY_RANGE_KEY).filter(
                sort_key >= col("start")
            )
        )

    def _within_reach(self, new_attempts: DataFrame, batch_id: int) -> DataFrame:
        """Read the days around the new attempts, extending the range exponentially while a window may overrun it."""
        days, step = (
            _get_days_at_offsets(new_attempts, -_LONGEST_WINDOW_MS, _LONGEST_WINDOW_MS),
            1,
        )
        while True:
            candidates = self._touched(new_attempts, days, batch_id)
            unread_days = _get_days_at_offsets(candidates, _LONGEST_WINDOW_MS) - days
            if not unread_days:
                return candidates
            days |= {day + offset for day in unread_days for offset in range(step)}
            step *= 2

    def _touched(
        self, new_attempts: DataFrame, days: set[int], batch_id: int
    ) -> DataFrame:
        """Return stored attempts from one window before ``first_new`` onward, per key and contiguous day range."""
        stored = self.attempts.read_days(sorted(days)).filter(col("batch") < batch_id)
        new_attempts, stored = (
            df.withColumn("stretch", _day_range_index(days))
            for df in (new_attempts, stored)
        )
        first_new = new_attempts.groupBy(*_DAY_RANGE_KEY).agg(
            F.min(struct(*ATTEMPT_ORDER)).alias("first_new")
        )
        is_in_range = col("at_ms") > col("first_new.at_ms") - _LONGEST_WINDOW_MS
        candidates = lookup_join(stored, first_new, _DAY_RANGE_KEY).filter(is_in_range)
        return materialize(last_per_key(candidates, _LOCKOUT_KEY, ["batch"]))


def _get_days_at_offsets(attempts: DataFrame, *offsets_ms: int) -> set[int]:
    """Return the distinct epoch days of the attempt timestamps shifted by each offset."""
    days = array(
        *(period_index(col("at_ms") + offset, DAY_MS) for offset in offsets_ms)
    )
    return {day for (day,) in attempts.select(explode(days)).distinct().collect()}


def _day_range_index(days: set[int]) -> Column:
    range_starts = lit(sorted(day for day in days if day - 1 not in days))
    return size(
        F.filter(
            range_starts,
            lambda start_day: start_day <= period_index(col("at_ms"), DAY_MS),
        )
    )
