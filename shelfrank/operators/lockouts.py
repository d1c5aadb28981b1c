"""Compute IP address and username lockouts after repeated failed logins.

A failure opens a window unless one is already open, so each window's start depends on all previous windows.
SQL window frames cannot express this dependency, so each key's sorted attempts are scanned instead.
Hot keys are split into chunks that are scanned in parallel: each chunk first computes its end state for
every possible initial state, and chaining those results gives each chunk its actual initial state.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from shelfrank.functions.scores import lookup_constant
from shelfrank.functions.times import epoch_ms
from shelfrank.operators.skew import CHUNK_COL, split_hot_keys, find_hot_keys
from shelfrank.settings import SECOND_MS


class LockoutRule(NamedTuple):
    failures: int
    window_ms: int


LOCKOUT_RULES = {
    "ip": LockoutRule(30, 300 * SECOND_MS),
    "user": LockoutRule(5, 900 * SECOND_MS),
}
ATTEMPT_KEY = ["key_kind", "key_value"]
ATTEMPT_ORDER = ["at_ms", "login_id"]
ATTEMPT_SCHEMA = (
    "key_kind string, key_value string, at_ms bigint, login_id bigint, failed boolean"
)
LOCKOUT_SCHEMA = "key_kind string, login_id bigint, key_value string, locked_from_ms bigint, locked_until_ms bigint"

# Sentinel window end, earlier than any timestamp, used when no window is open.
_WINDOW_CLOSED = int(np.iinfo(np.int64).min)
_UNSPLIT_CHUNK_ID = -1
_STATE_COLUMNS = ["until_ms", "failures"]
_STATE_SCHEMA = "until_ms bigint, failures bigint"
_CHUNK_SCHEMA = f"key_kind string, key_value string, {CHUNK_COL} int"


def explode_attempts_by_key(logins: DataFrame) -> DataFrame:
    """Return one row per attempt and affected key. A success affects its username but not its IP address."""
    failed = (col("success") == 0) & ~col("fail_reason").eqNullSafe("user_disabled")
    attempts = logins.where(failed | (col("success") == 1)).select(
        epoch_ms(col("created_at")).alias("at_ms"),
        "login_id",
        failed.alias("failed"),
        when(failed, col("client_ip")).alias("ip"),
        col("username").alias("user"),
    )
    return attempts.unpivot(
        [*ATTEMPT_ORDER, "failed"], ["ip", "user"], *ATTEMPT_KEY
    ).dropna(subset="key_value")


def with_window_state(
    attempts: DataFrame,
    rules: Mapping[str, LockoutRule] = LOCKOUT_RULES,
    only_at_risk: bool = False,
) -> DataFrame:
    """Add the key's state after each attempt: the window end ``until_ms`` and its ``failures`` count.

    ``only_at_risk`` filters out keys with too few total failures to be locked out before scanning.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            if last_row is not None and batch.iloc[0][chunk_key].equals(
                last_row[chunk_key]
            ):
                batch.loc[0, _STATE_COLUMNS] = last_row[_STATE_COLUMNS].to_numpy(
                    np.int64
                )
            batch["until_ms"], batch["failures"] = _scan_window_states(batch, rules)
            last_row = batch.iloc[-1]
            yield batch

    chunk_key = [*ATTEMPT_KEY, CHUNK_COL]
    chunks = _split_with_initial_state(attempts, rules).repartition(*chunk_key)
    if only_at_risk:
        failures = count_if("failed").over(Window.partitionBy(*chunk_key))
        at_risk = (col(CHUNK_COL) != _UNSPLIT_CHUNK_ID) | (
            failures >= _failure_limit(rules)
        )
        chunks = chunks.withColumn("at_risk", at_risk).where("at_risk").drop("at_risk")
    return (
        chunks.sortWithinPartitions(*chunk_key, *ATTEMPT_ORDER)
        .mapInPandas(scan, chunks.schema)
        .drop(CHUNK_COL)
    )


def _scan_window_states(
    batch: pd.DataFrame, rules: Mapping[str, LockoutRule]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the state after each sorted attempt. The first row of each chunk must hold its initial state."""
    at_ms, failed, until_ms, failures = (
        batch[name].to_numpy() for name in ("at_ms", "failed", *_STATE_COLUMNS)
    )
    window_ms = (
        batch["key_kind"]
        .map({kind: rule.window_ms for kind, rule in rules.items()})
        .to_numpy()
    )
    is_chunk_start = ~batch.duplicated([*ATTEMPT_KEY, CHUNK_COL]).to_numpy()
    continues_window = is_chunk_start & failed & (at_ms < until_ms)
    window_ends = np.where(continues_window, until_ms, at_ms + window_ms)

    # Build a timeline with a full-window gap between chunks and around successes, so no window spans them.
    is_boundary = is_chunk_start | ~failed | ~np.roll(failed, 1)
    timeline = np.cumsum(
        np.where(
            is_boundary,
            window_ms.max(),
            np.diff(at_ms, prepend=0).clip(max=window_ms.max()),
        )
    )
    row_idx = np.arange(len(batch))
    next_start = np.append(
        np.searchsorted(timeline, timeline + window_ends - at_ms), len(row_idx)
    )
    is_window_start = np.arange(len(row_idx) + 1) == 0
    while next_start[0] < len(row_idx):
        is_window_start[next_start[is_window_start]] = True
        next_start = next_start[next_start]

    start_idx = np.maximum.accumulate(np.where(is_window_start[:-1], row_idx, 0))
    failure_counts = (
        row_idx - start_idx + 1 + np.where(continues_window, failures, 0)[start_idx]
    )
    return np.where(failed, window_ends[start_idx], _WINDOW_CLOSED), np.where(
        failed, failure_counts, 0
    )


def _failure_limit(rules: Mapping[str, LockoutRule]) -> Column:
    return lookup_constant(
        col("key_kind"), {kind: rule.failures for kind, rule in rules.items()}
    )


def lockouts(
    states: DataFrame, rules: Mapping[str, LockoutRule] = LOCKOUT_RULES
) -> DataFrame:
    """Return one lockout per window that reaches the failure limit, lasting from that failure to the window end."""
    return states.where(col("failures") == _failure_limit(rules)).select(
        "key_kind",
        "login_id",
        "key_value",
        col("at_ms").alias("locked_from_ms"),
        col("until_ms").alias("locked_until_ms"),
    )


def _split_with_initial_state(
    attempts: DataFrame, rules: Mapping[str, LockoutRule]
) -> DataFrame:
    unsplit_defaults = {
        CHUNK_COL: lit(_UNSPLIT_CHUNK_ID),
        "until_ms": lit(_WINDOW_CLOSED),
        "failures": lit(0).cast("long"),
    }
    hot_keys = find_hot_keys(attempts, ATTEMPT_KEY)
    if not hot_keys:
        return attempts.withColumns(unsplit_defaults)

    def endings(chunk: pd.DataFrame) -> pd.DataFrame:
        return _compute_possible_end_states(
            chunk.sort_values(ATTEMPT_ORDER), rules[chunk["key_kind"].iat[0]].window_ms
        )

    unsplit, chunks = split_hot_keys(attempts, hot_keys, ATTEMPT_ORDER)
    # Small enough to broadcast: at most one row per hot key plus one per split point.
    initial_states = (
        chunks.groupBy(*ATTEMPT_KEY, CHUNK_COL)
        .applyInPandas(
            endings,
            f"{_CHUNK_SCHEMA}, size bigint, start bigint, free_at bigint, {_STATE_SCHEMA}",
        )
        .groupBy(*ATTEMPT_KEY)
        .applyInPandas(_propagate_chunk_states, f"{_CHUNK_SCHEMA}, {_STATE_SCHEMA}")
    )
    return unsplit.withColumns(unsplit_defaults).unionByName(
        chunks.join(broadcast(initial_states), [*ATTEMPT_KEY, CHUNK_COL])
    )


def _compute_possible_end_states(chunk: pd.DataFrame, window_ms: int) -> pd.DataFrame:
    """Compute the chunk's end state for each row ``start`` that could be the first outside a carried-over window.

    That row is a success, or a failure at or after the carried-over window's end, which is at most one window
    length away. The applicable ``start`` is the first whose ``free_at`` is at or after that end.
    """
    at_ms = chunk["at_ms"].to_numpy()
    failed = chunk["failed"].to_numpy()
    size = len(chunk)
    row_idx = np.arange(size)
    next_success = np.minimum.accumulate(np.where(failed, size, row_idx)[::-1])[::-1]
    next_start = np.where(
        failed,
        np.minimum(np.searchsorted(at_ms, at_ms + window_ms), next_success),
        row_idx + 1,
    )

    # Use pointer jumping to find the last window reachable from each row, doubling the stride each iteration.
    last_start = np.where(next_start < size, next_start, row_idx)
    while not np.array_equal(last_start, jump_target := last_start[last_start]):
        last_start = jump_target

    free_at = np.where(failed, at_ms, np.iinfo(np.int64).max)[: next_start[0] + 1]
    start_idx = np.unique(free_at, return_index=True)[1]
    final_idx = last_start[start_idx]
    return chunk.iloc[start_idx][[*ATTEMPT_KEY, CHUNK_COL]].assign(
        size=size,
        start=start_idx,
        free_at=free_at[start_idx],
        until_ms=np.where(
            failed[final_idx], at_ms[final_idx] + window_ms, _WINDOW_CLOSED
        ),
        failures=np.where(failed[final_idx], size - final_idx, 0),
    )


def _propagate_chunk_states(endings: pd.DataFrame) -> pd.DataFrame:
    """Resolve the initial state of each chunk of one key from the possible end states in ``endings``."""
    initial_states = []
    until_ms = _WINDOW_CLOSED
    failures = 0
    for chunk_key, end_states in endings.sort_values("start").groupby(
        [*ATTEMPT_KEY, CHUNK_COL]
    ):
        initial_states.append((*chunk_key, until_ms, failures))
        outside_window = end_states[end_states["free_at"] >= until_ms]
        if outside_window.empty:
            failures += end_states["size"].iat[0]
        else:
            until_ms = outside_window["until_ms"].iat[0]
            failures = outside_window["failures"].iat[0]
    return pd.DataFrame(
        initial_states, columns=[*ATTEMPT_KEY, CHUNK_COL, "until_ms", "failures"]
    )
