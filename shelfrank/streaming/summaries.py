"""Mergeable, columnar summaries of user state per lifetime (a session of updates ended by an idle timeout)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfrank.settings import SEQUENCES, STATE_IDLE_MS, STORED_SEQUENCE_LENGTH

STATES = tuple(STATE_IDLE_MS)
NO_IDLE_TIMEOUT_MS = 2**64 - 1

# Number of most recent values each state retains. 0 means the state keeps a total per member instead.
_RETAINED_VALUE_COUNTS = np.array(
    [
        STORED_SEQUENCE_LENGTH if name in SEQUENCES else name == "last_geo"
        for name in STATES
    ]
)


class Entries(NamedTuple):
    """State updates or summary values in columnar form.

    ``state`` is an index into ``STATES``; ``first_ms`` and ``last_ms`` are the bounds of a lifetime.
    """

    state: np.ndarray
    first_ms: np.ndarray
    last_ms: np.ndarray
    event_ms: np.ndarray
    event_id: np.ndarray
    member: np.ndarray
    amount: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Iterable]) -> "Entries":
        columns = zip(zip(*chunks), (np.int64,) * 5 + (object, np.float64))
        return cls(
            *(
                np.concatenate([np.asarray(chunk, dtype) for chunk in column])
                for column, dtype in columns
            )
        )

    def take(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(column[indexer] for column in self))


ENTRIES_SCHEMA = """state array<bigint>, first_ms array<bigint>, last_ms array<bigint>, event_ms array<bigint>,
                    event_id array<bigint>, member array<string>, amount array<double>"""


def summarize(
    user_indices: np.ndarray, entries: Entries, idle_ms: np.ndarray
) -> tuple[np.ndarray, Entries]:
    """Merge entries into per-lifetime summaries and return ``(user_indices, summaries)``.

    Results are sorted by user and state, oldest lifetime first. ``idle_ms`` holds each state's idle timeout
    as an unsigned integer, since a gap between timestamps can overflow int64.
    """
    keys = user_indices * len(STATES) + entries.state
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the preceding end.
    sorted_ends = entries.last_ms[np.lexsort((entries.last_ms, keys))]
    start_order = np.lexsort((entries.first_ms, keys))
    keys = keys[start_order]
    entries = entries.take(start_order)
    gaps = (np.maximum(entries.first_ms[1:], sorted_ends[:-1]) - sorted_ends[:-1]).view(
        np.uint64
    )
    is_last = np.append(
        (keys[1:] != keys[:-1]) | (gaps >= idle_ms[entries.state[1:]]), True
    )
    lifetime_ids = np.cumsum(is_last) - is_last
    first_ms = entries.first_ms[np.searchsorted(lifetime_ids, lifetime_ids)]
    entries = entries._replace(
        first_ms=first_ms, last_ms=sorted_ends[is_last][lifetime_ids]
    )

    value_limits = _RETAINED_VALUE_COUNTS[entries.state]
    sort_keys = np.where(
        value_limits > 0, ~entries.event_ms, pd.factorize(entries.member)[0]
    )
    order = np.lexsort((~entries.event_id, sort_keys, lifetime_ids))
    ranks = np.arange(len(order)) - np.searchsorted(lifetime_ids, lifetime_ids)
    group_starts = np.flatnonzero(
        (value_limits > 0)
        | (ranks == 0)
        | (sort_keys[order] != np.roll(sort_keys[order], 1))
    )
    merged = entries.take(order[group_starts])._replace(
        amount=np.add.reduceat(entries.amount[order], group_starts)
    )
    keep_mask = (value_limits[group_starts] == 0) | (
        ranks[group_starts] < value_limits[group_starts]
    )
    return keys[group_starts[keep_mask]] // len(STATES), merged.take(keep_mask)
