"""Model feature queries in DuckDB SQL."""

from shelfrank.plans.indexes_sql import POPULARITY, POPULARITY_DAILY_BACKFILL
from shelfrank.plans.inputs_sql import AS_OF, DAY_MS, LIVE_CANDIDATES
from shelfrank.plans.profiles_sql import (
    FIRST_EXPOSURES,
    MULTI_TAG_PREFERENCES,
    VALID_EVENTS,
    user_sequences_sql,
)

_USER_COUNTS = {
    "click_cnt_1h": (1, "3600000"),
    "click_cnt_1d": (1, DAY_MS),
    "cart_cnt_1d": (3, DAY_MS),
    "purchase_cnt_7d": (4, f"7 * {DAY_MS}"),
}
_ITEM_COUNTS = ["exposure_cnt_7d", "click_cnt_7d", "cart_cnt_7d", "purchase_cnt_7d"]

_SCALING = """
SELECT (max(row_values) FILTER (tensor = 'config.mean'))::DOUBLE[] AS means,
       (max(row_values) FILTER (tensor = 'config.std'))::DOUBLE[] AS stds
FROM model_weights"""


def _index(expr: str, num_buckets: int) -> str:
    high, low = (
        f"('0x' || {half}(md5({expr}), 16))::UBIGINT::UHUGEINT"
        for half in ("left", "right")
    )
    return f"""CASE WHEN {expr} NOT IN ('', '<UNK>')
                    THEN 1 + ((({high} << 64::UHUGEINT) + {low}) % {num_buckets - 1}::UHUGEINT)::BIGINT ELSE 0 END"""


def _scaled(columns: list[str], start_index: int) -> str:
    scaled_exprs = [
        f"coalesce(({column} - means[{index}]) / coalesce(nullif(stds[{index}], 0), 1), 0)"
        for index, column in enumerate(columns, start_index)
    ]
    return f"[{', '.join(scaled_exprs)}]"


def _padded_sequence_sql(column: str) -> str:
    return f"""list_resize([]::BIGINT[], 20 - coalesce(len({column}), 0), 0)
               || list_transform(coalesce({column}, []), lambda item: {_index("item", 2000000)}) AS {column}"""


def _prior_items_sql(behavior_type: int) -> str:
    return f"""coalesce((SELECT list(item_id ORDER BY event_ms DESC, event_id DESC)[:20] FROM used earlier
                         WHERE earlier.user_id = used.user_id AND earlier.event_ms < used.event_ms
                           AND earlier.behavior_type = {behavior_type}), [])"""


def _preference_sql(attribute: str) -> str:
    return f"""coalesce((SELECT score FROM preferences WHERE preferences.user_id = pairs.user_id
                         AND tag_type = '{attribute}' AND tag_value = {attribute}), 0) AS user_{attribute}_pref"""


_ROLLING_COUNTS = ", ".join(
    f"""count(*) FILTER (behavior_type = {behavior_type})
        OVER (PARTITION BY user_id ORDER BY event_ms RANGE BETWEEN {window_ms} PRECEDING AND 1 PRECEDING) AS {name}"""
    for name, (behavior_type, window_ms) in _USER_COUNTS.items()
)
_RECENT_COUNTS = ", ".join(
    f"count(*) FILTER (behavior_type = {behavior_type} AND event_ms >= {AS_OF} - {window_ms} AND event_ms < {AS_OF}) AS {name}"
    for name, (behavior_type, window_ms) in _USER_COUNTS.items()
)
_MOMENTS = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, '{name}' AS feature, count(*) AS value_count, coalesce(avg({name}), 0) AS mean,
               coalesce(stddev_pop({name}), 1) AS std FROM {side}_counts"""
    for side, names in (("user", _USER_COUNTS), ("item", _ITEM_COUNTS))
    for name in names
)

ROLLING_USER_COUNTS = (
    f"SELECT event_id, user_id, event_ms, {_ROLLING_COUNTS} FROM behavior_log"
)

POINT_IN_TIME_ITEM_FEATURES = f"""
SELECT event_id, log.item_id, event_ms, snapshot_ms AS feature_time, {", ".join(_ITEM_COUNTS)}
FROM behavior_log log ASOF LEFT JOIN ({POPULARITY_DAILY_BACKFILL}) history
ON log.item_id = history.item_id AND event_ms > snapshot_ms"""

POINT_IN_TIME_SEQUENCES = f"""
WITH used AS ({VALID_EVENTS} AND behavior_type BETWEEN 1 AND 4)
SELECT event_id, user_id, item_id, event_ms, {_prior_items_sql(1)} AS click_seq, {_prior_items_sql(3)} AS cart_seq,
       {_prior_items_sql(4)} AS purchase_seq
FROM used"""

CROSS_FEATURES = f"""
WITH preferences AS ({MULTI_TAG_PREFERENCES})
SELECT user_id, item_id, {_preference_sql("item_category")}, {_preference_sql("brand")}, {_preference_sql("price_bucket")}
FROM (SELECT DISTINCT user_id, item_id FROM ({LIVE_CANDIDATES})) pairs LEFT JOIN shop_items USING (item_id)"""

NORMALIZER_FIT = f"WITH user_counts AS ({ROLLING_USER_COUNTS}), item_counts AS ({POPULARITY}) {_MOMENTS}"

USER_MODEL_INPUTS = f"""
WITH counted AS (
    SELECT user_id, {_RECENT_COUNTS}
    FROM (SELECT user_id, behavior_type, event_ms FROM behavior_log UNION ALL SELECT user_id, NULL, NULL FROM accounts)
    GROUP BY user_id)
SELECT user_id, [{_index("user_id", 1000000)}, {_index("gender::VARCHAR", 8)}, {_index("age_level", 32)}] AS user_cat,
       {_scaled(list(_USER_COUNTS), 1)} AS user_cont,
       {_padded_sequence_sql("click_seq")}, {_padded_sequence_sql("cart_seq")}, {_padded_sequence_sql("purchase_seq")}
FROM counted LEFT JOIN accounts USING (user_id) LEFT JOIN ({user_sequences_sql(VALID_EVENTS, 20)}) USING (user_id),
     ({_SCALING})"""

ITEM_MODEL_INPUTS = f"""
SELECT item_id, [{_index("item_id", 2000000)}, {_index("item_category", 100000)}, {_index("brand", 100000)},
                 {_index("price_bucket", 1000)}] AS item_cat,
       {_scaled(_ITEM_COUNTS, 5)} AS item_cont
FROM shop_items LEFT JOIN ({POPULARITY}) USING (item_id), ({_SCALING})"""

RANKING_TRAINING_SET = f"""
WITH outcomes AS (
    SELECT user_id, request_id, item_id, max((behavior_type IN (1, 4))::INT) AS ctr_label,
           max((behavior_type = 4)::INT) AS cvr_label
    FROM behavior_log WHERE event_ms < {AS_OF} GROUP BY user_id, request_id, item_id)
SELECT event_id, user_id, request_id, item_id, event_ms, ctr_label, cvr_label,
       [{", ".join(f"by_user.{name}" for name in _USER_COUNTS)}] AS user_counts,
       CASE WHEN feature_time IS NOT NULL
            THEN [{", ".join(f"by_item.{name}" for name in _ITEM_COUNTS)}] END AS item_counts
FROM ({FIRST_EXPOSURES}) JOIN outcomes USING (user_id, request_id, item_id)
JOIN ({ROLLING_USER_COUNTS}) by_user USING (event_id, user_id, event_ms)
JOIN ({POINT_IN_TIME_ITEM_FEATURES}) by_item USING (event_id, item_id, event_ms)
WHERE event_ms >= {AS_OF} - 7 * {DAY_MS} AND event_ms < {AS_OF}"""
