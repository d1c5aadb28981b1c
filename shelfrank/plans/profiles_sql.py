"""User features in DuckDB SQL."""

from shelfrank.plans.inputs_sql import (
    AS_OF,
    DAY_MS,
    POSTS,
    parse_integer_sql,
    member,
    truncate_to_bigint_sql,
)

PREFERENCE_WEIGHT = (
    "CASE behavior_type WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 4 THEN 5 END"
)
VALID_EVENTS = (
    "FROM behavior_log WHERE user_id <> '' AND item_id <> '' AND behavior_type >= 0"
)

FEATURE_EVENT_DECODE = f"""
WITH decoded AS (
    SELECT message_id, post, nullif({member("userId")}, '') AS user_id, nullif({member("itemId")}, '') AS item_id,
           {parse_integer_sql(member("behaviorType"))} AS behavior_type,
           coalesce({truncate_to_bigint_sql(member("timestamp"))}, epoch_ms(received_at)) AS event_ms,
           coalesce(nullif({member("userGeohash")}, ''), nullif({member("geohash")}, '')) AS geohash,
           nullif({member("itemCategory")}, '') AS item_category
    FROM ({POSTS})),
usable AS (FROM decoded WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type >= 0)
SELECT message_id,
       CASE WHEN decoded.post IS NULL THEN 'skip:bad_json' WHEN usable.post IS NULL THEN 'skip:missing'
            ELSE 'ok' END AS status,
       usable.* EXCLUDE (message_id, post)
FROM decoded LEFT JOIN usable USING (message_id)"""

MESSAGE_EVENTS = f"SELECT *, message_id AS event_id FROM ({FEATURE_EVENT_DECODE}) WHERE status = 'ok'"


def user_counters_sql(events_sql: str) -> str:
    return f"""
SELECT user_id, behavior_type, count(*) AS event_count, max(max(event_ms)) OVER (PARTITION BY user_id) AS last_event_ms
FROM ({events_sql}) GROUP BY user_id, behavior_type"""


def user_sequences_sql(events_sql: str, max_length: int) -> str:
    seq_template = "coalesce((list(item_id ORDER BY event_ms DESC, event_id DESC) FILTER (behavior_type = {}))[:{}], [])"
    return f"""
SELECT user_id, {seq_template.format(1, max_length)} AS click_seq, {seq_template.format(3, max_length)} AS cart_seq,
       {seq_template.format(4, max_length)} AS purchase_seq
FROM ({events_sql}) WHERE behavior_type IN (1, 3, 4) GROUP BY user_id"""


USER_COUNTERS = user_counters_sql(VALID_EVENTS)

USER_SEQUENCES = user_sequences_sql(VALID_EVENTS, 50)

USER_LAST_GEO = f"""
SELECT user_id, geohash AS last_geo, event_ms FROM ({MESSAGE_EVENTS}) WHERE geohash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ms DESC, event_id DESC) = 1"""

USER_CATEGORY_PREFERENCES = f"""
SELECT user_id, item_category, sum({PREFERENCE_WEIGHT})::DOUBLE AS score,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_category DESC))::INT AS rank
FROM ({MESSAGE_EVENTS}) WHERE behavior_type BETWEEN 1 AND 4 AND item_category IS NOT NULL
GROUP BY user_id, item_category"""

USER_BUNDLE = f"""
WITH counts AS (
    SELECT user_id, list(struct_pack(behavior_type, event_count) ORDER BY behavior_type) AS counted,
           max(last_event_ms) AS last_event_ms
    FROM ({user_counters_sql(MESSAGE_EVENTS)}) GROUP BY user_id),
favorites AS (
    SELECT user_id,
           list(struct_pack(tag_type := 'item_category', tag_value := item_category, score := score) ORDER BY rank) tags
    FROM ({USER_CATEGORY_PREFERENCES}) WHERE rank <= 10 GROUP BY user_id)
SELECT user_id, coalesce(counted, []) AS behavior_counts, last_event_ms, coalesce(click_seq, []) AS click_seq,
       coalesce(cart_seq, []) AS cart_seq, coalesce(purchase_seq, []) AS purchase_seq, last_geo,
       coalesce(tags, []) AS top_tags
FROM (SELECT DISTINCT user_id FROM feed_requests) LEFT JOIN counts USING (user_id) LEFT JOIN favorites USING (user_id)
LEFT JOIN ({user_sequences_sql(MESSAGE_EVENTS, 20)}) USING (user_id) LEFT JOIN ({USER_LAST_GEO}) USING (user_id)"""


def with_lifetimes_sql(writes_sql: str, partition_keys: str) -> str:
    """Return SQL that adds a ``lifetime`` number and an ``is_live`` flag to state writes with an ``idle`` TTL."""
    return f"""
WITH marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER (PARTITION BY {partition_keys} ORDER BY event_ms) >= idle, true) AS begins
    FROM ({writes_sql})),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY {partition_keys} ORDER BY event_ms) AS lifetime FROM marked)
SELECT *, lifetime = max(lifetime) OVER whole AND max(event_ms) OVER whole > {AS_OF} - idle AS is_live
FROM numbered WINDOW whole AS (PARTITION BY {partition_keys})"""


_LOGGED_WRITES = f"""
SELECT *, CASE state_kind WHEN 'purchase_seq' THEN 30 ELSE 7 END * {DAY_MS} AS idle
FROM (SELECT user_id, event_ms, unnest(['counters', CASE behavior_type WHEN 1 THEN 'click_seq' WHEN 3 THEN 'cart_seq'
                                                                       WHEN 4 THEN 'purchase_seq' END]) AS state_kind
      {VALID_EVENTS})
WHERE state_kind IS NOT NULL"""

USER_STATE_LIFETIMES = f"""
SELECT user_id, state_kind, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS write_count,
       max(event_ms + idle) AS expires_ms, is_live
FROM ({with_lifetimes_sql(_LOGGED_WRITES, "user_id, state_kind")}) GROUP BY user_id, state_kind, lifetime, is_live"""

MULTI_TAG_PREFERENCES = f"""
SELECT user_id, tag_type, tag_value, sum({PREFERENCE_WEIGHT})::DOUBLE AS score, {AS_OF} AS feature_time
FROM behavior_log JOIN item_tags USING (item_id)
WHERE user_id <> '' AND behavior_type BETWEEN 1 AND 4 AND event_ms < {AS_OF} GROUP BY user_id, tag_type, tag_value"""

FIRST_EXPOSURES = """
SELECT user_id, request_id, item_id, first(event_id ORDER BY event_ms, event_id) AS event_id,
       min(event_ms) AS event_ms, count(*) - 1 AS repeats
FROM behavior_log WHERE behavior_type = 0 AND request_id <> '' GROUP BY user_id, request_id, item_id"""

RECENTLY_SHOWN = f"""
SELECT user_id, list(item_id ORDER BY event_ms, event_id)[-least(count(*), 1500):] AS item_ids, count(*) AS shown_count
FROM (FROM ({VALID_EVENTS}) WHERE behavior_type = 0
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_ms, event_id) = 1)
GROUP BY user_id"""
