"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from shelfrank.plans.accounts_sql import LOGIN_LOCKOUTS
from shelfrank.plans.feed_sql import HOME_LIST_SIZES
from shelfrank.plans.indexes_sql import COUNTS_AND_SCORE
from shelfrank.plans.inputs_sql import (
    AS_OF,
    SCORE_DESC_ORDER,
    DAY_MS,
    POSTS,
    parse_integer_sql,
    member,
    truncate_to_bigint_sql,
)
from shelfrank.plans.profiles_sql import (
    FEATURE_EVENT_DECODE,
    MESSAGE_EVENTS,
    USER_CATEGORY_PREFERENCES,
    USER_LAST_GEO,
    PREFERENCE_WEIGHT,
    user_counters_sql,
    user_sequences_sql,
    with_lifetimes_sql,
)

STREAM_COLLECT_EVENTS = f"""
WITH forwarded AS (
    SELECT message_id, {member("userId")} AS message_key, {member("itemId")} AS item_id,
           {member("behaviorType")} AS behavior_text,
           CASE WHEN json_extract_string(post, '$.timestamp') IS NULL THEN epoch_ms(received_at)
                ELSE {truncate_to_bigint_sql(member("timestamp"))} END AS event_ms,
           CASE WHEN json_extract_string(post, '$.scene') IS NULL THEN 'home' ELSE {member("scene")} END AS scene,
           client_ip, coalesce(user_agent, '') AS user_agent
    FROM ({POSTS}) WHERE message_key IS NOT NULL AND item_id IS NOT NULL AND behavior_text IS NOT NULL)
SELECT message_id, message_key IS NOT NULL AS accepted, forwarded.* EXCLUDE (message_id)
FROM track_messages LEFT JOIN forwarded USING (message_id)"""

STREAM_BEHAVIOR_LOG = f"""
SELECT message_id, coalesce({member("userId")}, '') AS user_id, coalesce({member("itemId")}, '') AS item_id,
       coalesce({parse_integer_sql(member("behaviorType"))}, 0) AS behavior_type,
       coalesce({truncate_to_bigint_sql(member("timestamp"))}, epoch_ms(received_at)) AS event_ms,
       {member("requestId")} AS request_id, {member("scene")} AS scene, coalesce({member("source")}, 'kafka') AS source
FROM ({POSTS}) WHERE post IS NOT NULL"""

STREAMED_EVENTS_MERGE = f"""
SELECT message_id - min(message_id) OVER () + (SELECT coalesce(max(event_id), 0) FROM behavior_log) + 1 AS event_id,
       * EXCLUDE (message_id), make_timestamp_ms({AS_OF}) AS created_at
FROM ({STREAM_BEHAVIOR_LOG})"""

_STATE_WRITES = f"""
SELECT *, CASE state WHEN 'sequence 4' THEN 30 ELSE 7 END * {DAY_MS} AS idle
FROM (SELECT *, unnest([
          'counters',
          CASE WHEN behavior_type IN (1, 3, 4) THEN 'sequence ' || behavior_type END,
          CASE WHEN geohash IS NOT NULL THEN 'place' END,
          CASE WHEN behavior_type BETWEEN 1 AND 4 AND item_category IS NOT NULL THEN 'categories' END]) AS state
      FROM ({MESSAGE_EVENTS}))
WHERE state IS NOT NULL"""

STREAM_USER_STATE = f"""
WITH alive AS (FROM ({with_lifetimes_sql(_STATE_WRITES, "user_id, state")}) WHERE is_live),
counts AS (
    SELECT user_id, list(struct_pack(behavior_type, event_count) ORDER BY behavior_type) AS counted,
           max(last_event_ms) AS last_event_ms
    FROM ({user_counters_sql("FROM alive WHERE state = 'counters'")}) GROUP BY user_id),
places AS (
    SELECT user_id, last(geohash ORDER BY event_ms, event_id) AS last_geo FROM alive WHERE state = 'place'
    GROUP BY user_id),
interests AS (
    SELECT user_id, list(struct_pack(item_category, score) ORDER BY item_category) AS scored
    FROM (SELECT user_id, item_category, sum({PREFERENCE_WEIGHT})::DOUBLE AS score FROM alive WHERE state = 'categories'
          GROUP BY user_id, item_category)
    GROUP BY user_id)
SELECT user_id, coalesce(counted, []) AS behavior_counts, last_event_ms, coalesce(click_seq, []) AS click_seq,
       coalesce(cart_seq, []) AS cart_seq, coalesce(purchase_seq, []) AS purchase_seq, last_geo,
       coalesce(scored, []) AS category_scores
FROM (SELECT DISTINCT user_id FROM alive) LEFT JOIN counts USING (user_id) LEFT JOIN places USING (user_id)
LEFT JOIN interests USING (user_id)
LEFT JOIN ({user_sequences_sql("FROM alive WHERE state LIKE 'sequence%'", 50)}) USING (user_id)"""

STREAM_EVENT_PATH = f"""
WITH live AS (
    SELECT user_id, list_sum(list_transform(behavior_counts, lambda entry: entry.event_count)) AS total
    FROM ({STREAM_USER_STATE}))
SELECT message_key AS user_id, count(*) AS forwarded, count(log.message_id) AS logged,
       count(*) FILTER (log.behavior_type = 0) AS logged_exposures, count(*) FILTER (status = 'ok') AS featured,
       count(*) FILTER (status <> 'ok') AS skipped, coalesce(max(total), 0)::BIGINT AS live_events
FROM ({STREAM_COLLECT_EVENTS}) LEFT JOIN ({STREAM_BEHAVIOR_LOG}) log USING (message_id)
JOIN ({FEATURE_EVENT_DECODE}) USING (message_id) LEFT JOIN live ON live.user_id = message_key
WHERE accepted GROUP BY message_key"""

STREAM_USER_COUNTERS = user_counters_sql(MESSAGE_EVENTS)

STREAM_USER_SEQUENCES = user_sequences_sql(MESSAGE_EVENTS, 50)

STREAM_LAST_GEO = USER_LAST_GEO

STREAM_CATEGORY_PREFERENCES = (
    f"SELECT * EXCLUDE (rank) FROM ({USER_CATEGORY_PREFERENCES})"
)

STREAM_HOT_ITEMS = f"""
SELECT *, (row_number() OVER (ORDER BY {SCORE_DESC_ORDER}))::INT AS rank
FROM (SELECT item_id, {COUNTS_AND_SCORE} FROM ({STREAM_BEHAVIOR_LOG}) WHERE event_ms >= {AS_OF} - 7 * {DAY_MS}
      GROUP BY item_id)
QUALIFY rank <= 500"""

_EXPOSURE_WRITES = f"SELECT *, {DAY_MS} AS idle FROM behavior_log WHERE behavior_type = 0 AND request_id <> ''"

STREAM_EXPOSURE_COMPLETION = f"""
SELECT user_id, request_id, count(DISTINCT item_id) AS exposed_count, coalesce(max(size), 0) AS candidate_total,
       candidate_total > 0 AND exposed_count >= candidate_total AS all_exposed, max(event_ms + idle) AS expires_ms
FROM ({with_lifetimes_sql(_EXPOSURE_WRITES, "user_id, request_id")}) LEFT JOIN ({HOME_LIST_SIZES}) USING (user_id)
WHERE is_live GROUP BY user_id, request_id"""

STREAM_LOGIN_LOCKOUTS = LOGIN_LOCKOUTS
