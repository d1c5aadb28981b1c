"""DuckDB SQL equivalents of the feed jobs."""

from shelfrank.plans.indexes_sql import HOT_ITEMS
from shelfrank.plans.inputs_sql import (
    AS_OF,
    SCORE_DESC_ORDER,
    DAY_MS,
    LIVE_CACHES,
    LIVE_CANDIDATES,
    LIVE_HOT_LIST,
    REQUESTS,
)
from shelfrank.plans.recall_sql import VALID_REQUESTS
from shelfrank.plans.recommend_sql import RECOMMEND_WITHOUT_MODEL

HOME_LIST_SIZES = f"SELECT user_id, count(*) AS size FROM ({LIVE_CANDIDATES}) WHERE scene = 'home' GROUP BY user_id"

_EXPOSURES = "FROM behavior_log WHERE behavior_type = 0"
_ITEM_DETAIL_COLUMNS = "title, item_category, price, image_url, brand, price_bucket"

FEED_PAGE = f"""
SELECT request_id, count(rank)::INT AS total, (page_cursor + count(*) FILTER (on_page))::INT AS next_cursor,
       next_cursor < total AS has_more, total = 0 AS cache_miss,
       coalesce(list(struct_pack(item_id, {_ITEM_DETAIL_COLUMNS})
                     ORDER BY rank) FILTER (on_page AND status = 1), []) AS page_items
FROM (SELECT *, rank > page_cursor AND rank <= page_cursor + page_size AS on_page
      FROM ({REQUESTS}) LEFT JOIN ({LIVE_CANDIDATES}) USING (user_id, scene) LEFT JOIN shop_items USING (item_id))
GROUP BY request_id, page_cursor"""

FALLBACK_CANDIDATES = f"""
WITH requests AS ({REQUESTS}),
offers (request_id, excluded, tier_no, tier, item_id, place) AS (
    SELECT request_id, excluded, 1, 'previous', item_id, rank
    FROM requests JOIN ({LIVE_CANDIDATES}) USING (user_id, scene)
    UNION ALL SELECT request_id, excluded, 2, 'hot', item_id, rank FROM requests, ({LIVE_HOT_LIST}) WHERE rank <= 500
    UNION ALL SELECT request_id, excluded, 3, 'popularity', item_id, rank FROM requests, ({HOT_ITEMS}))
SELECT request_id, item_id, tier, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS rank
FROM (FROM offers QUALIFY tier_no = min(tier_no) OVER (PARTITION BY request_id))
WHERE list_contains(excluded, item_id) IS NOT TRUE"""

CANDIDATE_LISTS_REPLACE = f"""
WITH winners AS (
    FROM ({VALID_REQUESTS})
    QUALIFY row_number() OVER (PARTITION BY user_id, scene ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT user_id, scene, item_id, rank_score AS score, request_id, {AS_OF} + {DAY_MS} AS expires_ms
FROM winners JOIN ({RECOMMEND_WITHOUT_MODEL}) USING (request_id, user_id)
UNION ALL
SELECT user_id, scene, item_id, score, NULL, expires_ms
FROM ({LIVE_CANDIDATES}) ANTI JOIN winners USING (user_id, scene)"""

CANDIDATE_LISTS_HYDRATE = f"""
SELECT user_id, scene, item_id, rank AS list_rank,
       (row_number() OVER (PARTITION BY user_id, scene ORDER BY rank))::INT AS display_rank, {_ITEM_DETAIL_COLUMNS}
FROM ({LIVE_CANDIDATES}) JOIN shop_items USING (item_id) WHERE status = 1"""

ITEM_BATCH_LOOKUP = rf"""
WITH lists AS (
    SELECT lookup_id, [regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                       FOR piece IN string_split(item_ids, ',') IF regexp_matches(piece, '[^\x00-\x20]')] AS ids
    FROM item_lookups)
SELECT lookup_id, list_rank, (row_number() OVER (PARTITION BY lookup_id ORDER BY list_rank))::INT AS display_rank,
       item_id, {_ITEM_DETAIL_COLUMNS}
FROM (SELECT lookup_id, unnest(ids) AS item_id, generate_subscripts(ids, 1)::INT AS list_rank FROM lists)
JOIN shop_items USING (item_id) WHERE status = 1"""

EXPOSURE_CONFIRM = f"""
SELECT user_id, request_id, count(*) AS exposed_count, coalesce(max(size), 0) AS candidate_total,
       candidate_total > 0 AND exposed_count >= candidate_total AS all_exposed, count(rank) AS cache_hits
FROM (SELECT DISTINCT user_id, request_id, item_id {_EXPOSURES} AND request_id <> '')
LEFT JOIN ({LIVE_CACHES}) USING (user_id, item_id) LEFT JOIN ({HOME_LIST_SIZES}) USING (user_id)
GROUP BY user_id, request_id"""

CACHE_EVICT_EXPOSED = f"""
SELECT user_id, item_id, score, times_served, expires_ms
FROM ({LIVE_CACHES}) ANTI JOIN ({_EXPOSURES}) USING (user_id, item_id)"""

CACHE_SERVES_COUNT = f"""
SELECT user_id, item_id, score,
       CASE WHEN rank <= 50 AND serves > 0 THEN (coalesce(times_served, 0) + serves)::INT
            ELSE times_served END AS times_served,
       expires_ms
FROM ({LIVE_CACHES})
LEFT JOIN (SELECT user_id, count(*) AS serves FROM ({VALID_REQUESTS}) GROUP BY user_id) USING (user_id)"""

RECALL_CACHE_REBUILD = f"""
WITH cached AS (
    SELECT user_id, item_id, score, coalesce(times_served, 0) AS times_served, expires_ms FROM ({LIVE_CACHES})),
pooled AS (
    FROM cached
    UNION ALL
    SELECT user_id, item_id, score, 0, {AS_OF} + 3 * {DAY_MS}
    FROM ({LIVE_CANDIDATES}) ANTI JOIN cached USING (user_id, item_id) WHERE scene = 'home')
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY {SCORE_DESC_ORDER}))::INT AS rank
FROM pooled ANTI JOIN ({_EXPOSURES}) USING (user_id, item_id) WHERE times_served < 10 QUALIFY rank <= 50"""
