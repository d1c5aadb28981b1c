"""DuckDB SQL equivalents of the popularity and index jobs."""

from shelfrank.plans.inputs_sql import AS_OF, SCORE_DESC_ORDER, DAY_MS, LIVE_ENTRIES

COUNTS_AND_SCORE = """
count(*) FILTER (behavior_type = 0) AS exposure_cnt_7d, count(*) FILTER (behavior_type = 1) AS click_cnt_7d,
count(*) FILTER (behavior_type = 3) AS cart_cnt_7d, count(*) FILTER (behavior_type = 4) AS purchase_cnt_7d,
(click_cnt_7d + 3 * cart_cnt_7d + 5 * purchase_cnt_7d)::DOUBLE AS score"""

POPULARITY = f"""
SELECT item_id, {COUNTS_AND_SCORE} FROM behavior_log WHERE event_ms >= {AS_OF} - 7 * {DAY_MS} GROUP BY item_id"""

POPULARITY_DATABASE_SYNC = POPULARITY

HOT_ITEMS = f"""
SELECT item_id, score, (row_number() OVER (ORDER BY {SCORE_DESC_ORDER}))::INT AS rank
FROM ({POPULARITY}) QUALIFY rank <= 500"""

POPULARITY_REBUILD = f"""
SELECT popular.*, {AS_OF} AS stat_ms, rank AS hot_rank
FROM ({POPULARITY}) popular LEFT JOIN ({HOT_ITEMS}) USING (item_id)"""

TAG_INDEX = f"""
SELECT *, row_number() OVER (PARTITION BY tag_type, tag_value ORDER BY {SCORE_DESC_ORDER}) AS rank
FROM (SELECT tag_type, tag_value, item_id, weight + coalesce(score, 0) AS score
      FROM item_tags LEFT JOIN ({POPULARITY}) USING (item_id))"""

GEO_INDEX = f"""
SELECT *, row_number() OVER (PARTITION BY geohash_prefix ORDER BY {SCORE_DESC_ORDER}) AS rank
FROM (SELECT item_id, left(item_geohash, 5) AS geohash_prefix, item_category, coalesce(score, 1) AS score
      FROM shop_items LEFT JOIN ({POPULARITY}) USING (item_id) WHERE status = 1 AND item_geohash IS NOT NULL)"""

TAG_GEO_INDEX_PUBLISH = f"""
WITH fresh (list_kind, list_key, list_subkey, item_id, score) AS (
    SELECT 'tag', tag_type, tag_value, item_id, score FROM ({TAG_INDEX})
    UNION ALL SELECT 'geo', geohash_prefix, '', item_id, score FROM ({GEO_INDEX}))
SELECT *, {AS_OF} + {DAY_MS} AS expires_ms, false AS carried FROM fresh
UNION ALL
SELECT * EXCLUDE (times_served), true FROM serving_lists ANTI JOIN fresh USING (list_kind, list_key, list_subkey)
WHERE list_kind IN ('tag', 'geo') AND expires_ms > {AS_OF}"""

SERVING_LIST_HEADS = f"""
SELECT list_kind, list_key, list_subkey, item_id, score, scaled_score, rank FROM ({LIVE_ENTRIES})
WHERE rank <= CASE list_kind WHEN 'hot' THEN 500 WHEN 'tag' THEN 60 WHEN 'geo' THEN 200 WHEN 'cache' THEN 50
                             WHEN 'candidates' THEN 20 END"""

POPULARITY_DAILY_BACKFILL = f"""
WITH nights AS (
    SELECT DISTINCT {AS_OF} + ((event_ms - {AS_OF}) // {DAY_MS} + step) * {DAY_MS} AS snapshot_ms
    FROM behavior_log, range(9) steps (step))
SELECT snapshot_ms, item_id, {COUNTS_AND_SCORE}
FROM nights JOIN behavior_log ON snapshot_ms - 7 * {DAY_MS} <= event_ms AND event_ms < snapshot_ms
WHERE snapshot_ms <= {AS_OF} GROUP BY snapshot_ms, item_id"""
