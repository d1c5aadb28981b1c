"""Recall in DuckDB SQL. The queries use brute-force search and are only suitable for test-sized tables."""

from shelfrank.plans.indexes_sql import GEO_INDEX, TAG_INDEX
from shelfrank.plans.inputs_sql import (
    SCORE_DESC_ORDER,
    LIVE_CACHES,
    LIVE_HOT_LIST,
    REQUESTS,
)
from shelfrank.plans.profiles_sql import (
    MULTI_TAG_PREFERENCES,
    USER_CATEGORY_PREFERENCES,
    USER_LAST_GEO,
)
from shelfrank.plans.vectors_sql import ITEM_VECTORS, USER_VECTORS

VALID_REQUESTS = f"FROM ({REQUESTS}) WHERE n BETWEEN 1 AND 2000"

_SCALED_SUM = """
sum(favorite.score * entry.score)
/ coalesce(nullif(max(sum(favorite.score * entry.score)) OVER (PARTITION BY request_id), 0), 1)"""

VECTOR_RECALL_EXACT = f"""
SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, item_id DESC))::INT AS rank
FROM (SELECT request_id, item_id, user_id,
             coalesce(list_dot_product(user_vector, item_vector) / nullif(sqrt(
                 list_dot_product(user_vector, user_vector) * list_dot_product(item_vector, item_vector)), 0), 0) score
      FROM ({REQUESTS}) JOIN ({USER_VECTORS}) USING (user_id), ({ITEM_VECTORS}) WHERE use_vector)
QUALIFY rank <= 500"""

GEO_RECALL = f"""
SELECT request_id, item_id, user_id, score, rank::INT AS rank
FROM ({REQUESTS}) JOIN ({USER_LAST_GEO}) USING (user_id) JOIN ({GEO_INDEX}) ON geohash_prefix = left(last_geo, 5)
WHERE use_lbs AND rank <= 200"""

TAG_RECALL = f"""
SELECT request_id, item_id, user_id, {_SCALED_SUM} AS score
FROM ({REQUESTS}) JOIN ({USER_CATEGORY_PREFERENCES}) favorite USING (user_id)
JOIN ({TAG_INDEX}) entry ON tag_type = 'item_category' AND tag_value = item_category
WHERE use_tag AND favorite.rank <= 10 AND entry.rank <= 60 GROUP BY request_id, item_id, user_id"""

CACHE_RECALL = f"""
SELECT request_id, item_id, user_id, score, rank FROM ({REQUESTS}) JOIN ({LIVE_CACHES}) USING (user_id)
WHERE rank <= 50"""

MULTI_TAG_RECALL = f"""
WITH favorite AS (
    FROM ({MULTI_TAG_PREFERENCES})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tag_type || ':' || tag_value DESC) <= 10)
SELECT request_id, item_id, count(*)::INT AS tag_count, {_SCALED_SUM} AS score
FROM ({REQUESTS}) JOIN favorite USING (user_id) JOIN ({TAG_INDEX}) entry USING (tag_type, tag_value)
WHERE use_tag AND list_contains(dimensions, tag_type) AND entry.rank <= 60 GROUP BY request_id, item_id"""

GEO_RADIUS_RECALL = f"""
WITH places AS ({USER_LAST_GEO}),
geohashes (geohash) AS (SELECT last_geo FROM places UNION SELECT item_geohash FROM shop_items),
halvings AS (
    SELECT geohash, step % 2 = 0 AS is_lon,
           ((((instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[step // 5 + 1]) - 1) >> (4 - step % 5)) & 1) * 2 - 1)
           * pow(0.5, step // 2 + 1) AS shift
    FROM geohashes, range(60) steps (step)
    WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{1,12}}') AND step < 5 * length(geohash)),
centers AS (
    SELECT geohash, radians(90 * sum(shift) FILTER (NOT is_lon)) AS lat, radians(180 * sum(shift) FILTER (is_lon)) lon
    FROM halvings GROUP BY geohash),
measured AS (
    SELECT request_id, item_id, score, max_km,
           2 * 6371 * asin(sqrt(least(1, pow(sin((there.lat - here.lat) / 2), 2)
               + cos(here.lat) * cos(there.lat) * pow(sin((there.lon - here.lon) / 2), 2)))) AS distance_km
    FROM ({REQUESTS}) JOIN places USING (user_id) JOIN centers here ON here.geohash = last_geo,
         shop_items JOIN ({GEO_INDEX}) USING (item_id) JOIN centers there ON there.geohash = item_geohash
    WHERE use_lbs)
SELECT request_id, item_id, distance_km, score,
       (row_number() OVER (PARTITION BY request_id ORDER BY {SCORE_DESC_ORDER}))::INT AS rank
FROM measured WHERE distance_km <= max_km QUALIFY rank <= 200"""

RECALL_MERGE = f"""
WITH found (request_id, item_id, user_id, place, channel, weighted) AS (
    SELECT request_id, item_id, user_id, 1, 'vector', 0.5 * score FROM ({VECTOR_RECALL_EXACT})
    UNION ALL SELECT request_id, item_id, user_id, 2, 'lbs', 0.15 * score FROM ({GEO_RECALL})
    UNION ALL SELECT request_id, item_id, user_id, 3, 'tag', 0.2 * score FROM ({TAG_RECALL})
    UNION ALL SELECT request_id, item_id, user_id, 4, 'cache', 0.15 * score FROM ({CACHE_RECALL}))
SELECT request_id, item_id, user_id, list(channel ORDER BY place) AS channels,
       sum(weighted ORDER BY place) AS recall_score
FROM found GROUP BY request_id, item_id, user_id"""

# The next two fragments require a CTE named "merged" that holds the merged channels.
_HOT_ROWS = f"""
SELECT request_id, item_id, user_id, ['hot'] AS channels, scaled_score AS recall_score, rank
FROM ({VALID_REQUESTS}) ANTI JOIN merged USING (request_id) JOIN ({LIVE_HOT_LIST}) ON rank <= n"""

RANKABLE_ROWS = f"""
SELECT request_id, item_id, user_id, channels, recall_score, n
FROM (FROM merged UNION ALL BY NAME ({_HOT_ROWS})) JOIN ({VALID_REQUESTS}) USING (request_id, user_id)
WHERE list_contains(excluded, item_id) IS NOT TRUE"""

HOT_RECALL = f"WITH merged AS ({RECALL_MERGE}) {_HOT_ROWS}"

RECALL_DIAGNOSTICS = f"""
WITH merged AS ({RECALL_MERGE}),
reaching AS (SELECT request_id, count(*) AS reached FROM ({RANKABLE_ROWS}) GROUP BY request_id)
SELECT request_id,
       (count(*) FILTER ('vector' IN channels))::INT AS vector_size,
       (count(*) FILTER ('lbs' IN channels))::INT AS lbs_size,
       (count(*) FILTER ('tag' IN channels))::INT AS tag_size,
       (count(*) FILTER ('cache' IN channels))::INT AS cache_size,
       count(item_id) = 0 AS recall_empty, coalesce(max(reached), 0)::INT AS merged_size
FROM ({VALID_REQUESTS}) LEFT JOIN merged USING (request_id) LEFT JOIN reaching USING (request_id)
GROUP BY request_id"""

RECALL_SIZE_HISTOGRAMS = f"""
WITH diagnosed AS (FROM ({RECALL_DIAGNOSTICS}) JOIN ({REQUESTS}) USING (request_id)),
sizes (channel, size) AS (
    SELECT 'vector', vector_size FROM diagnosed WHERE use_vector
    UNION ALL SELECT 'lbs', lbs_size FROM diagnosed WHERE use_lbs
    UNION ALL SELECT 'tag', tag_size FROM diagnosed WHERE use_tag
    UNION ALL SELECT 'cache', cache_size FROM diagnosed)
SELECT 'channel_size' AS metric, label, upper_bound,
       (SELECT count(*) FROM sizes WHERE channel = label AND size <= upper_bound::DOUBLE) AS request_count
FROM unnest(['vector', 'lbs', 'tag', 'cache']) channels (label),
     unnest(['0', '1', '5', '20', '50', '100', '200', '500', '1000', '+Inf']) bounds (upper_bound)
UNION ALL SELECT 'fallback', 'recall_empty', '', count(*) FROM diagnosed WHERE recall_empty"""
