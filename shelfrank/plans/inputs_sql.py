"""Shared DuckDB SQL fragments. All queries assume the default ``as_of``."""

AS_OF = 1750003200000
DAY_MS = "86400000::BIGINT"
SCORE_DESC_ORDER = "score DESC, item_id DESC"

REQUESTS = """
SELECT DISTINCT request_id, user_id, coalesce(scene, 'home') AS scene, requested_at,
       coalesce(recall_size, 500) AS n, coalesce(exclude_item_ids, []) AS excluded,
       recall_options.enable_vector IS NOT FALSE AS use_vector,
       recall_options.enable_lbs IS NOT FALSE AS use_lbs,
       recall_options.enable_tag IS NOT FALSE AS use_tag,
       coalesce(recall_options.max_km, 50) AS max_km,
       coalesce(recall_options.tag_dimensions, ['item_category', 'brand', 'style', 'price_bucket']) AS dimensions,
       greatest(coalesce(page_cursor, 0), 0)::BIGINT AS page_cursor, coalesce(page_size, 20) AS page_size
FROM feed_requests"""

LIVE_ENTRIES = f"""
SELECT *, (row_number() OVER (PARTITION BY list_kind, list_key, list_subkey ORDER BY {SCORE_DESC_ORDER}))::INT AS rank,
       score / coalesce(nullif(max(score) OVER (PARTITION BY list_kind, list_key, list_subkey), 0), 1) AS scaled_score
FROM serving_lists WHERE expires_ms > {AS_OF}"""

LIVE_HOT_LIST = f"FROM ({LIVE_ENTRIES}) WHERE list_kind = 'hot' AND list_key = '' AND list_subkey = ''"
LIVE_CACHES = f"SELECT list_key AS user_id, * FROM ({LIVE_ENTRIES}) WHERE list_kind = 'cache' AND list_subkey = ''"
LIVE_CANDIDATES = f"""
SELECT list_key AS user_id, list_subkey AS scene, * FROM ({LIVE_ENTRIES}) WHERE list_kind = 'candidates'"""

POSTS = """
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS post
FROM track_messages"""


def member(field_name: str) -> str:
    """Return SQL that extracts a string or numeric field from the ``post`` JSON column as text."""
    return f"""(CASE WHEN json_type(post, '$.{field_name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN json_extract_string(post, '$.{field_name}') END)"""


def parse_integer_sql(expr: str, data_type: str = "INT") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END)"


def truncate_to_bigint_sql(expr: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trunc(TRY_CAST({expr} AS DECIMAL(38, 18))) AS BIGINT) END)"""
