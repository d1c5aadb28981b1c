"""DuckDB SQL equivalents of the import jobs."""

from shelfrank.plans.inputs_sql import parse_integer_sql

_CSV_RECORDS = """
SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM import_lines WHERE line_no <> 1"""

_BEHAVIOR_LINES = rf"""
WITH trimmed AS (
    SELECT *, regexp_replace(fields[3], '^\s+|\s+$', '', 'g') AS code,
              regexp_replace(fields[6], '^\s+|\s+$', '', 'g') AS moment
    FROM ({_CSV_RECORDS}) WHERE file_kind = 'behavior'),
typed AS (
    SELECT *, {parse_integer_sql("code")} AS behavior_type, {parse_integer_sql("moment", "BIGINT")} AS number,
           CASE WHEN regexp_full_match(moment, '\d{{4}}-\d\d?-\d\d? ([01]?\d|2[0-3])')
                THEN epoch_ms(try_strptime(moment, '%Y-%m-%d %H')) - 8 * 3600000
                WHEN number < 10000000000 THEN number * 1000 ELSE number END AS event_ms
    FROM trimmed)
SELECT *, CASE WHEN len(fields) < 6 THEN 'short_row' WHEN behavior_type IS NULL THEN 'bad_behavior'
               WHEN event_ms IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome
FROM typed"""

_ITEM_LINES = f"""
SELECT *, CASE WHEN len(fields) < 3 THEN 'short_row' WHEN fields[1] = '' THEN 'empty_item_id'
               ELSE 'accepted' END AS outcome
FROM ({_CSV_RECORDS}) WHERE file_kind = 'item'"""

IMPORT_REJECT_REPORT = f"""
SELECT file_name, file_kind, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM (({_BEHAVIOR_LINES}) UNION ALL BY NAME ({_ITEM_LINES})) GROUP BY ALL"""

IMPORT_BEHAVIOR_FILES = f"""
SELECT line_id, fields[1] AS user_id, fields[2] AS item_id, behavior_type, nullif(fields[4], '') AS user_geohash,
       nullif(fields[5], '') AS item_category, event_ms, 'home' AS scene, 'import' AS source
FROM ({_BEHAVIOR_LINES}) WHERE outcome = 'accepted'"""

IMPORT_ITEM_FILES = f"""
SELECT * EXCLUDE (created_at, updated_at), false AS is_new FROM shop_items
UNION ALL
SELECT fields[1], '商品 ' || fields[1], nullif(fields[3], ''), nullif(fields[2], ''), 'unknown', 'default', '0_100',
       99::DECIMAL(10, 2), '', 1, true
FROM ({_ITEM_LINES}) WHERE outcome = 'accepted' AND fields[1] NOT IN (SELECT item_id FROM shop_items)
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_id) = 1"""


def _upsert_tags_sql(catalog_sql: str) -> str:
    return f"""
WITH items AS ({catalog_sql}),
derived (item_id, tag_type, tag_value) AS (
    SELECT item_id, 'item_category', item_category FROM items WHERE item_category IS NOT NULL
    UNION ALL SELECT item_id, 'brand', brand FROM items WHERE brand <> ''
    UNION ALL SELECT item_id, 'price_bucket', price_bucket FROM items WHERE price_bucket <> '')
SELECT item_id, tag_type, tag_value, CASE WHEN derived.item_id IS NULL THEN weight ELSE 1 END AS weight,
       CASE WHEN tag_id IS NULL THEN 'inserted' WHEN derived.item_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM item_tags FULL JOIN derived USING (item_id, tag_type, tag_value)"""


ITEM_TAGS_UPSERT = _upsert_tags_sql("FROM shop_items")

RAW_IMPORT_RUN = f"""
WITH listed AS (
    SELECT count(DISTINCT fields[1]) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome <> 'accepted') AS skipped FROM ({_ITEM_LINES})),
logged AS (
    SELECT count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome <> 'accepted') AS skipped FROM ({_BEHAVIOR_LINES})),
balances (target_table, rows_before, rows_added, lines_skipped) AS (
    SELECT 'raw_item', 0, accepted, skipped FROM listed
    UNION ALL SELECT 'shop_items', (SELECT count(*) FROM shop_items),
                     (SELECT count(*) FROM ({IMPORT_ITEM_FILES}) WHERE is_new), skipped FROM listed
    UNION ALL SELECT 'raw_behavior', 0, accepted, skipped FROM logged
    UNION ALL SELECT 'behavior_log', (SELECT count(*) FROM behavior_log), accepted, skipped FROM logged
    UNION ALL SELECT 'item_tags', (SELECT count(*) FROM item_tags), count(*), 0
              FROM ({_upsert_tags_sql(IMPORT_ITEM_FILES)}) WHERE outcome = 'inserted')
SELECT target_table, rows_before, rows_added, rows_before + rows_added AS rows_after, lines_skipped FROM balances"""
