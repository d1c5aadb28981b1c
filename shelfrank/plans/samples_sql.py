"""DuckDB SQL for the training sample jobs that do not use random sampling."""

from shelfrank.plans.inputs_sql import AS_OF, DAY_MS
from shelfrank.plans.profiles_sql import FIRST_EXPOSURES

NEGATIVE_POOL = """
SELECT *, (row_number() OVER (ORDER BY event_count DESC, item_id DESC))::INT AS rank
FROM (SELECT item_id, count(*) AS event_count FROM behavior_log GROUP BY item_id) QUALIFY rank <= 50000"""

TRAINING_WINDOW_LABELS = f"""
SELECT event_id, user_id, item_id, event_ms, CASE WHEN behavior_type IN (1, 4) THEN 1 END AS ctr_label,
       ctr_label * max((behavior_type = 4)::INT) OVER (PARTITION BY user_id, item_id) AS cvr_label,
       event_ms - 1 AS feature_time
FROM behavior_log WHERE behavior_type BETWEEN 1 AND 4 AND event_ms >= {AS_OF} - 7 * {DAY_MS} AND event_ms < {AS_OF}"""

TIME_SPLIT_GUARD = """
SELECT event_id, user_id, item_id, event_ms, epoch_ms(date_trunc('millisecond', updated_at)) AS feature_time,
       count(*) FILTER ((feature_time < event_ms) IS NOT TRUE) OVER () AS dropped_total
FROM behavior_log LEFT JOIN shop_items USING (item_id) WHERE behavior_type BETWEEN 1 AND 4
QUALIFY feature_time < event_ms"""

EXPOSURE_NEGATIVES = f"""
SELECT user_id, request_id, item_id, event_ms, event_ms - 1 AS feature_time, 0 AS ctr_label, 0 AS cvr_label
FROM ({FIRST_EXPOSURES})
ANTI JOIN (FROM behavior_log WHERE behavior_type IN (1, 4)) USING (user_id, request_id, item_id)"""
