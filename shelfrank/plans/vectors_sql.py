"""Vector similarity queries in DuckDB SQL."""

from shelfrank.plans.inputs_sql import LIVE_CANDIDATES

USER_VECTORS = """
SELECT owner_id AS user_id, embedding::DOUBLE[] AS user_vector FROM tower_vectors WHERE owner_kind = 'user'"""

ITEM_VECTORS = """
SELECT owner_id AS item_id, embedding::DOUBLE[] AS item_vector FROM tower_vectors WHERE owner_kind = 'item'"""

PAIR_SIMILARITY = f"""
SELECT user_id, item_id, list_dot_product(user_vector, item_vector) AS score
FROM (SELECT DISTINCT user_id, item_id FROM ({LIVE_CANDIDATES}))
LEFT JOIN ({USER_VECTORS}) USING (user_id) LEFT JOIN ({ITEM_VECTORS}) USING (item_id)"""
