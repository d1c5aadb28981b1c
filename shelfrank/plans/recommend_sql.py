"""Ranking without a model in DuckDB SQL."""

from shelfrank.plans.recall_sql import RANKABLE_ROWS, RECALL_MERGE

RECOMMEND_WITHOUT_MODEL = f"""
WITH merged AS ({RECALL_MERGE})
SELECT * EXCLUDE (n), 0::DOUBLE AS ctr, 0::DOUBLE AS cvr, recall_score AS rank_score,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(recall_score, 9) DESC, item_id DESC))::INT AS rank
FROM ({RANKABLE_ROWS}) QUALIFY rank <= n"""
