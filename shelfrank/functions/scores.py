"""Column expressions for comparing, normalizing and looking up scores."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, desc, rint, when

# Computed scores tie when equal to nine decimal places, so floating-point summation order never affects ranking.
SCORE_SCALE = 1e9


def quantize_score(score: Column | str) -> Column:
    return rint((col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def ranking_order(
    score: Column | str = "score", tie_break: Column | str = "item_id"
) -> list[Column]:
    """Return the sort order used by all rankings: score descending, then id descending as a string."""
    return [desc(score), desc(tie_break)]


def normalize_by_max(score: Column, max_score: Column) -> Column:
    """Return ``score / max_score``, dividing by 1 if ``max_score`` is 0."""
    return score / when(max_score == 0, 1.0).otherwise(max_score)


def lookup_constant(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping of constants. Return null if it is not found."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()]
    )
