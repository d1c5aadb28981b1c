"""Item catalog and tag operations."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from shelfrank.functions.times import utc_timestamp
from shelfrank.operators.ranks import position
from shelfrank.operators.skew import HotKeys, salted_join
from shelfrank.settings import ACTIVE, CROSS_FEATURES

TAG_KEY = ["item_id", "tag_type", "tag_value"]
DISPLAY_COLUMNS = (
    "title",
    "item_category",
    "price",
    "image_url",
    "brand",
    "price_bucket",
)

# Default values for imported items that have no metadata yet.
PLACEHOLDER_TITLE_PREFIX = "商品 "
PLACEHOLDERS = {
    "brand": "unknown",
    "style_tags": "default",
    "price_bucket": "0_100",
    "price": Decimal("99.00"),
    "image_url": "",
    "status": ACTIVE,
}

_ID_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def active_items(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("status") == ACTIVE)


def insert_missing_items(
    catalog: DataFrame, raw_items: DataFrame, created_ms: int
) -> DataFrame:
    """Add a placeholder row for each raw item missing from the catalog. Existing items are unchanged."""
    now = utc_timestamp(lit(created_ms))
    new_items = raw_items.join(catalog, "item_id", "left_anti").withColumns(
        {name: lit(value) for name, value in PLACEHOLDERS.items()}
        | {
            "title": concat(lit(PLACEHOLDER_TITLE_PREFIX), "item_id"),
            "created_at": now,
            "updated_at": now,
        }
    )
    return catalog.unionByName(new_items.select(*catalog.columns))


def derive_tags(catalog: DataFrame) -> DataFrame:
    """Unpivot category, brand and price bucket into tags of weight 1. Only a category may be an empty string."""
    tags = catalog.unpivot(
        "item_id", list(CROSS_FEATURES), "tag_type", "tag_value"
    ).dropna(subset="tag_value")
    is_valid = (col("tag_value") != "") | (col("tag_type") == "item_category")
    return tags.filter(is_valid).withColumn("weight", lit(1.0))


def upsert_tags(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new tags and update existing weights, with an ``outcome`` per tag. Stale tags are kept."""
    merged = existing.select(*TAG_KEY, col("weight").alias("old")).join(
        incoming.select(*TAG_KEY, col("weight").alias("new")), TAG_KEY, "full"
    )
    outcome = (
        when(isnull("old"), "inserted").when(isnull("new"), "kept").otherwise("updated")
    )
    return merged.select(
        *TAG_KEY, coalesce("new", "old").alias("weight"), outcome.alias("outcome")
    )


def enrich_with_catalog(
    df: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str] = DISPLAY_COLUMNS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join catalog columns onto each row, dropping unknown and inactive items."""
    return salted_join(
        df, active_items(catalog).select("item_id", *columns), ["item_id"], hot=hot
    )


def look_up_items(lookups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the active items in each lookup's comma-separated ``item_ids``, preserving order and duplicates.

    IDs are trimmed of spaces and control characters. ``list_rank`` numbers all IDs that are non-empty after
    trimming, and ``display_rank`` only the matched ones. Each lookup yields at most one row per listed ID.
    """
    ids = array_remove(
        transform(
            split("item_ids", ","), lambda token: btrim(token, lit(_ID_TRIM_CHARS))
        ),
        "",
    )
    requested_items = lookups.select(
        "lookup_id", posexplode(ids).alias("place", "item_id")
    )
    ranks = (col("place") + 1).alias("list_rank"), position(
        ["lookup_id"], ["place"]
    ).alias("display_rank")
    return enrich_with_catalog(requested_items, catalog).select(
        "lookup_id", *ranks, "item_id", *DISPLAY_COLUMNS
    )
