"""Jobs that build item popularity, the hot list, and the tag and geo indexes used by recall."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.functions.scores import ranking_order
from shelfrank.operators.lists import (
    LIST_KEY,
    with_list_key,
    top_entries_per_list,
    filter_unexpired,
    build_list_entries,
    upsert_lists,
)
from shelfrank.operators.popularity import (
    POPULARITY_SCHEMA,
    top_popular_items,
    item_popularity,
    popularity_history,
    filter_recent_events,
    build_geo_index,
    build_tag_index,
)
from shelfrank.operators.ranks import rank_all
from shelfrank.runtime import materialize, ensure_scan_parallelism
from shelfrank.settings import (
    CACHE_SIZE,
    DEFAULT_AS_OF,
    GEO_CELL_LENGTH,
    GEO_RECALL_SIZE,
    HOT_LIST_SIZE,
    ITEM_COUNTS,
    ITEMS_PER_TAG,
    PAGE_SIZE,
)
from shelfrank.sources.jdbc import (
    Database,
    guard_trailing_space,
    private_database,
    restore_trailing_space,
)
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import SnapshotTable

HEAD_SIZES = {
    "hot": HOT_LIST_SIZE,
    "tag": ITEMS_PER_TAG,
    "geo": GEO_RECALL_SIZE,
    "cache": CACHE_SIZE,
    "candidates": PAGE_SIZE,
}

_LOG_TABLE = "behavior_log"
_POPULARITY_TABLE = "item_popularity"
_POPULARITY_DEFINITION = {
    "item_id": "VARCHAR(768) NOT NULL UNIQUE",
    **dict.fromkeys(ITEM_COUNTS, "BIGINT NOT NULL"),
    "score": "DOUBLE PRECISION NOT NULL",
}


def hot_items(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    size: int = HOT_LIST_SIZE,
) -> DataFrame:
    """Return the top items of the last seven days, scored as ``clicks + 3 * carts + 5 * purchases``."""
    popularity = item_popularity(
        Shop(spark, data_dir, store_dir).recent_log(as_of), as_of
    )
    return top_popular_items(popularity.select("item_id", "score"), size)


def popularity_rebuild(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Replace the popularity table and the hot list, and return the table with each item's ``hot_rank``."""
    shop = Shop(spark, data_dir, store_dir)
    new_popularity = item_popularity(shop.recent_log(as_of), as_of).withColumn(
        "stat_ms", lit(as_of)
    )
    popularity = popularity_table(shop).replace(new_popularity)
    hot_list = shop.lists("hot").replace(
        build_list_entries(with_list_key(top_popular_items(popularity), "hot"), as_of)
    )
    return popularity.join(
        top_popular_items(hot_list).select("item_id", col("rank").alias("hot_rank")),
        "item_id",
        "left",
    )


def tag_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank all items within each tag by tag weight plus popularity."""
    shop = Shop(spark, data_dir, store_dir)
    tags = shop.tags.read()
    entries = build_tag_index(tags, load_popularity_scores(shop, as_of))
    return rank_all(
        entries,
        ["tag_type", "tag_value"],
        ranking_order(),
        data_type="long",
        keys_like=tags,
    )


def geo_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank all active items within each geohash cell by popularity."""
    shop = Shop(spark, data_dir, store_dir)
    entries = build_geo_index(
        shop.catalog.read(), load_popularity_scores(shop, as_of)
    ).drop("item_geohash")
    return rank_all(entries, ["geohash_prefix"], ranking_order(), data_type="long")


def tag_geo_index_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    cell_length: int = GEO_CELL_LENGTH,
) -> DataFrame:
    """Publish rebuilt tag and geo lists with a one-day TTL, and return all entries of both kinds.

    Stored lists missing from the new build are retained until they expire and flagged as ``carried``, so that
    their tag or cell stays available to in-flight requests.
    """
    shop = Shop(spark, data_dir, store_dir)
    popularity = load_popularity_scores(shop, as_of)

    def publish_lists(kind: str, entries: DataFrame, *key_columns: str) -> DataFrame:
        lists_table = shop.lists(kind)
        new_entries = with_list_key(entries, kind, *key_columns).select(
            *LIST_KEY, "item_id", "score"
        )
        published = materialize(upsert_lists(lists_table.read(), new_entries, as_of))
        lists_table.replace(published)
        return published.drop("times_served")

    tag_lists = publish_lists(
        "tag", build_tag_index(shop.tags.read(), popularity), "tag_type", "tag_value"
    )
    geo_lists = publish_lists(
        "geo",
        build_geo_index(shop.catalog.read(), popularity, cell_length),
        "geohash_prefix",
    )
    return tag_lists.unionByName(geo_lists)


def serving_list_heads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the top entries served from each unexpired list, with scores also normalized by the list's maximum."""
    shop = Shop(spark, data_dir, store_dir)
    entries = filter_unexpired(
        reduce(DataFrame.unionByName, [shop.lists(kind).read() for kind in HEAD_SIZES]),
        as_of,
    )
    return top_entries_per_list(entries, HEAD_SIZES).select(
        *LIST_KEY, "item_id", "score", "scaled_score", "rank"
    )


def popularity_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    one_night: bool = False,
) -> DataFrame:
    """Backfill daily popularity snapshots up to ``as_of``, and return the stored history.

    The history is partitioned by ``snapshot_ms``. With ``one_night``, only the ``as_of`` partition is rebuilt.
    """
    shop = Shop(spark, data_dir, store_dir)
    events = shop.log.read()
    output_dir = shop.path("popularity_history")
    history = popularity_history(
        filter_recent_events(events, as_of) if one_night else events, as_of
    )
    if one_night:
        snapshot = history.filter(col("snapshot_ms") == as_of).drop("snapshot_ms")
        snapshot.write.mode("overwrite").parquet(f"{output_dir}/snapshot_ms={as_of}")
    else:
        history.hint("rebalance", "snapshot_ms").write.mode("overwrite").partitionBy(
            "snapshot_ms"
        ).parquet(output_dir)
    return (
        spark.read.schema(history.schema).parquet(output_dir).select(*history.columns)
    )


def popularity_database_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Copy the log to a database, compute popularity from that copy, and overwrite the popularity table there.

    Returns the table as read back from the database. Without ``jdbc_url``, an embedded database is used, which
    requires a local Spark session. An external database must compare ``item_id`` case-sensitively.
    """
    events = Shop(spark, data_dir, store_dir).log.read()
    if jdbc_url:
        return sync_popularity(events, Database(spark, jdbc_url), as_of)
    with private_database(spark) as database:
        return materialize(sync_popularity(events, database, as_of))


def sync_popularity(events: DataFrame, database: Database, as_of: int) -> DataFrame:
    """Run the sync described in :func:`popularity_database_sync` against an open database."""
    database.append(ensure_scan_parallelism(events, "event_id"), _LOG_TABLE)
    # Deduplicate on read: a rerun, or a task retried after its commit, appends the same rows again.
    stored_events = filter_recent_events(
        database.read(_LOG_TABLE, split_by="event_id"), as_of
    ).dropDuplicates(["event_id"])
    popularity = materialize(item_popularity(stored_events, as_of))

    database.create_if_missing(_POPULARITY_TABLE, _POPULARITY_DEFINITION)
    database.overwrite(
        popularity.withColumn("item_id", guard_trailing_space(col("item_id"))),
        _POPULARITY_TABLE,
    )
    return database.read(_POPULARITY_TABLE).withColumn(
        "item_id", restore_trailing_space(col("item_id"))
    )


def popularity_table(shop: Shop) -> SnapshotTable:
    return shop.snapshot_table(
        "item_popularity", f"{POPULARITY_SCHEMA}, stat_ms bigint"
    )


def load_popularity_scores(shop: Shop, as_of: int) -> DataFrame:
    """Read ``item_id, score`` from the popularity table if built for ``as_of``; otherwise compute them from the log."""
    table = popularity_table(shop)
    stored_scores = (
        table.read().filter(col("stat_ms") == as_of).select("item_id", "score")
    )
    if table.numbers() and not stored_scores.isEmpty():
        return stored_scores
    return materialize(
        item_popularity(shop.recent_log(as_of), as_of).select("item_id", "score")
    )
