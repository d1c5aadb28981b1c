"""Serve feeds from ranked lists: fallbacks, snapshots and pagination."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from shelfrank.functions.arrays import collect_ordered_list, coalesce_empty_array
from shelfrank.functions.scores import ranking_order
from shelfrank.operators.catalog import DISPLAY_COLUMNS, enrich_with_catalog
from shelfrank.operators.lists import FEED_KEY
from shelfrank.operators.ranks import rank_all, top_n
from shelfrank.operators.skew import (
    HotKeys,
    find_hot_keys_batch,
    lookup_join,
    salted_join,
)
from shelfrank.runtime import materialize
from shelfrank.settings import DEFAULT_LIST_SIZE, HOT_LIST_SIZE, PAGE_SIZE

_CHUNK_ITEMS = 2_000


def get_default_list(
    hot: DataFrame, popularity: DataFrame, n: int = HOT_LIST_SIZE
) -> tuple[str, Column]:
    """Return the tier name and item array for users without a personalized list.

    Uses the hot list. Popularity is only computed as a fallback when the hot list is empty.
    """
    tier, entries = ("popularity", popularity) if hot.isEmpty() else ("hot", hot)
    return (
        tier,
        top_n(entries, ranking_order(), n)
        .agg(collect_ordered_list("rank", "item_id"))
        .scalar(),
    )


def _asked_for(
    lists: DataFrame, requests: DataFrame, hot_list_keys: HotKeys
) -> DataFrame:
    """Filter stored lists to the requested feeds, to avoid counting or sorting other users' lists."""
    feeds = requests.select(*FEED_KEY).distinct()
    return lookup_join(
        lists,
        feeds,
        FEED_KEY,
        "left_semi",
        most_rows=requests.count(),
        hot=hot_list_keys,
    )


def build_fallback_lists(
    requests: DataFrame, previous: DataFrame, default_list: tuple[str, Column] | None
) -> DataFrame:
    """Return ``request_id, item_id, tier, rank`` from each request's previous list, or else the default list.

    The tier is chosen before exclusions are applied, so a request that excludes every item gets no rows.
    Lists are joined to requests in fixed-size chunks, regardless of list length.
    """
    hot_list_keys, hot_feed_keys = find_hot_keys_batch(
        [(previous, FEED_KEY, 1), (requests, FEED_KEY, DEFAULT_LIST_SIZE)]
    )
    ranked = rank_all(
        _asked_for(previous, requests, hot_list_keys),
        FEED_KEY,
        ranking_order(),
        hot=hot_list_keys,
    )
    chunks = ranked.groupBy(
        *FEED_KEY, ceil(col("rank") / _CHUNK_ITEMS).alias("chunk")
    ).agg(
        collect_ordered_list("rank", "item_id").alias("items"),
        lit("previous").alias("tier"),
    )
    feed_requests = requests.select("request_id", *FEED_KEY, "excluded")
    join_type = "left" if default_list else "inner"
    joined = salted_join(
        feed_requests,
        chunks,
        FEED_KEY,
        join_type,
        fan_out=DEFAULT_LIST_SIZE,
        hot=hot_feed_keys,
    )
    if default_list:
        tier, items = default_list
        joined = joined.withColumns(
            {"tier": coalesce("tier", lit(tier)), "items": coalesce("items", items)}
        )

    preceding_chunks = (
        Window.partitionBy("request_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        joined.withColumn("items", array_except("items", "excluded"))
        .withColumn(
            "before", coalesce(F.sum(size("items")).over(preceding_chunks), lit(0))
        )
        .select(
            "request_id",
            "tier",
            "before",
            posexplode("items").alias("place", "item_id"),
        )
        .select(
            "request_id",
            "item_id",
            "tier",
            (col("before") + col("place") + 1).cast("int").alias("rank"),
        )
    )


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect each request's ``item_ids`` in rank order, with reciprocal-rank ``scores`` to preserve it when stored."""
    lists = ranked.groupBy("request_id").agg(
        collect_ordered_list("rank", "item_id").alias("item_ids")
    )
    return lists.withColumn(
        "scores", transform("item_ids", lambda _, index: 1 / (index + 1))
    )


def build_snapshots(
    requests: DataFrame, lists: DataFrame, catalog: DataFrame, default_version: str
) -> DataFrame:
    """Build one snapshot row per request, with its list and the active items on its first page.

    ``lists`` has ``request_id, item_ids, scores, model_version`` and is read several times.
    """
    top_items = lists.select(
        "request_id",
        posexplode(F.slice("item_ids", 1, PAGE_SIZE)).alias("place", "item_id"),
    )
    active = enrich_with_catalog(top_items, catalog, columns=())
    first_pages = active.groupBy("request_id").agg(
        collect_ordered_list("place", "item_id").alias("first_page")
    )
    return (
        requests.join(lists, "request_id", "left")
        .join(first_pages, "request_id", "left")
        .select(
            "request_id",
            *FEED_KEY,
            "trigger_type",
            to_json(coalesce_empty_array("item_ids")).alias("item_ids_json"),
            coalesce("model_version", lit(default_version)).alias("model_version"),
            size(coalesce_empty_array("item_ids")).alias("candidate_size"),
            coalesce_empty_array("first_page").alias("first_page"),
            coalesce_empty_array("scores").alias("scores"),
            "requested_at",
        )
    )


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Explode the lists from :func:`build_snapshots` into ``user_id, scene, item_id, score`` rows."""
    item_ids = from_json("item_ids_json", "array<string>")
    return snapshots.select(
        *FEED_KEY, inline(arrays_zip(item_ids, "scores")).alias("item_id", "score")
    )


def build_display_lists(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the active candidates with their original ``list_rank`` and a consecutive ``display_rank``."""
    hot_list_keys, hot_item_keys = find_hot_keys_batch(
        [(candidates, FEED_KEY, 1), (candidates, ["item_id"], 1)]
    )
    ranked = rank_all(
        candidates, FEED_KEY, ranking_order(), "list_rank", hot=hot_list_keys
    )
    active = enrich_with_catalog(ranked, catalog, hot=hot_item_keys)
    displayed = rank_all(
        active, FEED_KEY, ["list_rank"], "display_rank", hot=hot_list_keys
    )
    return displayed.select(
        *FEED_KEY, "item_id", "list_rank", "display_rank", *DISPLAY_COLUMNS
    )


def pages(requests: DataFrame, candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each request's page of its stored list. Inactive items are dropped, so a page may be short.

    Each distinct page is computed once and joins only the ranks in its own range.
    """
    page_key = [*FEED_KEY, "page_cursor", "page_size"]
    cursor = col("page_cursor").cast("long")
    list_skew_specs = [(candidates, FEED_KEY, 1), (candidates, ["item_id"], 1)]
    request_skew_specs = [(requests, FEED_KEY, 1), (requests, page_key, PAGE_SIZE)]
    hot_list_keys, hot_item_keys, hot_feed_keys, hot_page_keys = find_hot_keys_batch(
        list_skew_specs + request_skew_specs
    )
    lists = _asked_for(candidates, requests, hot_list_keys)

    totals = lists.groupBy(*FEED_KEY).agg(count("*").alias("total"))
    distinct_pages = salted_join(
        requests.select(*page_key).distinct(), totals, FEED_KEY, hot=hot_feed_keys
    )
    next_cursor = greatest(cursor, least(cursor + col("page_size"), "total"))
    distinct_pages = materialize(distinct_pages.withColumn("next_cursor", next_cursor))

    rank_range = when(col("next_cursor") > cursor, sequence(cursor + 1, "next_cursor"))
    ranked = rank_all(
        lists, FEED_KEY, ranking_order(), data_type="long", hot=hot_list_keys
    )
    entries = distinct_pages.select(*page_key, explode(rank_range).alias("rank")).join(
        ranked, [*FEED_KEY, "rank"]
    )
    contents = (
        enrich_with_catalog(entries, catalog, hot=hot_item_keys)
        .groupBy(*page_key)
        .agg(
            collect_ordered_list("rank", struct("item_id", *DISPLAY_COLUMNS)).alias(
                "page_items"
            )
        )
    )

    page_requests = requests.select("request_id", *page_key)
    page_data = distinct_pages.join(contents, page_key, "left")
    responses = salted_join(
        page_requests, page_data, page_key, "left", fan_out=PAGE_SIZE, hot=hot_page_keys
    )
    return responses.select(
        "request_id",
        coalesce("total", lit(0)).cast("int").alias("total"),
        coalesce("next_cursor", cursor).cast("int").alias("next_cursor"),
        coalesce(col("next_cursor") < col("total"), lit(False)).alias("has_more"),
        isnull("total").alias("cache_miss"),
        coalesce_empty_array("page_items").alias("page_items"),
    )
