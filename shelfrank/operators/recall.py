"""Recall: retrieve the candidates to rank for each request.

Computation is shared across requests where possible. A channel depends only on the user and is computed once
per user, as a bounded number of ``user_id, item_id, score`` rows. Merging and scoring run once per audience:
a user and a set of enabled channels. The resulting bounded lists are joined to the requests as arrays, so
exclusions and size limits are applied within each request's row. With a ``placement`` by user, requests are
shuffled to the lists' partitions; every step from the merge onward must then use the same ``placement``.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.arrays import collect_ordered_list, coalesce_empty_array
from shelfrank.functions.scores import ranking_order, quantize_score
from shelfrank.operators.popularity import geo_cell
from shelfrank.operators.ranks import scale_by_max, top_n, top_n_per_key
from shelfrank.operators.requests import AUDIENCE_KEY, is_channel_enabled
from shelfrank.operators.skew import (
    SALT_COL,
    HotKeys,
    SaltedPartitioning,
    join_groups,
    salted_join,
)
from shelfrank.runtime import materialize, repartition_by_keys, with_columns_no_pushdown
from shelfrank.settings import (
    CACHE_SIZE,
    CHANNEL_WEIGHTS,
    DEFAULT_LIST_SIZE,
    GEO_CELL_LENGTH,
    GEO_RECALL_SIZE,
    ITEMS_PER_TAG,
    MAX_LIST_SIZE,
    TAGS_PER_USER,
)

HISTOGRAM_BOUNDS = (0, 1, 5, 20, 50, 100, 200, 500, 1000)
RESULT_DETAIL_COLUMNS = ("channels", "recall_score", "ctr", "cvr", "rank_score")

_TAG_KEY = ["tag_type", "tag_value"]


def join_lists(
    df: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    list_size: int,
    hot: HotKeys | None = None,
    placement: SaltedPartitioning | None = None,
) -> DataFrame:
    """Join each row to all ``entries`` for its key, which must already be limited to about ``list_size`` per key."""
    entry = struct(*[name for name in entries.columns if name not in (*keys, SALT_COL)])
    aggregates = [collect_list(entry).alias("entries")]
    joined = join_groups(
        df, entries, keys, aggregates, fan_out=list_size, hot=hot, placement=placement
    )
    return joined.select(*df.columns, inline("entries"))


def recall_by_geo(
    user_locations: DataFrame,
    geo_index: DataFrame,
    n: int = GEO_RECALL_SIZE,
    cell_length: int = GEO_CELL_LENGTH,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the top ``n`` items in each user's ``last_geo`` cell, with their index score and ``rank``."""
    cell_key = ["geohash_prefix"]
    top_items = top_n_per_key(
        geo_index.select(*cell_key, "item_id", "score"), cell_key, ranking_order(), n
    )
    user_cells = user_locations.select(
        "user_id", geo_cell("last_geo", cell_length).alias(*cell_key)
    )
    return join_lists(user_cells, top_items, cell_key, n, hot).drop(*cell_key)


def recall_by_tags(
    favorite_tags: DataFrame,
    tag_index: DataFrame,
    keys: Sequence[str] = ("user_id",),
    n: int = ITEMS_PER_TAG,
    hot: HotKeys | None = None,
    most_favorites: int = 0,
) -> DataFrame:
    """Return the top ``n`` items for each favorite tag, scored by preference times index score.

    An item's scores are summed over its ``tag_count`` tags and normalized so that the top item scores 1.
    ``most_favorites`` is an optional upper bound on the rows in ``favorite_tags``, used to size the shuffle.
    """
    top_items = top_n_per_key(tag_index, _TAG_KEY, ranking_order(), n).drop("rank")
    candidates = join_lists(
        favorite_tags.select(*keys, *_TAG_KEY, col("score").alias("preference")),
        top_items,
        _TAG_KEY,
        n,
        hot,
    )
    candidates = candidates.select(
        *keys, "item_id", (col("preference") * col("score")).alias("score")
    )
    item_scores = (
        repartition_by_keys(candidates, *keys, most_rows=most_favorites * n)
        .groupBy(*keys, "item_id")
        .agg(count("*").cast("int").alias("tag_count"), F.sum("score").alias("score"))
    )
    return item_scores.withColumn("score", scale_by_max(keys))


def recall_from_cache(cache: DataFrame, n: int = CACHE_SIZE) -> DataFrame:
    """Return each user's top ``n`` cached items, with their stored score and ``rank``."""
    return top_n_per_key(
        cache.select("user_id", "item_id", "score"), ["user_id"], ranking_order(), n
    )


def join_enabled_requests(
    requests: DataFrame, channel: str, candidates: DataFrame
) -> DataFrame:
    """Join a channel's candidates to every request that has the channel enabled."""
    enabled_requests = requests.filter(is_channel_enabled(channel)).select(
        "request_id", "user_id"
    )
    return join_lists(enabled_requests, candidates, ["user_id"], DEFAULT_LIST_SIZE)


def recall_by_tag_dimensions(
    requests: DataFrame, favorite_tags: DataFrame, tag_index: DataFrame
) -> DataFrame:
    """Run tag recall using only the user's favorite tags whose type is in the request's ``tag_dimensions``."""
    keys = ["user_id", "tag_dimensions"]
    enabled_requests = requests.filter(is_channel_enabled("tag")).select(
        "request_id", *keys
    )
    tags = enabled_requests.select(*keys).distinct().join(favorite_tags, "user_id")
    selected_tags = materialize(
        tags.filter(array_contains("tag_dimensions", col("tag_type")))
    )
    return join_lists(
        enabled_requests,
        recall_by_tags(selected_tags, tag_index, keys),
        keys,
        TAGS_PER_USER * ITEMS_PER_TAG,
    )


def _union_channels(channels: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    channel_dfs = [
        df.select(*columns, lit(name).alias("channel")) for name, df in channels.items()
    ]
    return reduce(DataFrame.unionByName, channel_dfs)


def merge_channels(
    requests: DataFrame,
    channels: Mapping[str, DataFrame],
    weights: Mapping[str, float] = CHANNEL_WEIGHTS,
    placement: SaltedPartitioning | None = None,
) -> DataFrame:
    """Return each audience's candidates as ``item_id, channels, recall_score``, or one null-item row if it has none.

    The score is the weighted sum over the audience's enabled channels that recalled the item. A channel
    without a weight contributes items but no score.
    """
    scores = [
        F.max(when(col("channel") == name, col("score"))).alias(name)
        for name in channels
    ]
    placement = placement or SaltedPartitioning(HotKeys(["user_id"], {}))
    candidates = placement.place(
        _union_channels(channels, "user_id", "item_id", "score")
    )
    candidates = candidates.groupBy(
        *[col(name).alias(f"found_{name}") for name in placement.columns], "item_id"
    ).agg(*scores)
    audiences = placement.place(
        requests.groupBy(*AUDIENCE_KEY).agg(F.max("recall_size").alias("recall_size"))
    )

    recalled_by = {
        name: is_channel_enabled(name) & isnotnull(name) for name in channels
    }
    key_conditions = [col(name) == col(f"found_{name}") for name in placement.columns]
    join_conditions = [*key_conditions, reduce(operator.or_, recalled_by.values())]
    weighted_scores = [
        when(recalled_by[name], col(name) * weights.get(name, 0.0)).otherwise(0.0)
        for name in channels
    ]
    return audiences.join(candidates.hint("merge"), join_conditions, "left").select(
        *audiences.columns,
        "item_id",
        array_remove(
            array(*[when(recalled_by[name], name).otherwise("") for name in channels]),
            "",
        ).alias("channels"),
        sum(weighted_scores).alias("recall_score"),
    )


def hot_candidates(hot: DataFrame) -> Column:
    """Return the top ``recall_size`` hot items as an array of candidates with ``hot_rank`` and max-normalized scores."""
    top_items = top_n(hot, ranking_order(), MAX_LIST_SIZE).withColumn(
        "recall_score", scale_by_max([])
    )
    candidate = struct(
        "item_id",
        lit(["hot"]).alias("channels"),
        "recall_score",
        col("rank").alias("hot_rank"),
    )
    return F.slice(
        top_items.agg(collect_ordered_list("rank", candidate)).scalar(),
        1,
        col("recall_size"),
    )


def with_hot_fallback(merged: DataFrame, hot: DataFrame) -> DataFrame:
    """Fall back to hot items for audiences with no candidates. All other candidates get ``hot_rank`` 0."""
    recalled = array(
        struct("item_id", "channels", "recall_score", lit(0).alias("hot_rank"))
    )
    keys = [*AUDIENCE_KEY, SALT_COL] if SALT_COL in merged.columns else AUDIENCE_KEY
    return merged.select(
        *keys, inline(when(isnull("item_id"), hot_candidates(hot)).otherwise(recalled))
    )


def score_by_recall(candidates: DataFrame) -> DataFrame:
    """Use the recall score as ``rank_score`` when no ranking model is available."""
    return candidates.withColumns(
        {"ctr": lit(0.0), "cvr": lit(0.0), "rank_score": col("recall_score")}
    )


def _allowed_candidates() -> Column:
    """Filter an audience's ``candidates`` for one request. Exclusions apply last and may remove them all.

    Both arrays can have over a thousand entries, so they are matched as maps to avoid linear searches.
    """

    def keep_if_allowed(_: Column, item: Column, exclusion: Column) -> Column:
        return when(exclusion.isNull() & (item["hot_rank"] <= col("recall_size")), item)

    excluded = array_distinct("excluded")
    candidates_by_id = map_from_arrays("candidates.item_id", "candidates")
    allowed_by_id = map_zip_with(
        candidates_by_id, map_from_arrays(excluded, excluded), keep_if_allowed
    )
    return coalesce_empty_array(array_compact(map_values(allowed_by_id)))


def rank_candidates(
    requests: DataFrame,
    scored: DataFrame,
    placement: SaltedPartitioning | None = None,
    details: Sequence[str] = RESULT_DETAIL_COLUMNS,
) -> DataFrame:
    """Return the requests that have candidates, with the top ones sorted by ``rank_score`` in the ``answer`` array.

    Each entry has ``item_id``, ``merit`` (the quantized score) and the columns named in ``details``.
    """
    entry = struct(
        quantize_score("rank_score").alias("merit"), "item_id", *details, "hot_rank"
    )
    aggregates = [collect_list(entry).alias("candidates")]
    top_candidates = F.slice(
        sort_array(_allowed_candidates(), asc=False), 1, col("recall_size")
    )
    joined = join_groups(
        requests,
        scored,
        AUDIENCE_KEY,
        aggregates,
        fan_out=DEFAULT_LIST_SIZE,
        placement=placement,
    )
    return with_columns_no_pushdown(joined, {"answer": top_candidates}).drop(
        "candidates"
    )


def explode_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Explode the output of :func:`rank_candidates` to one row per request and item, with ``rank``."""
    entries = ranked.select(
        "request_id", "user_id", "scene", posexplode("answer").alias("place", "entry")
    )
    return entries.select(
        "request_id", "user_id", "scene", "entry.*", (col("place") + 1).alias("rank")
    )


def compute_recall_diagnostics(
    requests: DataFrame,
    candidates: DataFrame,
    channels: Sequence[str] = tuple(CHANNEL_WEIGHTS),
    placement: SaltedPartitioning | None = None,
) -> DataFrame:
    """Return each request's channel sizes, ``recall_empty`` and ``merged_size`` (candidates passed to ranking)."""
    sizes = {
        f"{name}_size": count_if(array_contains("channels", name)) for name in channels
    }
    aggregates = [
        collect_list(struct("item_id", "hot_rank")).alias("candidates"),
        *[size.alias(name) for name, size in sizes.items()],
    ]
    joined = join_groups(
        requests,
        candidates,
        AUDIENCE_KEY,
        aggregates,
        "left",
        fan_out=DEFAULT_LIST_SIZE,
        placement=placement,
    )
    with_sizes = _fill_missing_sizes(joined, channels)
    return with_sizes.select(
        "request_id",
        *sizes,
        "recall_empty",
        F.size(_allowed_candidates()).alias("merged_size"),
    )


def compute_channel_sizes(
    requests: DataFrame, channel_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Add channel sizes and ``recall_empty`` as in :func:`compute_recall_diagnostics`, from ``user_id, count`` per channel."""
    user_sizes = (
        _union_channels(channel_counts, "user_id", "count")
        .groupBy("user_id")
        .agg(
            *[
                F.max(when(col("channel") == name, col("count"))).alias(f"{name}_size")
                for name in channel_counts
            ]
        )
    )
    return _fill_missing_sizes(
        salted_join(requests, user_sizes, ["user_id"], "left"), list(channel_counts)
    )


def _fill_missing_sizes(requests: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Set ``<channel>_size`` to 0 for disabled or empty channels, and add ``recall_empty``."""
    sizes = {
        f"{name}_size": coalesce(
            when(is_channel_enabled(name), col(f"{name}_size")), lit(0)
        ).cast("int")
        for name in channels
    }
    return requests.withColumns(sizes).withColumn(
        "recall_empty", sum(map(col, sizes)) == 0
    )


def compute_size_histograms(
    sizes: DataFrame, channels: Sequence[str] = tuple(CHANNEL_WEIGHTS)
) -> DataFrame:
    """Compute each channel's cumulative size histogram over the requests that enable it, and count hot fallbacks."""
    conditions = {}
    for name in channels:
        is_enabled, size = is_channel_enabled(name), col(f"{name}_size")
        conditions |= {
            ("channel_size", name, str(bound)): is_enabled & (size <= bound)
            for bound in HISTOGRAM_BOUNDS
        }
        conditions["channel_size", name, "+Inf"] = is_enabled
    conditions["fallback", "recall_empty", ""] = col("recall_empty")

    counts = sizes.agg(array(*map(count_if, conditions.values())).alias("counts"))
    bucket_labels = lit([list(labels) for labels in conditions])[col("bucket")]
    return counts.select(posexplode("counts").alias("bucket", "request_count")).select(
        *[
            bucket_labels[index].alias(name)
            for index, name in enumerate(("metric", "label", "upper_bound"))
        ],
        "request_count",
    )
