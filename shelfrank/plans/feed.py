"""Feed jobs: candidate list refresh, pagination, exposure tracking and recall cache maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, transform

from shelfrank.functions.scores import SCORE_SCALE
from shelfrank.models.model import Model
from shelfrank.models.networks import RANK
from shelfrank.operators.catalog import look_up_items
from shelfrank.operators.exposures import (
    EXPOSURE_KEY,
    REQUEST_KEY,
    shown,
    with_completion,
    within_requests,
)
from shelfrank.operators.feed import (
    build_display_lists,
    build_fallback_lists,
    collect_ranked_lists,
    pages,
    snapshot_entries,
    build_snapshots,
    get_default_list,
)
from shelfrank.operators.lists import (
    FEED_KEY,
    with_list_key,
    select_cache_lists,
    count_serves,
    evict_exposed_items,
    filter_unexpired,
    build_list_entries,
    upsert_lists,
    refill_cache,
)
from shelfrank.operators.popularity import item_popularity
from shelfrank.operators.recall import explode_ranked_lists
from shelfrank.operators.requests import (
    has_valid_size,
    get_latest_requests,
    normalize_requests,
)
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.plans.inputs import (
    read_live_caches,
    live_candidates,
    read_live_hot_list,
    load_model,
    read_open_requests,
)
from shelfrank.plans.recall import RecallPipeline
from shelfrank.plans.recommend import recommend
from shelfrank.plans.streams import read_live_user_features
from shelfrank.runtime import materialize, materialize_as_parquet
from shelfrank.settings import DEFAULT_AS_OF, TuningConfig
from shelfrank.sources.schemas import SOURCE_SCHEMAS
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import SnapshotTable

FALLBACK_VERSION = "fallback"

_SNAPSHOT_SCHEMA = """request_id string, user_id string, scene string, trigger_type string, item_ids_json string,
                      model_version string, candidate_size int, first_page array<string>, scores array<double>,
                      requested_at timestamp_ntz"""
_EXPOSED_SCHEMA = (
    "user_id string, request_id string, item_id string, was_cached boolean"
)


def feed_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    model_version: str | None = None,
    ranking_version: str | None = None,
    target_recall: float | None = None,
    live_features: bool = False,
    event_path: bool = False,
    cache_misses: bool = False,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Build and snapshot a candidate list for each open request, then update the user's stored list.

    Requests with no ranked results get a fallback list. The latest request per user and scene determines the
    stored list. Snapshots are written first and lists are derived from them, so a rerun skips processed
    requests and completes any writes left by an interrupted run. Only the requesting users' lists are
    written. Returns the snapshots.

    ``live_features`` ranks as in ``recommend_from_live_features`` rather than ``recommend_ranked``. With
    ``cache_misses``, only the requests that ``feed_page`` recorded as cache misses are refreshed.
    """
    shop = Shop(spark, data_dir, store_dir)
    model = load_model(shop, RANK, ranking_version or model_version)
    requests = (
        materialize(normalize_requests(_refresh_requests_table(shop).read()))
        if cache_misses
        else read_open_requests(shop)
    )
    history_table = shop.append_table("request_snapshots", _SNAPSHOT_SCHEMA)
    features = (
        read_live_user_features(shop, as_of, event_path) if live_features else None
    )

    def process_requests(pending: DataFrame) -> DataFrame:
        lists = _build_feed_lists(
            RecallPipeline(
                shop, as_of, model_version, target_recall, pending, features, tuning
            ),
            model,
        )
        return history_table.append(
            build_snapshots(pending, lists, shop.catalog.read(), FALLBACK_VERSION)
        )

    if history_table.numbers():
        feed_keys = materialize(requests.select(*FEED_KEY).distinct())
        prior_snapshots = materialize(
            lookup_join(history_table.read(), feed_keys, FEED_KEY, "left_semi")
        )
        feed_snapshots = process_requests(
            materialize(requests.join(prior_snapshots, "request_id", "left_anti"))
        ).unionByName(prior_snapshots)
        request_snapshots = feed_snapshots.join(requests, "request_id", "left_semi")
    else:
        feed_snapshots = request_snapshots = process_requests(requests)
    latest_snapshots = materialize(
        request_snapshots.join(
            get_latest_requests(feed_snapshots), "request_id", "left_semi"
        )
    )
    new_entries = build_list_entries(
        _to_candidate_lists(snapshot_entries(latest_snapshots)), as_of
    )
    shop.lists("candidates").patch(
        new_entries,
        _to_candidate_lists(latest_snapshots),
        lambda entries: filter_unexpired(entries, as_of),
    )
    return request_snapshots.drop("scores", "requested_at")


def feed_page(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the requested page for each open request, enriched with catalog details.

    Requests whose user has no unexpired list are also written to ``refresh_requests`` with trigger ``cache_miss``.
    """
    shop = Shop(spark, data_dir, store_dir)
    feed_pages = materialize(
        pages(
            read_open_requests(shop), live_candidates(shop, as_of), shop.catalog.read()
        )
    )
    raw_requests = shop.source("feed_requests").dropDuplicates(["request_id"])
    cache_miss_requests = raw_requests.join(
        feed_pages.filter(col("cache_miss")), "request_id", "left_semi"
    )
    _refresh_requests_table(shop).replace(
        cache_miss_requests.withColumn("trigger_type", lit("cache_miss"))
    )
    return feed_pages


def fallback_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    use_previous: bool = True,
    use_hot: bool = True,
) -> DataFrame:
    """Return each request's fallback for a ranking outage, trying its previous list, the hot list, then popularity."""
    shop = Shop(spark, data_dir, store_dir)
    return _build_fallback_lists(
        shop, read_open_requests(shop), as_of, use_previous, use_hot
    )


def candidate_lists_replace(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert candidate lists ordered by recall score, and return all stored candidate lists.

    Only the latest valid request per user and scene is processed. If it has no candidates, the list is cleared.
    """
    shop = Shop(spark, data_dir, store_dir)
    valid_requests = read_open_requests(shop).filter(has_valid_size())
    latest_requests = materialize(
        valid_requests.join(
            get_latest_requests(valid_requests), "request_id", "left_semi"
        )
    )
    recommendations = explode_ranked_lists(
        recommend(
            RecallPipeline(shop, as_of, requests=latest_requests),
            model=None,
            details=["rank_score"],
        )
    )
    new_entries = recommendations.select(
        *FEED_KEY, "item_id", col("rank_score").alias("score"), "request_id"
    )
    candidates_table = shop.lists("candidates")
    merged = upsert_lists(
        candidates_table.read(),
        _to_candidate_lists(new_entries),
        as_of,
        _to_candidate_lists(latest_requests),
    )
    candidates = materialize_as_parquet(merged, "candidates")
    candidates_table.replace(candidates)
    feed_key_columns = [
        col("list_key").alias("user_id"),
        col("list_subkey").alias("scene"),
    ]
    return candidates.select(
        *feed_key_columns, "item_id", "score", "request_id", "expires_ms"
    )


def candidate_lists_hydrate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return all unexpired candidate lists, enriched with catalog details and filtered to active items."""
    shop = Shop(spark, data_dir, store_dir)
    return build_display_lists(live_candidates(shop, as_of), shop.catalog.read())


def item_batch_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return catalog details for each lookup's item ids, preserving their order and excluding inactive items."""
    shop = Shop(spark, data_dir, store_dir)
    return look_up_items(shop.source("item_lookups"), shop.catalog.read())


def exposure_confirm(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Record each request's exposed items and evict them from the user's recall cache.

    Returns one row per request with the exposed item count, cache hit count and whether the feed is exhausted.
    """
    shop = Shop(spark, data_dir, store_dir)
    exposures = shown(within_requests(shop.log.read()))
    cache = read_live_caches(shop, as_of)
    exposed_table = shop.append_table("exposed_items", _EXPOSED_SCHEMA)
    new_exposures = (
        exposures.select(*EXPOSURE_KEY)
        .distinct()
        .join(exposed_table.read(), EXPOSURE_KEY, "left_anti")
    )
    cached_items = cache.select("user_id", "item_id", lit(True).alias("was_cached"))
    flagged_exposures = salted_join(
        new_exposures, cached_items, ["user_id", "item_id"], "left", keys_like=exposures
    )
    exposed_table.append(flagged_exposures.fillna(False))

    exposed_items = exposed_table.read()
    shop.lists("cache").replace(
        with_list_key(evict_exposed_items(cache, exposed_items), "cache", "user_id")
    )
    counts = exposed_items.groupBy(*REQUEST_KEY).agg(
        count("*").alias("exposed_count"), count_if("was_cached").alias("cache_hits")
    )
    completion = with_completion(
        counts, live_candidates(shop, as_of), keys_like=exposed_items
    )
    return completion.select(
        *REQUEST_KEY, "exposed_count", "candidate_total", "all_exposed", "cache_hits"
    )


def cache_evict_exposed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each user's recall cache, excluding all items ever exposed to that user."""
    shop = Shop(spark, data_dir, store_dir)
    return evict_exposed_items(read_live_caches(shop, as_of), shown(shop.log.read()))


def cache_serves_count(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Increment the serve counts of cache entries recalled by valid open requests, and return the caches.

    The next rebuild evicts entries served ten times without an exposure. Requests are recorded in numbered
    batches, and the caches are stored with the last applied batch id, so each request is counted exactly once.
    """
    shop = Shop(spark, data_dir, store_dir)
    request_ledger = shop.append_table(
        "counted_requests", "request_id string, user_id string"
    )
    request_ledger.append(
        read_open_requests(shop)
        .filter(has_valid_size())
        .join(request_ledger.read(), "request_id", "left_anti")
    )
    cache_table = shop.lists("cache")
    last_applied_id = cache_table.last_applied()
    pending_batch_ids = [
        batch_id for batch_id in request_ledger.numbers() if batch_id > last_applied_id
    ]
    caches = count_serves(
        read_live_caches(shop, as_of), request_ledger.batches(*pending_batch_ids)
    )
    return select_cache_lists(
        cache_table.replace(
            with_list_key(caches, "cache", "user_id"), applied=pending_batch_ids[-1]
        )
    )


def recall_cache_rebuild(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Refill and return the recall caches, so that highly ranked but unexposed items can be recalled again."""
    shop = Shop(spark, data_dir, store_dir)
    exposures = shown(shop.log.read())
    caches = materialize(
        refill_cache(
            read_live_caches(shop, as_of),
            live_candidates(shop, as_of),
            exposures,
            as_of,
        )
    )
    shop.lists("cache").replace(with_list_key(caches, "cache", "user_id"))
    return caches


def _refresh_requests_table(shop: Shop) -> SnapshotTable:
    return shop.snapshot_table("refresh_requests", SOURCE_SCHEMAS["feed_requests"])


def _build_feed_lists(recall: RecallPipeline, model: Model) -> DataFrame:
    """Return each request's ranked list and model version, or a fallback list with a null version if it has none."""
    recommendations = recommend(recall, model, details=()).select(
        "request_id",
        col("answer.item_id").alias("item_ids"),
        transform(
            "answer.merit", lambda quantized_score: quantized_score / SCORE_SCALE
        ).alias("scores"),
        lit(model.version).alias("model_version"),
    )
    ranked = materialize(recommendations).filter(size("item_ids") > 0)
    unranked_requests = materialize(
        recall.requests.join(ranked, "request_id", "left_anti")
    )
    fallbacks = materialize(
        collect_ranked_lists(
            _build_fallback_lists(recall.shop, unranked_requests, recall.as_of)
        )
    )
    return ranked.unionByName(fallbacks, allowMissingColumns=True)


def _build_fallback_lists(
    shop: Shop,
    requests: DataFrame,
    as_of: int,
    use_previous: bool = True,
    use_hot: bool = True,
) -> DataFrame:
    previous_lists = live_candidates(shop, as_of).filter(lit(use_previous))
    popularity = item_popularity(shop.recent_log(as_of), as_of)
    default_list = (
        get_default_list(read_live_hot_list(shop, as_of), popularity)
        if use_hot
        else None
    )
    return build_fallback_lists(requests, previous_lists, default_list)


def _to_candidate_lists(df: DataFrame) -> DataFrame:
    return with_list_key(df, "candidates", *FEED_KEY).drop(*FEED_KEY)
