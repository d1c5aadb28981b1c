"""Per-channel and merged recall jobs for all open requests, plus recall diagnostics."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, inline, lit

from shelfrank.models.model import Model
from shelfrank.models.networks import RECALL
from shelfrank.operators.lists import (
    select_geo_lists,
    filter_unexpired,
    select_tag_lists,
)
from shelfrank.operators.popularity import geo_cell, build_geo_index, build_tag_index
from shelfrank.operators.profiles import (
    categories_as_tags,
    top_tag_preferences,
    compute_locations_and_preferences,
    tag_preferences,
)
from shelfrank.operators.radius import SEARCH_KEY, top_items_within_radius
from shelfrank.operators.recall import (
    recall_from_cache,
    compute_channel_sizes,
    compute_recall_diagnostics,
    join_enabled_requests,
    recall_by_geo,
    hot_candidates,
    join_lists,
    merge_channels,
    recall_by_tag_dimensions,
    compute_size_histograms,
    recall_by_tags,
    with_hot_fallback,
)
from shelfrank.operators.requests import (
    AUDIENCE_KEY,
    has_valid_size,
    get_requesting_users,
    is_channel_enabled,
)
from shelfrank.operators.skew import (
    HotKeys,
    SaltedPartitioning,
    find_hot_keys_batch,
    salted_join,
)
from shelfrank.operators.vector_search import TARGET_RECALL
from shelfrank.plans.indexes import load_popularity_scores
from shelfrank.plans.inputs import (
    read_live_caches,
    read_live_hot_list,
    load_model,
    read_message_events,
    read_open_requests,
)
from shelfrank.plans.vectors import (
    item_vectors,
    find_nearest_items,
    compute_user_vectors,
    compute_vectors_from_sequences,
)
from shelfrank.runtime import materialize
from shelfrank.settings import (
    DEFAULT_AS_OF,
    DEFAULT_LIST_SIZE,
    GEO_RECALL_SIZE,
    TuningConfig,
)
from shelfrank.sources.shop import Shop

_FOUND = ["request_id", "item_id", "user_id"]


@dataclass
class RecallPipeline:
    """Run a shop's recall channels for a batch of requests, computing shared inputs once.

    If ``model_version`` is set, the vector channel uses that model's user tower and published item
    vectors. If ``target_recall`` is set, it searches a stored index instead of doing a full scan.

    If streaming ``user_features`` are provided, all inputs come from stores: locations, preferences and user tower
    sequences from those features, and items from the published lists and vectors. Otherwise, the indexes are
    rebuilt and user features are derived from the log and the archived messages.
    """

    shop: Shop
    as_of: int = DEFAULT_AS_OF
    model_version: str | None = None
    target_recall: float | None = None
    requests: DataFrame | None = None
    user_features: DataFrame | None = None
    tuning: TuningConfig = TuningConfig()

    def __post_init__(self):
        self.requests = (
            read_open_requests(self.shop) if self.requests is None else self.requests
        )
        self.valid_requests = self.requests.filter(has_valid_size())
        self.is_live = self.user_features is not None
        self.hot: dict[str, HotKeys] = {}

    def places(self) -> DataFrame:
        return self._places_and_preferences[0]

    def geo_index(self) -> DataFrame:
        if self.is_live:
            return select_geo_lists(
                filter_unexpired(self.shop.lists("geo").read(), self.as_of)
            )
        return build_geo_index(
            self.shop.catalog.read(), self._popularity, self.tuning.cell_length
        )

    def tag_index(self) -> DataFrame:
        if self.is_live:
            return select_tag_lists(
                filter_unexpired(self.shop.lists("tag").read(), self.as_of)
            )
        return build_tag_index(
            self.shop.tags.read(), self._popularity, self.hot.get("items")
        )

    def by_vector(self) -> DataFrame:
        users = self._user_vectors()
        items = self._item_vectors()
        return find_nearest_items(
            self.shop, users, items, self.tuning.vector_size, self.target_recall
        )

    def by_place(self) -> DataFrame:
        size = self.tuning.lbs_size
        cell_length = self.tuning.cell_length
        return recall_by_geo(
            self.places(), self.geo_index(), size, cell_length, self.hot.get("cells")
        )

    def by_category(self) -> DataFrame:
        top_tags = top_tag_preferences(
            categories_as_tags(self._places_and_preferences[1]),
            self.tuning.tags_per_user,
        )
        size = self.tuning.items_per_tag
        max_tag_rows = self._user_count * self.tuning.tags_per_user
        return recall_by_tags(
            top_tags,
            self.tag_index(),
            n=size,
            hot=self.hot.get("tags"),
            most_favorites=max_tag_rows,
        )

    def from_cache(self) -> DataFrame:
        return self._asked_for(
            recall_from_cache(
                read_live_caches(self.shop, self.as_of), self.tuning.cache_size
            )
        )

    def channels(self) -> dict[str, DataFrame]:
        return {"vector": self.by_vector(), **self._list_channels()}

    def candidates(self) -> DataFrame:
        """Return ranking candidates for valid requests from the merged channels, falling back to the hot list.

        Candidates are partitioned by :attr:`placement`, so they are replicated for users with very many requests.
        """
        merged = merge_channels(
            self.valid_requests,
            self.channels(),
            self.tuning.channel_weights(),
            self.placement,
        )
        return with_hot_fallback(merged, read_live_hot_list(self.shop, self.as_of))

    def sizes(self) -> DataFrame:
        """Return channel sizes for valid requests. Vector search is skipped because it always returns a full list."""
        list_size = min(self._item_vectors().count(), self.tuning.vector_size)
        sizes = {
            channel: df.groupBy("user_id").count()
            for channel, df in self._list_channels().items()
        }
        sizes["vector"] = self._user_vectors().withColumn("count", lit(list_size))
        return compute_channel_sizes(self.valid_requests, sizes)

    @cached_property
    def placement(self) -> SaltedPartitioning:
        """The salted partitioning used to merge each user's candidates and join them to requests."""
        tuning = self.tuning
        rows_per_user = (
            tuning.vector_size
            + tuning.lbs_size
            + tuning.tags_per_user * tuning.items_per_tag
        )
        return SaltedPartitioning(
            self._hot_keys["users"],
            self._user_count * (rows_per_user + tuning.cache_size),
        )

    @cached_property
    def _popularity(self) -> DataFrame:
        return load_popularity_scores(self.shop, self.as_of)

    @cached_property
    def _users(self) -> DataFrame:
        """Distinct requesting users, with a flag for whether any of their requests enables the vector channel."""
        return materialize(
            self.requests.groupBy("user_id").agg(
                bool_or(is_channel_enabled("vector")).alias("enable_vector")
            )
        )

    @cached_property
    def _user_count(self) -> int:
        return self._users.count()

    @cached_property
    def _live_features(self) -> DataFrame:
        return materialize(self._asked_for(self.user_features))

    @cached_property
    def _places_and_preferences(self) -> tuple[DataFrame, DataFrame]:
        if not self.is_live:
            return compute_locations_and_preferences(
                read_message_events(self.shop), self._users.select("user_id")
            )
        features = self._live_features
        return features.dropna(subset="last_geo"), features.select(
            "user_id", inline("category_scores")
        )

    @cached_property
    def _towers(self) -> Model | None:
        """The two-tower model for the vector channel, or None if the channel uses precomputed vectors."""
        return (
            load_model(self.shop, RECALL, self.model_version)
            if self.is_live or self.model_version
            else None
        )

    @cached_property
    def _hot_keys(self) -> dict[str, HotKeys]:
        """Hot keys for the list channel joins and the request join, detected in a single batch."""
        cells = self.places().select(
            geo_cell("last_geo", self.tuning.cell_length).alias("geohash_prefix")
        )
        tags = categories_as_tags(self._places_and_preferences[1])
        join_specs = {
            "cells": (cells, ["geohash_prefix"], self.tuning.lbs_size),
            "tags": (tags, ["tag_type", "tag_value"], self.tuning.items_per_tag),
            "users": (self.requests, ["user_id"], DEFAULT_LIST_SIZE),
        }
        if not self.is_live:
            join_specs["items"] = (self.shop.tags.read(), ["item_id"], 1)
        return dict(zip(join_specs, find_hot_keys_batch(list(join_specs.values()))))

    def _list_channels(self) -> dict[str, DataFrame]:
        """Return the candidates for each list-based channel: geo, tag and cache."""
        self.hot = self._hot_keys
        return {
            "lbs": self.by_place(),
            "tag": self.by_category(),
            "cache": self.from_cache(),
        }

    def _item_vectors(self) -> DataFrame:
        return item_vectors(self.shop, self._towers and self._towers.version)

    def _user_vectors(self) -> DataFrame:
        users = self._users.filter(is_channel_enabled("vector")).select("user_id")
        if self._towers is None:
            return self.shop.vectors("user").join(users, "user_id", "left_semi")
        if self.is_live:
            return compute_vectors_from_sequences(
                users, self._live_features, self._towers
            )
        return compute_user_vectors(self.shop, users, self._towers)

    def _asked_for(self, df: DataFrame) -> DataFrame:
        return df.join(self._users, "user_id", "left_semi")


def vector_recall_exact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
) -> DataFrame:
    """Return the top 500 items per request by cosine similarity to the user vector."""
    pipeline = RecallPipeline(
        Shop(spark, data_dir, store_dir), model_version=model_version
    )
    return join_enabled_requests(
        pipeline.requests, "vector", pipeline.by_vector()
    ).select(*_FOUND, "score", "rank")


def vector_recall_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Approximate ``vector_recall_exact``, searching only enough of an index to reach ``target_recall``."""
    pipeline = RecallPipeline(
        Shop(spark, data_dir, store_dir),
        model_version=model_version,
        target_recall=target_recall,
    )
    return join_enabled_requests(
        pipeline.requests, "vector", pipeline.by_vector()
    ).select(*_FOUND, "score", "rank")


def geo_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """For each request, return the 200 most popular items in the user's last known geohash cell."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    return join_enabled_requests(pipeline.requests, "lbs", pipeline.by_place()).select(
        *_FOUND, "score", "rank"
    )


def tag_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """For each request, return the top 60 items in each of the user's top 10 categories."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    return join_enabled_requests(
        pipeline.requests, "tag", pipeline.by_category().drop("tag_count")
    ).select(*_FOUND, "score")


def cache_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """For each request, return the top 50 items from the user's cache of ranked but unseen items."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    return join_enabled_requests(
        pipeline.requests, "cache", pipeline.from_cache()
    ).select(*_FOUND, "score", "rank")


def geo_radius_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the 200 most popular items within each request's radius of the user, across cell boundaries."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    geo_requests = pipeline.requests.filter(is_channel_enabled("lbs")).select(
        "request_id", "user_id", "max_km"
    )
    locations = pipeline.places().select("user_id", col("last_geo").alias("geohash"))
    searches = materialize(salted_join(geo_requests, locations, ["user_id"]))
    candidates = join_lists(
        searches,
        top_items_within_radius(searches, pipeline.geo_index()),
        SEARCH_KEY,
        GEO_RECALL_SIZE,
    )
    return candidates.select("request_id", "item_id", "distance_km", "score", "rank")


def multi_tag_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Recall items as in ``tag_recall``, using the user's top tags filtered to each request's tag types."""
    shop = Shop(spark, data_dir, store_dir)
    pipeline = RecallPipeline(shop, as_of)
    preferences = tag_preferences(
        shop.log.read(),
        shop.tags.read(),
        as_of,
        get_requesting_users(pipeline.requests, "tag"),
    )
    candidates = recall_by_tag_dimensions(
        pipeline.requests, top_tag_preferences(preferences), pipeline.tag_index()
    )
    return candidates.select("request_id", "item_id", "tag_count", "score")


def recall_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge each request's candidates from all four channels, with their source channels and weighted score."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    merged = merge_channels(
        pipeline.requests, pipeline.channels(), placement=pipeline.placement
    )
    requests = pipeline.requests.select("request_id", *AUDIENCE_KEY)
    entries = merged.dropna(subset="item_id")
    candidates = join_lists(
        requests,
        entries.drop("recall_size"),
        AUDIENCE_KEY,
        DEFAULT_LIST_SIZE,
        placement=pipeline.placement,
    )
    return candidates.select(*_FOUND, "channels", "recall_score")


def hot_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the hot list for requests with no candidates in any channel, such as those from cold-start users."""
    shop = Shop(spark, data_dir, store_dir)
    fallback_requests = RecallPipeline(shop, as_of).sizes().filter(col("recall_empty"))
    candidates = fallback_requests.select(
        "request_id", "user_id", inline(hot_candidates(read_live_hot_list(shop, as_of)))
    )
    return candidates.select(
        *_FOUND, "channels", "recall_score", col("hot_rank").alias("rank")
    )


def recall_diagnostics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """For each valid request, count the candidates recalled per channel and those that reach ranking."""
    pipeline = RecallPipeline(Shop(spark, data_dir, store_dir), as_of)
    return compute_recall_diagnostics(
        pipeline.valid_requests, pipeline.candidates(), placement=pipeline.placement
    )


def recall_size_histograms(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute cumulative channel size histograms and the hot list fallback count for monitoring."""
    return compute_size_histograms(
        RecallPipeline(Shop(spark, data_dir, store_dir), as_of).sizes()
    )
