"""Ranking jobs that serve recommendation requests and rescore stored candidate lists."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.functions.scores import ranking_order, quantize_score
from shelfrank.models.features import FEATURES
from shelfrank.models.model import Model
from shelfrank.models.networks import RANK, RECALL
from shelfrank.models.scoring import score_with_ranker
from shelfrank.operators.lists import FEED_KEY
from shelfrank.operators.ranks import rank_all
from shelfrank.operators.recall import (
    RESULT_DETAIL_COLUMNS,
    explode_ranked_lists,
    rank_candidates,
    score_by_recall,
)
from shelfrank.operators.requests import has_valid_size
from shelfrank.operators.vector_search import TARGET_RECALL
from shelfrank.plans.features import with_features_as_of, build_candidate_features
from shelfrank.plans.indexes import popularity_rebuild, tag_geo_index_publish
from shelfrank.plans.inputs import live_candidates, load_model
from shelfrank.plans.recall import RecallPipeline
from shelfrank.plans.streams import (
    read_live_user_features,
    stream_event_path,
    stream_user_state,
    streamed_events_merge,
)
from shelfrank.plans.vectors import publish_item_vectors
from shelfrank.runtime import materialize, force_repartition
from shelfrank.settings import DEFAULT_AS_OF, TuningConfig
from shelfrank.sources.shop import Shop

logger = logging.getLogger(__name__)

_ANSWER = [
    "request_id",
    "item_id",
    "user_id",
    "channels",
    "recall_score",
    "ctr",
    "cvr",
    "rank_score",
    "rank",
]


def recommend_ranked(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    model_version: str | None = None,
    ranking_version: str | None = None,
    target_recall: float | None = None,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Serve all open requests: recall from four channels, fall back to hot items, apply exclusions, and rank.

    Items are ordered by a weighted sum of predicted CTR and CVR. The ranker is loaded from ``ranking_version``,
    which defaults to ``model_version``. Requests for fewer than 1 or more than 2,000 items are quarantined and
    produce no results.
    """
    pipeline = RecallPipeline(
        Shop(spark, data_dir, store_dir),
        as_of,
        model_version,
        target_recall,
        tuning=tuning,
    )
    return _build_ranked_results(pipeline, ranking_version or model_version)


def recommend_from_live_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    retrieval_version: str | None = None,
    ranking_version: str | None = None,
    target_recall: float | None = None,
    event_path: bool = False,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Serve requests as in ``recommend_ranked``, using only live user state and the published lists and vectors.

    A new click affects all three personalized channels, and expired interests are ignored. User state comes from
    ``stream_user_state``, or from ``stream_event_path`` if ``event_path`` is set. Without a ``store_dir``, the job
    first processes that stream's backlog and publishes serving data from the log.
    """
    shop = Shop(spark, data_dir, store_dir)
    if shop.is_scratch:
        (stream_event_path if event_path else stream_user_state)(
            spark, data_dir, shop.store_dir, as_of=as_of
        )
        _publish_serving_data(
            shop, as_of, load_model(shop, RECALL, retrieval_version), tuning
        )
    features = read_live_user_features(shop, as_of, event_path)
    pipeline = RecallPipeline(
        shop,
        as_of,
        retrieval_version,
        target_recall,
        user_features=features,
        tuning=tuning,
    )
    return _build_ranked_results(pipeline, ranking_version)


def publish_and_serve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    retrieval_version: str | None = None,
    ranking_version: str | None = None,
    target_recall: float | None = TARGET_RECALL,
    serve_only: bool = False,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Run the full online pipeline: process pending events, merge them into the log, publish, and serve all requests.

    Every step is resumable or idempotent, so reruns do not log duplicate events. ``serve_only`` serves from the
    stores without refreshing them. Models with no version specified are loaded from ``model_weights``.
    """
    shop = Shop(spark, data_dir, store_dir)
    job_args = (spark, data_dir, shop.store_dir)
    if not serve_only:
        retrieval_model = load_model(shop, RECALL, retrieval_version)
        stream_event_path(*job_args, as_of=as_of)
        streamed_events_merge(*job_args, as_of=as_of, event_path=True)
        _publish_serving_data(shop, as_of, retrieval_model, tuning)
    model_versions = {
        "retrieval_version": retrieval_version,
        "ranking_version": ranking_version,
    }
    return recommend_from_live_features(
        *job_args,
        as_of=as_of,
        target_recall=target_recall,
        event_path=True,
        tuning=tuning,
        **model_versions,
    )


def recommend_without_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    target_recall: float | None = None,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Serve all open requests as in ``recommend_ranked``, but rank by recall score."""
    pipeline = RecallPipeline(
        Shop(spark, data_dir, store_dir),
        as_of,
        target_recall=target_recall,
        tuning=tuning,
    )
    return explode_ranked_lists(recommend(pipeline, model=None)).select(*_ANSWER)


def ranker_score_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    model_version: str | None = None,
) -> DataFrame:
    """Rerank all stored candidate lists, using only user and item IDs as ranker features."""
    shop = Shop(spark, data_dir, store_dir)
    candidates = live_candidates(shop, as_of).drop("score")
    scored = score_with_ranker(
        force_repartition(candidates, "user_id", "item_id"),
        load_model(shop, RANK, model_version),
    )
    scores = materialize(scored.select(*candidates.columns, "ctr", "cvr", "rank_score"))
    return rank_all(scores, FEED_KEY, ranking_order(quantize_score("rank_score")))


def ranker_score_full_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    model_version: str | None = None,
) -> DataFrame:
    """Score all stored candidates with the ranker, using profile, attribute, count and preference features."""
    shop = Shop(spark, data_dir, store_dir)
    candidate_features = force_repartition(
        build_candidate_features(shop, as_of), "user_id", "item_id"
    )
    scored = score_with_ranker(
        candidate_features, load_model(shop, RANK, model_version)
    )
    return scored.select("user_id", "item_id", "ctr", "cvr", "rank_score")


def recommend(
    pipeline: RecallPipeline,
    model: Model | None,
    details: Sequence[str] = RESULT_DETAIL_COLUMNS,
) -> DataFrame:
    """Return valid requests with their ranked items in the ``answer`` column, and quarantine invalid requests."""
    invalid_requests = pipeline.requests.filter(~has_valid_size()).select(
        "request_id", "user_id", "recall_size"
    )
    if invalid_count := pipeline.shop.save(
        "quarantine/feed_requests", invalid_requests
    ).count():
        logger.warning(
            "%d requests have an invalid size; they are listed in quarantine/feed_requests",
            invalid_count,
        )
    candidates = pipeline.candidates()
    # A model that lists every feature was imported, so its actual training features are unknown.
    if model and {"user_id", "item_id"} < set(model.settings.features) < set(FEATURES):
        candidates = with_features_as_of(
            pipeline.shop, materialize(candidates), pipeline.as_of
        )
    weights = pipeline.tuning.rank_weights()
    scored = (
        score_with_ranker(candidates, model, weights, pipeline.placement)
        if model
        else score_by_recall(candidates)
    )
    return rank_candidates(pipeline.valid_requests, scored, pipeline.placement, details)


def _build_ranked_results(
    pipeline: RecallPipeline, ranking_version: str | None
) -> DataFrame:
    model = load_model(pipeline.shop, RANK, ranking_version)
    metadata_columns = {
        "model_version": lit(model.version),
        "snapshot_ms": lit(pipeline.as_of).cast("long"),
    }
    return (
        explode_ranked_lists(recommend(pipeline, model))
        .select(*_ANSWER)
        .withColumns(metadata_columns)
    )


def _publish_serving_data(
    shop: Shop, as_of: int, retrieval_model: Model, tuning: TuningConfig
) -> None:
    job_args = (shop.spark, shop.data_dir, shop.store_dir)
    popularity_rebuild(*job_args, as_of=as_of)
    tag_geo_index_publish(*job_args, as_of=as_of, cell_length=tuning.cell_length)
    publish_item_vectors(shop, retrieval_model, as_of)
