"""Compare the saved model's outputs with a reference implementation."""

from dataclasses import replace

import numpy as np
import pytest

from shelfrank.models.model import ModelNotFoundError, ModelStore, import_model
from shelfrank.models.networks import RANK, RECALL
from shelfrank.models.scoring import BROADCAST_EMBEDDING_ROWS
from shelfrank.plans import features_sql, inputs_sql, profiles_sql, recommend, vectors
from shelfrank.sources.shop import Shop
from tests.by_hand import ReferenceModel, read_source_rows, with_ranks
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples
from tests.shops import NOW, random_model


@pytest.fixture(scope="module")
def hand(awkward_data):
    return ReferenceModel(awkward_data)


@pytest.fixture(scope="module")
def item_vectors(awkward_data, hand):
    items = read_source_rows(awkward_data, "shop_items")
    return {
        item["item_id"]: hand.item_vector(item) for item in items if item["status"] == 1
    }


@pytest.fixture(scope="module")
def user_vectors(awkward_data, hand):
    users = run_sql(
        awkward_data,
        "SELECT user_id FROM behavior_log UNION SELECT user_id FROM feed_requests",
    )
    return {
        user["user_id"]: hand.user_vector(user)
        for user in users + run_sql(awkward_data, profiles_sql.USER_SEQUENCES)
    }


@pytest.fixture(params=[10**6, 0], ids=["embeddings broadcast", "embeddings joined"])
def either_lookup(request, configure):
    configure(BROADCAST_EMBEDDING_ROWS, request.param)


def test_item_tower_matches_reference(spark, awkward_data, item_vectors, either_lookup):
    categories = {
        item["item_id"]: item["item_category"] or ""
        for item in read_source_rows(awkward_data, "shop_items")
    }
    metadata = {"model_version": "given", "updated_ms": NOW}
    expected = [
        {
            "item_id": item_id,
            "embedding": vector.tolist(),
            "item_category": categories[item_id],
            **metadata,
        }
        for item_id, vector in item_vectors.items()
    ]
    assert_same_rows(vectors.item_vectors_publish(spark, awkward_data), expected, 1e-7)


def test_user_tower_matches_reference(spark, awkward_data, user_vectors, either_lookup):
    expected = [
        {"user_id": user, "embedding": v.tolist(), "model_version": "given"}
        for user, v in user_vectors.items()
        if user
    ]
    assert_same_rows(vectors.user_tower_vectors(spark, awkward_data), expected, 1e-7)


def test_two_tower_recall_matches_reference(
    spark, awkward_data, user_vectors, item_vectors
):
    candidates = collect_rows(vectors.model_vector_recall(spark, awkward_data, size=9))
    users = {
        request["user_id"]
        for request in read_source_rows(awkward_data, "feed_requests")
    }
    assert sorted((row["user_id"], row["rank"]) for row in candidates) == [
        (user_id, rank) for user_id in sorted(users) for rank in range(1, 10)
    ]
    for row in candidates:
        scores = {
            item_id: vector @ user_vectors[row["user_id"]]
            for item_id, vector in item_vectors.items()
        }
        assert row["score"] == pytest.approx(scores[row["item_id"]], abs=1e-6)
        assert row["score"] == pytest.approx(
            sorted(scores.values())[-row["rank"]], abs=1e-6
        )


def test_ranker_with_id_features_matches_reference(
    spark, awkward_data, hand, either_lookup, tiny_tasks
):
    entries = run_sql(
        awkward_data,
        f"SELECT user_id, scene, item_id FROM ({inputs_sql.LIVE_CANDIDATES})",
    )
    expected = with_ranks(
        [entry | hand.predictions(entry) for entry in entries],
        ["user_id", "scene"],
        "rank_score",
    )
    assert_same_rows(recommend.ranker_score_candidates(spark, awkward_data), expected)


def test_ranker_with_all_features_matches_reference(
    spark, awkward_data, hand, tiny_tasks
):
    def build_lookup(key: str, query: str) -> dict[str, dict]:
        return {row[key]: row for row in run_sql(awkward_data, query)}

    users = build_lookup(
        "user_id",
        f"FROM ({features_sql.USER_MODEL_INPUTS}) LEFT JOIN accounts USING (user_id)",
    )
    items = build_lookup(
        "item_id",
        f"FROM ({features_sql.ITEM_MODEL_INPUTS}) JOIN shop_items USING (item_id)",
    )
    expected = []
    for user_id, item_id, *preferences in map(
        dict.values, run_sql(awkward_data, features_sql.CROSS_FEATURES)
    ):
        pair = {"user_id": user_id, "item_id": item_id}
        features = users.get(user_id, {}) | items.get(item_id, {}) | pair
        continuous_features = (
            features.get("user_cont", [0] * 4)
            + features.get("item_cont", [0] * 4)
            + preferences
        )
        expected.append(pair | hand.predictions(features, continuous_features))
    assert_same_rows(
        recommend.ranker_score_full_features(spark, awkward_data), expected
    )


def test_model_store_isolates_versions(spark, awkward_data, store, tmp_path):
    original = import_model(Shop(spark, awkward_data).source("model_weights"), RECALL)
    model_store = ModelStore(spark, store)
    model_store.save(original)
    zeroed = model_store.save(
        replace(original, version="../given", dense=original.dense.zeros())
    )
    loaded = model_store.load("given", RECALL)
    assert loaded.settings == original.settings and collect_sorted_tuples(
        loaded.tensors()
    ) == collect_sorted_tuples(original.tensors())
    assert not zeroed.dense.flat.any() and not (tmp_path / "given").exists()
    for version, network in (("given", RANK), ("unheard of", RECALL)):
        with pytest.raises(ModelNotFoundError):
            model_store.load(version, network)


@pytest.mark.parametrize("lacking", ["", "rank.emb.brand", "rank.ctr.l2"])
def test_missing_or_incomplete_model_raises(spark, shop_with, lacking):
    data_dir = shop_with(
        model_weights=[
            row for row in random_model() if not row["tensor"].startswith(lacking)
        ]
    )
    with pytest.raises(ModelNotFoundError):
        recommend.recommend_ranked(spark, data_dir)


def test_publish_without_active_items_preserves_existing_vectors(
    spark, awkward_data, shop_with, store
):
    published = collect_sorted_tuples(
        vectors.item_vectors_publish(spark, awkward_data, store)
    )
    inactive_data_dir = shop_with(
        model_weights=random_model(), shop_items=[{"item_id": "1", "status": 0}]
    )
    assert vectors.item_vectors_publish(spark, inactive_data_dir, store).isEmpty()
    assert (
        collect_sorted_tuples(
            vectors.item_vectors_table(Shop(spark, inactive_data_dir, store)).read()
        )
        == published
    )
