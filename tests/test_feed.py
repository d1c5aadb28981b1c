import json
from collections import defaultdict

import pytest

from shelfrank.operators import feed as feed_operators
from shelfrank.plans import feed, feed_sql, recall_sql, recommend
from shelfrank.plans.inputs import read_live_caches, live_candidates
from shelfrank.settings import DAY_MS, TuningConfig
from shelfrank.sources.shop import Shop
from tests.by_hand import ReferenceModel, read_source_rows, with_ranks
from tests.compare import (
    read_stored_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.shops import NOW, make_serving_list, post, random_model


def group_item_lists(rows: list[dict], *keys: str) -> dict[tuple, list[str]]:
    items_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        items_by_key[tuple(row[key] for key in keys)].append(row["item_id"])
    return dict(items_by_key)


def read_stored_lists(shop: Shop, as_of: int = NOW) -> dict[tuple, list[str]]:
    return group_item_lists(
        with_ranks(collect_rows(live_candidates(shop, as_of)), [], "score"),
        "user_id",
        "scene",
    )


@pytest.fixture(scope="module")
def ranked_by_hand(awkward_data):
    reference_model = ReferenceModel(awkward_data)
    candidates = run_sql(
        awkward_data,
        f"WITH merged AS ({recall_sql.RECALL_MERGE}) {recall_sql.RANKABLE_ROWS}",
    )
    ranked = with_ranks(
        [row | reference_model.predictions(row) for row in candidates],
        ["request_id"],
        "rank_score",
    )
    return [row for row in ranked if row["rank"] <= row.pop("n")]


def test_recommendations_match_reference_ranker(
    spark, awkward_data, ranked_by_hand, tiny_tasks, store
):
    expected = [
        row | {"model_version": "given", "snapshot_ms": NOW} for row in ranked_by_hand
    ]
    assert_same_rows(recommend.recommend_ranked(spark, awkward_data, store), expected)
    invalid_requests_sql = """SELECT DISTINCT request_id, user_id, recall_size FROM feed_requests
                 WHERE recall_size NOT BETWEEN 1 AND 2000"""
    assert_same_rows(
        read_stored_table(spark, f"{store}/quarantine/feed_requests"),
        run_sql(awkward_data, invalid_requests_sql),
    )


def test_refresh_rerun_recovers_from_failure_after_snapshot_write(
    spark, awkward_data, ranked_by_hand, store, monkeypatch
):
    shop = Shop(spark, awkward_data, store)
    ranked = group_item_lists(ranked_by_hand, "request_id")
    fallbacks = group_item_lists(
        run_sql(awkward_data, feed_sql.FALLBACK_CANDIDATES), "request_id"
    )
    active_item_ids = {
        item["item_id"]
        for item in read_source_rows(awkward_data, "shop_items")
        if item["status"] == 1
    }
    expected_snapshots = []
    expected_lists = read_stored_lists(shop)
    for request in run_sql(
        awkward_data,
        "SELECT DISTINCT * FROM feed_requests ORDER BY requested_at, request_id",
    ):
        key = (request["request_id"],)
        scene = request["scene"] or "home"
        items = expected_lists[request["user_id"], scene] = ranked.get(
            key
        ) or fallbacks.get(key, [])
        expected_snapshots.append(
            {
                "request_id": request["request_id"],
                "user_id": request["user_id"],
                "scene": scene,
                "trigger_type": request["trigger_type"] or "manual",
                "item_ids_json": json.dumps(items, ensure_ascii=False, separators=",:"),
                "model_version": "given" if key in ranked else "fallback",
                "candidate_size": len(items),
                "first_page": [item for item in items[:20] if item in active_item_ids],
            }
        )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(feed, "snapshot_entries", lambda _: 1 / 0)
        feed.feed_refresh(spark, awkward_data, store)
    assert_same_rows(feed.feed_refresh(spark, awkward_data, store), expected_snapshots)
    assert read_stored_lists(shop) == {
        feed_key: items for feed_key, items in expected_lists.items() if items
    }
    assert read_stored_lists(shop, NOW + DAY_MS) == {}


def test_page_cache_miss_is_resolved_by_refresh(spark, shop_with, store):
    data_dir = shop_with(
        feed_requests=[{"request_id": "miss", "user_id": "new"}, {"request_id": "hit"}],
        serving_lists=make_serving_list("hot", "", "", "a", "b")
        + make_serving_list("candidates", "u", "home", *map(str, range(45))),
        model_weights=random_model(),
    )
    pagination_columns = [
        "request_id",
        "total",
        "next_cursor",
        "has_more",
        "cache_miss",
    ]
    assert collect_sorted_tuples(
        feed.feed_page(spark, data_dir, store), *pagination_columns
    ) == [
        ("hit", 45, 20, True, False),
        ("miss", 0, 0, False, True),
    ]
    refreshed_df = feed.feed_refresh(spark, data_dir, store, cache_misses=True)
    assert collect_sorted_tuples(
        refreshed_df, "request_id", "trigger_type", "candidate_size"
    ) == [("miss", "cache_miss", 2)]
    assert collect_sorted_tuples(
        feed.feed_page(spark, data_dir, store), *pagination_columns
    )[1] == ("miss", 2, 2, False, False)


def test_refresh_writes_lists_only_for_requesting_users(spark, shop_with, store):
    existing_entries = [
        entry
        for user_id in ("u", "other")
        for entry in make_serving_list("candidates", user_id, "home", "old")
    ]
    serving_lists = existing_entries + make_serving_list("hot", "", "", "new")
    data_dir = shop_with(
        feed_requests=[{"request_id": "r"}],
        serving_lists=serving_lists,
        model_weights=random_model(),
    )
    feed.feed_refresh(spark, data_dir, store)
    assert read_stored_lists(Shop(spark, data_dir, store)) == {
        ("u", "home"): ["new"],
        ("other", "home"): ["old"],
    }
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(f"{store}/serving_lists/*/*"), "list_key"
        )
    ) == {("u",)}


def test_live_features_exclude_expired_interests(spark, shop_with):
    data_dir = shop_with(
        feed_requests=[{"request_id": "r"}],
        track_messages=[
            post("u", "1", 1, NOW - 20 * DAY_MS, itemCategory="old", geohash="s0000"),
            post("u", "1", 1, NOW - DAY_MS, itemCategory="new", geohash="kpbpb"),
        ],
        item_tags=[
            {"item_id": name, "tag_type": "item_category", "tag_value": name}
            for name in ("old", "new")
        ],
        shop_items=[{"item_id": "nearby", "item_geohash": "kpbpb0"}],
        model_weights=random_model(),
    )
    recommendations_df = recommend.recommend_from_live_features(spark, data_dir)
    assert collect_sorted_tuples(recommendations_df, "item_id", "channels") == [
        ("nearby", ["vector", "lbs"]),
        ("new", ["tag"]),
    ]


def test_serving_reflects_new_clicks_only_after_publish(spark, shop_with, store):
    items = [{"item_id": "a", "item_geohash": "s0001"}, {"item_id": "b"}]
    data_dir = shop_with(
        feed_requests=[{"request_id": "r"}],
        track_messages=[
            post("u", "a", 1, NOW - 2, itemCategory="toys", geohash="s0002")
        ],
        serving_lists=make_serving_list(
            "tag", "item_category", "toys", "carried", "cut off"
        ),
        shop_items=items,
        model_weights=random_model(),
    )
    reference_model = ReferenceModel(data_dir)
    tuning = TuningConfig(
        vector_weight=2, lbs_weight=3, cvr_weight=0, items_per_tag=1, cell_length=4
    )

    def compute_expected_scores(clicks: list[str]) -> list[tuple]:
        score_a, score_b = (
            2
            * reference_model.user_vector({"user_id": "u", "click_seq": clicks})
            @ reference_model.item_vector(item)
            for item in items
        )
        recall_scores = {"a": score_a + 3, "b": score_b, "carried": 0.2}
        ctr = {
            item: reference_model.predictions({"user_id": "u", "item_id": item})["ctr"]
            for item in recall_scores
        }
        return [
            (
                item,
                pytest.approx(recall_scores[item], abs=1e-5),
                pytest.approx(0.7 * ctr[item]),
            )
            for item in recall_scores
        ]

    def collect_served_scores(**options: object) -> list[tuple]:
        recommendations_df = recommend.publish_and_serve(
            spark, data_dir, store, tuning=tuning, target_recall=None, **options
        )
        return collect_sorted_tuples(
            recommendations_df, "item_id", "recall_score", "rank_score"
        )

    assert collect_served_scores() == compute_expected_scores(["a"])
    shop_with(track_messages=[post("u", "b", 1, NOW - 1)])
    assert collect_served_scores(serve_only=True) == compute_expected_scores(["a"])
    assert collect_served_scores() == compute_expected_scores(["b", "a"])
    assert collect_sorted_tuples(
        Shop(spark, data_dir, store).log.read(), "item_id"
    ) == [("a",), ("b",)]


def test_fallback_tiers_apply_in_order_and_can_be_disabled(
    spark, shop_with, monkeypatch
):
    monkeypatch.setattr(feed_operators, "_CHUNK_ITEMS", 2)
    data_dir = shop_with(
        feed_requests=[
            {"request_id": "known", "exclude_item_ids": ["b", None, "c", "d"]},
            {"request_id": "seen all", "exclude_item_ids": list("abcde")},
            {"request_id": "new", "user_id": "new"},
        ],
        serving_lists=make_serving_list("candidates", "u", "home", *"abcde")
        + make_serving_list("hot", "", "", "stale", expires_ms=NOW),
        behavior_log=[{"item_id": "p"}],
    )
    previous_tier_rows = [("known", "a", "previous", 1), ("known", "e", "previous", 2)]
    assert collect_sorted_tuples(feed.fallback_candidates(spark, data_dir)) == [
        *previous_tier_rows,
        ("new", "p", "popularity", 1),
    ]
    assert (
        collect_sorted_tuples(feed.fallback_candidates(spark, data_dir, use_hot=False))
        == previous_tier_rows
    )
    assert (
        collect_sorted_tuples(
            feed.fallback_candidates(spark, data_dir, use_previous=False), "item_id"
        )
        == [("p",)] * 3
    )


def test_candidate_list_replacement_overwrites_entire_list(spark, shop_with, store):
    existing_entries = [
        entry
        for user_id in ("u", "cleared", "other")
        for entry in make_serving_list("candidates", user_id, "home", "old")
    ]
    requests = [
        {"request_id": "a"},
        {"request_id": "b", "user_id": "cleared", "exclude_item_ids": ["new"]},
    ]
    data_dir = shop_with(
        feed_requests=requests,
        serving_lists=existing_entries + make_serving_list("hot", "", "", "new"),
    )
    feed.candidate_lists_replace(spark, data_dir, store)
    assert read_stored_lists(Shop(spark, data_dir, store)) == {
        ("u", "home"): ["new"],
        ("other", "home"): ["old"],
    }


def test_cache_evicts_exposed_items_and_refills_with_unseen_items(
    spark, shop_with, store
):
    data_dir = shop_with(
        behavior_log=[
            {"item_id": item, "behavior_type": 0, "request_id": "r"} for item in "aab"
        ],
        serving_lists=make_serving_list("cache", "u", "", "a", "z")
        + make_serving_list("candidates", "u", "home", "b", "c"),
    )
    for _ in range(2):
        assert collect_sorted_tuples(feed.exposure_confirm(spark, data_dir, store)) == [
            ("u", "r", 2, 2, True, 1)
        ]
        assert collect_sorted_tuples(
            read_live_caches(Shop(spark, data_dir, store), NOW), "item_id"
        ) == [("z",)]
    feed.recall_cache_rebuild(spark, data_dir, store)
    assert collect_sorted_tuples(
        read_live_caches(Shop(spark, data_dir, store), NOW), "item_id"
    ) == [("c",), ("z",)]


def test_cache_entry_is_evicted_after_ten_serves(spark, shop_with, store):
    cache_entries = make_serving_list(
        "cache", "u", "", "fresh", times_served=8
    ) + make_serving_list("cache", "u", "", "worn", times_served=9)
    data_dir = shop_with(
        feed_requests=[{"request_id": "r"}], serving_lists=cache_entries
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            feed.cache_serves_count(spark, data_dir, store), "times_served"
        ) == [(9,), (10,)]
    assert collect_sorted_tuples(
        feed.recall_cache_rebuild(spark, data_dir, store), "item_id"
    ) == [("fresh",)]


def test_serves_recorded_before_failure_are_counted_exactly_once(
    spark, shop_with, store, monkeypatch
):
    data_dir = shop_with(
        feed_requests=[{"request_id": "r"}],
        serving_lists=make_serving_list("cache", "u", "", "a", times_served=3),
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(feed, "count_serves", lambda *_: 1 / 0)
        feed.cache_serves_count(spark, data_dir, store)
    for _ in range(2):
        feed.recall_cache_rebuild(spark, data_dir, store)
        assert collect_sorted_tuples(
            feed.cache_serves_count(spark, data_dir, store), "times_served"
        ) == [(4,)]
