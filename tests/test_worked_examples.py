"""Small test cases with hand-computed results for jobs that are otherwise checked against reference SQL."""

from shelfrank.plans import features, feed, indexes, profiles, recall
from shelfrank.settings import DAY_MS
from tests.compare import collect_rows, collect_sorted_tuples
from tests.shops import NOW, make_serving_list, post


def test_only_last_1500_shown_items_are_excluded(spark, shop_with):
    exposures = [
        {"behavior_type": 0, "item_id": str(i), "event_ms": i} for i in range(1501)
    ]
    data = shop_with(behavior_log=[*exposures, exposures[0] | {"event_ms": NOW}])
    assert collect_sorted_tuples(profiles.recently_shown(spark, data)) == [
        ("u", [str(i) for i in range(1, 1501)], 1501)
    ]


def test_indexes_rank_by_popularity_then_by_string_id(spark, shop_with):
    data = shop_with(
        behavior_log=[
            {"item_id": "bought", "behavior_type": 4},
            {"item_id": "ignored", "behavior_type": 0},
        ],
        item_tags=[
            {"item_id": item, "tag_type": "brand", "tag_value": "x"}
            for item in ("9", "10", "bought")
        ],
        shop_items=[
            {"item_id": item, "item_geohash": "s00001"}
            for item in ("ignored", "unseen", "bought")
        ],
    )
    columns = ["rank", "item_id", "score"]
    assert collect_sorted_tuples(indexes.tag_index(spark, data), *columns) == [
        (1, "bought", 6),
        (2, "9", 1),
        (3, "10", 1),
    ]
    assert collect_sorted_tuples(indexes.geo_index(spark, data), *columns) == [
        (1, "bought", 5),
        (2, "unseen", 1),
        (3, "ignored", 0),
    ]


def test_serving_lists_are_truncated_scaled_and_hydrated(spark, shop_with):
    entries = make_serving_list(
        "candidates", "u", "home", *map(str, range(25))
    ) + make_serving_list("hot", "", "", "gone", expires_ms=NOW)
    catalog = [{"item_id": "1"}, {"item_id": "2", "status": 0}, {"item_id": "24"}]
    data = shop_with(serving_lists=entries, shop_items=catalog)
    top_entries = collect_sorted_tuples(
        indexes.serving_list_heads(spark, data), "rank", "item_id", "scaled_score"
    )
    assert (len(top_entries), top_entries[0], top_entries[-1]) == (
        20,
        (1, "0", 1.0),
        (20, "19", 0.24),
    )
    hydrated = feed.candidate_lists_hydrate(spark, data)
    assert collect_sorted_tuples(hydrated, "item_id", "list_rank", "display_rank") == [
        ("1", 2, 1),
        ("24", 25, 2),
    ]


def test_user_bundle_includes_only_events_of_requesting_user(spark, shop_with):
    messages = [
        post("u", "a", 1, 1, geohash="s0"),
        post("u", "b", 1, 3),
        post("u", "a", 4, 2, itemCategory="toys"),
    ]
    data = shop_with(
        track_messages=[*messages, post("other", "c", 1, 9)],
        feed_requests=[{"request_id": "r"}],
    )
    assert collect_rows(profiles.user_bundle(spark, data)) == [
        {
            "user_id": "u",
            "behavior_counts": [
                {"behavior_type": 1, "event_count": 2},
                {"behavior_type": 4, "event_count": 1},
            ],
            "last_event_ms": 3,
            "click_seq": ["b", "a"],
            "cart_seq": [],
            "purchase_seq": ["a"],
            "last_geo": "s0",
            "top_tags": [
                {"tag_type": "item_category", "tag_value": "toys", "score": 5.0}
            ],
        }
    ]


def test_gap_equal_to_idle_timeout_starts_new_state_lifetime(spark, shop_with):
    event_times = [NOW - 15 * DAY_MS + 1, NOW - 8 * DAY_MS, NOW - DAY_MS]
    data = shop_with(
        behavior_log=[{"behavior_type": 0, "event_ms": ms} for ms in event_times]
    )
    lifetimes = collect_sorted_tuples(
        profiles.user_state_lifetimes(spark, data),
        "first_ms",
        "write_count",
        "expires_ms",
        "is_live",
    )
    assert lifetimes == [
        (event_times[0], 2, event_times[2], False),
        (event_times[2], 1, NOW + 6 * DAY_MS, True),
    ]


def test_cross_features_sum_user_interest_by_matching_tag(spark, shop_with):
    data = shop_with(
        behavior_log=[
            {"item_id": "seen", "behavior_type": behavior} for behavior in (0, 1, 3)
        ],
        item_tags=[{"item_id": "seen", "tag_type": "brand", "tag_value": "x"}],
        shop_items=[{"item_id": "new", "brand": "x", "item_category": "x"}],
        serving_lists=make_serving_list("candidates", "u", "home", "new"),
    )
    assert collect_sorted_tuples(features.cross_features(spark, data)) == [
        ("u", "new", 0.0, 4.0, 0.0)
    ]


def test_hot_fallback_is_used_and_reported_only_when_all_channels_are_empty(
    spark, shop_with
):
    data = shop_with(
        feed_requests=[
            {"request_id": "warm"},
            {"request_id": "cold", "user_id": "new", "exclude_item_ids": ["h"]},
        ],
        serving_lists=make_serving_list("cache", "u", "", "a", "b")
        + make_serving_list("hot", "", "", "h", "i"),
    )
    hot_candidates = collect_sorted_tuples(
        recall.hot_recall(spark, data), "request_id", "item_id", "recall_score"
    )
    assert hot_candidates == [("cold", "h", 1.0), ("cold", "i", 0.5)]
    diagnostics = collect_sorted_tuples(recall.recall_diagnostics(spark, data))
    assert diagnostics == [
        ("cold", 0, 0, 0, 0, True, 1),
        ("warm", 0, 0, 0, 2, False, 2),
    ]
    counts = {
        (label, bound): n
        for _, label, bound, n in collect_sorted_tuples(
            recall.recall_size_histograms(spark, data)
        )
    }
    assert [counts["cache", bound] for bound in ("0", "1", "5", "+Inf")] == [1, 1, 2, 2]
    assert counts["recall_empty", ""] == 1
