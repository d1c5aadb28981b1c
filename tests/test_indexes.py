from shelfrank.plans import indexes
from shelfrank.settings import DAY_MS
from shelfrank.sources.shop import Shop
from tests.compare import collect_sorted_tuples
from tests.shops import NOW, make_serving_list


def test_hot_items_scoring_and_tie_breaking(spark, shop_with):
    events = [{"item_id": "all", "behavior_type": code} for code in range(5)]
    events += [
        {"item_id": "10"},
        {"item_id": "9", "event_ms": NOW - 7 * DAY_MS},
        {"item_id": "liked", "behavior_type": 2},
    ]
    events += [{"item_id": "too old", "event_ms": NOW - 7 * DAY_MS - 1}]
    hot_items_df = indexes.hot_items(spark, shop_with(behavior_log=events))
    assert collect_sorted_tuples(hot_items_df, "rank", "item_id", "score") == [
        (1, "all", 9.0),
        (2, "9", 1.0),
        (3, "10", 1.0),
        (4, "liked", 0.0),
    ]


def test_rebuild_overwrites_popularity_and_hot_list(spark, shop_with, store):
    data_dir = shop_with(
        behavior_log=[{"item_id": "new"}],
        serving_lists=make_serving_list("hot", "", "", "old"),
    )
    shop = Shop(spark, data_dir, store)
    indexes.popularity_rebuild(spark, data_dir, store)
    assert collect_sorted_tuples(shop.lists("hot").read(), "item_id", "expires_ms") == [
        ("new", NOW + DAY_MS)
    ]

    assert indexes.popularity_rebuild(
        spark, data_dir, store, as_of=NOW + 30 * DAY_MS
    ).isEmpty()
    assert (
        shop.lists("hot").read().isEmpty()
        and indexes.popularity_table(shop).read().isEmpty()
    )


def test_tag_geo_index_publish_is_idempotent(spark, awkward_data, store):
    shop = Shop(spark, awkward_data, store)
    cache_rows = collect_sorted_tuples(shop.lists("cache").read())
    first_run = collect_sorted_tuples(
        indexes.tag_geo_index_publish(spark, awkward_data, store)
    )
    assert (
        collect_sorted_tuples(indexes.tag_geo_index_publish(spark, awkward_data, store))
        == first_run
    )
    stored_df = shop.lists("tag").read().union(shop.lists("geo").read())
    assert collect_sorted_tuples(stored_df.drop("times_served")) == [
        entry[:-1] for entry in first_run
    ]
    assert collect_sorted_tuples(shop.lists("cache").read()) == cache_rows


def test_backfill_can_rebuild_single_daily_snapshot(spark, shop_with, store):
    event = {"event_ms": NOW - 3 * DAY_MS}
    data_dir = shop_with(behavior_log=[event])
    indexes.popularity_daily_backfill(spark, data_dir, store)
    shop_with(behavior_log=[event])
    history_df = indexes.popularity_daily_backfill(
        spark, data_dir, store, as_of=NOW - DAY_MS, one_night=True
    )
    assert collect_sorted_tuples(history_df, "snapshot_ms", "click_cnt_7d") == [
        (NOW - 2 * DAY_MS, 1),
        (NOW - DAY_MS, 2),
        (NOW, 1),
    ]
