"""Tests that pagination and fallbacks process only the requested lists."""

import pytest

from shelfrank.operators import feed
from shelfrank.operators.ranks import rank_all
from shelfrank.operators.skew import BROADCAST_ROWS_CONF
from shelfrank.sources.shop import Shop
from tests.compare import collect_rows, collect_sorted_tuples
from tests.shops import make_dataframe

REQUESTS_SCHEMA = "request_id string, user_id string, scene string, excluded array<string>, page_cursor int, page_size int"
ITEMS = [f"item{index:02}" for index in range(30)]


@pytest.mark.parametrize("broadcast_rows", [100, -1])
def test_only_requested_lists_are_ranked(
    spark, shop_with, configure, tiny_tasks, monkeypatch, broadcast_rows
):
    def rank_all_spy(df, *args, **kwargs):
        ranked_keys.update(collect_sorted_tuples(df, "user_id", "scene"))
        return rank_all(df, *args, **kwargs)

    ranked_keys = set()
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    monkeypatch.setattr(feed, "rank_all", rank_all_spy)
    feed_keys = [("asking", "home"), ("asking", "cart"), ("idle", "home")]
    entries = [
        (*feed_key, item, -float(position))
        for feed_key in feed_keys
        for position, item in enumerate(ITEMS)
    ]
    lists_df = make_dataframe(
        spark, entries, "user_id string, scene string, item_id string, score double"
    )
    requests_df = make_dataframe(
        spark, [("r", "asking", "home", ITEMS[:28], 5, 2)], REQUESTS_SCHEMA
    )
    catalog_df = Shop(
        spark, shop_with(shop_items=[{"item_id": item, "status": 1} for item in ITEMS])
    ).catalog.read()

    assert collect_sorted_tuples(
        feed.build_fallback_lists(requests_df, lists_df, None), "rank", "item_id"
    ) == [(1, "item28"), (2, "item29")]
    (page,) = collect_rows(feed.pages(requests_df, lists_df, catalog_df))
    assert (page["total"], [item["item_id"] for item in page["page_items"]]) == (
        30,
        ["item05", "item06"],
    )
    assert ranked_keys == {("asking", "home")}
