import pytest

from shelfrank.operators.profiles import top_tag_preferences
from shelfrank.operators.recall import (
    recall_by_geo,
    merge_channels,
    recall_by_tag_dimensions,
)
from shelfrank.plans.inputs import read_open_requests
from shelfrank.sources.shop import Shop
from tests.compare import collect_sorted_tuples
from tests.shops import make_dataframe


def test_merge_channels_sums_weighted_scores(spark, shop_with):
    channel_scores = {
        "vector": {"a": 1.0, "b": 0.5},
        "lbs": {"b": 0.8},
        "tag": {"a": 0.4, "c": 0.9},
        "unweighted": {"d": 7.0},
    }
    channels = {
        name: make_dataframe(
            spark,
            [("u", *entry) for entry in scores.items()],
            "user_id string, item_id string, score double",
        )
        for name, scores in channel_scores.items()
    }
    data_dir = shop_with(
        feed_requests=[
            {"request_id": "r"},
            {"request_id": "cold", "user_id": "stranger"},
        ]
    )
    merged_df = merge_channels(read_open_requests(Shop(spark, data_dir)), channels)
    assert collect_sorted_tuples(
        merged_df, "user_id", "item_id", "channels", "recall_score"
    ) == [
        ("stranger", None, [], 0.0),
        ("u", "a", ["vector", "tag"], pytest.approx(0.58)),
        ("u", "b", ["vector", "lbs"], pytest.approx(0.37)),
        ("u", "c", ["tag"], pytest.approx(0.18)),
        ("u", "d", ["unweighted"], 0.0),
    ]


def test_tag_recall_uses_only_requested_dimensions(spark, shop_with):
    data_dir = shop_with(
        feed_requests=[
            {
                "request_id": "r",
                "recall_options": {"tag_dimensions": ["item_category", "brand"]},
            }
        ]
    )
    preferences = [
        ("u", "item_category", "300", 2.0),
        ("u", "style", "street", 5.0),
        ("u", "brand", "acme", 1.0),
    ]
    index = [("p", "item_category", "300", 1.0), ("q", "item_category", "300", 2.0)]
    index += [("p", "brand", "acme", 4.0), ("r", "style", "street", 9.0)]
    schema_suffix = "string, tag_type string, tag_value string, score double"
    top_tags_df = top_tag_preferences(
        make_dataframe(spark, preferences, f"user_id {schema_suffix}")
    )
    candidates_df = recall_by_tag_dimensions(
        read_open_requests(Shop(spark, data_dir)),
        top_tags_df,
        make_dataframe(spark, index, f"item_id {schema_suffix}"),
    )
    assert collect_sorted_tuples(candidates_df, "item_id", "tag_count", "score") == [
        ("p", 2, 1.0),
        ("q", 1, pytest.approx(2 / 3)),
    ]


def test_geo_recall_matches_only_user_geohash_cell(spark):
    locations_df = make_dataframe(
        spark, [("u", "wx4g0a23"), ("nowhere", None)], "user_id string, last_geo string"
    )
    index_df = make_dataframe(
        spark,
        [("wx4g0", "near", 0.7), ("wx4g1", "next door", 9.0)],
        "geohash_prefix string, item_id string, score double",
    )
    assert collect_sorted_tuples(recall_by_geo(locations_df, index_df)) == [
        ("u", "near", 0.7, 1)
    ]
