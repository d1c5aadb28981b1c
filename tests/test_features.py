import pytest

from shelfrank.models.features import FeatureSettings, encode_items, encode_users
from shelfrank.plans import features
from tests.compare import collect_rows, collect_sorted_tuples
from tests.shops import make_dataframe


def test_missing_features_use_defaults(spark):
    users_df = make_dataframe(
        spark,
        [("u_42", 1, "18_24", ["10001"])],
        "user_id string, gender int, age_level string, cart_seq array<string>",
    )
    (user,) = collect_rows(encode_users(users_df, FeatureSettings()))
    assert (user["user_cat"], user["user_cont"]) == ([215577, 3, 22], [0.0] * 4)
    assert (user["click_seq"], user["cart_seq"]) == ([0] * 20, [0] * 19 + [686468])
    items_df = encode_items(
        make_dataframe(spark, [("10001",)], "item_id string"), FeatureSettings()
    )
    assert collect_sorted_tuples(items_df) == [("10001", [686468, 0, 0, 0], [0.0] * 4)]


def test_long_sequence_is_truncated_to_last_items(spark):
    users_df = make_dataframe(
        spark,
        [("u", ["other"] * 5 + ["10001"] * 20)],
        "user_id string, click_seq array<string>",
    )
    assert collect_sorted_tuples(
        encode_users(users_df, FeatureSettings()), "click_seq"
    ) == [([686468] * 20,)]


def test_scaling_handles_zero_stddev_and_invalid_values(spark):
    settings = FeatureSettings(
        means={"item_click_cnt_7d": 2.0}, stds={"item_click_cnt_7d": 0.0}
    )
    items_df = make_dataframe(
        spark,
        [("a", "5"), ("b", None), ("c", "NaN"), ("d", "many")],
        "item_id string, item_click_cnt_7d string",
    )
    assert [
        scaled[1]
        for *_, scaled in collect_sorted_tuples(encode_items(items_df, settings))
    ] == [3.0, 0.0, 0.0, 0.0]


def test_features_not_used_in_training_are_masked(spark):
    items_df = make_dataframe(spark, [("10001", "x")], "item_id string, brand string")
    assert collect_sorted_tuples(
        encode_items(items_df, FeatureSettings().limited_to(["item_id"])), "item_cat"
    ) == [([686468, 0, 0, 0],)]


def test_encoders_load_fitted_normalizer(spark, shop_with, store):
    events = [{"item_id": "a"}] + [{"item_id": "b"}] * 5
    data_dir = shop_with(
        behavior_log=events, shop_items=[{"item_id": "a"}, {"item_id": "b"}]
    )
    features.normalizer_fit(spark, data_dir, store)
    inputs_df = features.item_model_inputs(spark, data_dir, store, fitted=True)
    assert collect_sorted_tuples(inputs_df, "item_id", "item_cont") == [
        ("a", [0, -1, 0, 0]),
        ("b", [0, 1, 0, 0]),
    ]


@pytest.mark.parametrize(
    "job", [features.rolling_user_counts, features.point_in_time_item_features]
)
def test_jobs_handle_int64_boundary_timestamps(spark, shop_with, job):
    assert (
        len(
            collect_rows(
                job(
                    spark,
                    shop_with(
                        behavior_log=[{"event_ms": 2**63 - 1}, {"event_ms": -(2**63)}]
                    ),
                )
            )
        )
        == 2
    )
