import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from shelfrank.operators import samples as operators
from shelfrank.plans import features
from tests.compare import collect_sorted_tuples
from tests.shops import make_dataframe


def generate_events(spark, count: int):
    user_id = when(col("id") % 3 == 0, "guest").otherwise(
        (col("id") % 50).cast("string")
    )
    item_id = (col("id") % 400).cast("string")
    return spark.range(count).select(
        col("id").alias("event_id"), user_id.alias("user_id"), item_id.alias("item_id")
    )


@pytest.mark.parametrize("size", [1, 100, 101, 400, 401])
def test_negative_pool_breaks_ties_at_size_limit(spark, size):
    counts = Counter(str(i % 400) for i in range(900))
    expected = sorted(((count, item) for item, count in counts.items()), reverse=True)[
        :size
    ]
    pool_df = operators.build_negative_pool(generate_events(spark, 900), size)
    assert collect_sorted_tuples(pool_df, "rank", "event_count", "item_id") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("ratio", [0, 0.5, 1, 2.25])
def test_negative_sampling_is_uniform_and_matches_ratio(spark, ratio):
    pool_df = make_dataframe(
        spark, [(str(rank), rank) for rank in range(1, 6)], "item_id string, rank int"
    )
    sample_counts = Counter(
        collect_sorted_tuples(
            operators.sample_random_negatives(
                generate_events(spark, 10_000), pool_df, ratio, seed=7
            ),
            "item_id",
        )
    )
    assert len(sample_counts) == (5 if ratio else 0)
    assert all(
        abs(count - 2000 * ratio) < 5 * math.sqrt(2000 * ratio)
        for count in sample_counts.values()
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: operators.sample_random_negatives(
            df, operators.build_negative_pool(df), 1, seed=7
        ),
        lambda df: operators.sample_unseen_negatives(
            df, operators.build_negative_pool(df)
        ),
        lambda df: operators.downsample_events(df, 100),
        operators.shuffled_batches,
        operators.mask_users,
    ],
    ids=["random negatives", "untouched negatives", "row cap", "batches", "masking"],
)
def test_sampling_is_independent_of_partitioning_and_row_order(spark, draw):
    events_df = generate_events(spark, 900)
    assert collect_sorted_tuples(draw(events_df)) == collect_sorted_tuples(
        draw(events_df.repartition(3, "item_id").sortWithinPartitions(desc("event_id")))
    )


def test_time_split_can_be_disabled(spark):
    df = make_dataframe(
        spark, [(1, 2), (2, 2), (None, 2)], "feature_time bigint, event_ms bigint"
    )
    valid_df, dropped_count = operators.enforce_time_split(df)
    assert (collect_sorted_tuples(valid_df), dropped_count) == ([(1, 2)], 2)
    assert operators.enforce_time_split(df, enabled=False) == (df, 0)
    assert operators.enforce_time_split(df.drop("feature_time"))[1] == 0
