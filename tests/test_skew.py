import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from shelfrank.operators.ranks import rank_all, top_n_per_key
from shelfrank.operators.skew import (
    HOT_KEY_ROWS_CONF,
    CHUNK_COL,
    split_hot_keys,
    find_hot_keys,
    with_running_aggregates,
    salted_join,
)
from tests.compare import collect_sorted_tuples
from tests.shops import make_dataframe

_rng = random.Random(3)
ROWS = [
    (_rng.choice(["hot", None, f"k{n % 90}"]), n, _rng.choice([None, -2, 1, n]))
    for n in range(3000)
]


@pytest.fixture
def rows(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 100)
    return make_dataframe(spark, ROWS, "key string, id int, value bigint")


def test_only_frequent_keys_are_hot(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert collect_sorted_tuples(
        hot_keys.with_tasks(rows).filter("_tasks > 1").select("key").distinct()
    ) == [(None,), ("hot",)]
    assert not find_hot_keys(rows, ["id"])


def test_hot_keys_are_split_evenly(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    salt_counts_df = hot_keys.with_salt(rows).groupBy("key", "_salt").count()
    chunk_counts_df = (
        split_hot_keys(rows, hot_keys, ["id"])[1].groupBy("key", CHUNK_COL).count()
    )
    assert max(collect_sorted_tuples(salt_counts_df, "count"))[0] < 150
    assert max(collect_sorted_tuples(chunk_counts_df, "count"))[0] < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = make_dataframe(
        spark,
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("absent", "e")],
        "key string, tag string",
    )
    assert collect_sorted_tuples(
        salted_join(rows, right_df, ["key"], how)
    ) == collect_sorted_tuples(rows.join(right_df, "key", how))


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError):
        salted_join(rows, rows, ["key"], "full")


def test_running_aggregates_span_chunk_boundaries(rows):
    def accumulate_non_null(values, agg_func):
        return accumulate(
            values,
            lambda acc, x: (
                x if acc is None else acc if x is None else agg_func((acc, x))
            ),
        )

    expected = []
    for key in {row[0] for row in ROWS}:
        _, ids, values = zip(*[row for row in ROWS if row[0] == key])
        expected += zip(
            ids, accumulate_non_null(values, sum), accumulate_non_null(values, max)
        )
    actual_df = with_running_aggregates(
        rows.withColumn("peak", col("value")),
        ["key"],
        ["id"],
        sums=["value"],
        maxima=["peak"],
    )
    assert collect_sorted_tuples(actual_df, "id", "value", "peak") == sorted(expected)


def test_two_stage_top_n_matches_full_ranking(rows, configure):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 5)
    order = [desc("value"), desc("id")]
    assert collect_sorted_tuples(
        top_n_per_key(rows, ["key"], order, 30)
    ) == collect_sorted_tuples(rank_all(rows, ["key"], order).filter("rank <= 30"))
