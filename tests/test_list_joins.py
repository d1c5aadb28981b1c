from shelfrank.operators.recall import join_lists, rank_candidates, score_by_recall
from shelfrank.operators.requests import AUDIENCE_KEY
from shelfrank.operators.skew import SALT_COL
from shelfrank.plans import feed, recall, recall_sql, recommend
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    get_shuffle_columns,
    run_sql,
    collect_sorted_tuples,
)


def get_post_merge_shuffle_columns(df) -> list[set[str]]:
    """Return the columns in each shuffle of per-audience candidates, excluding the audience key and salt."""
    payloads = [
        columns - {*AUDIENCE_KEY, SALT_COL}
        for columns in get_shuffle_columns(df)
        if columns >= set(AUDIENCE_KEY)
    ]
    return [
        columns
        for columns in payloads
        if columns & {"item_id", "buf", "candidates", "entries"}
    ]


def test_skewed_join_shuffles_lists_once(spark, tiny_tasks):
    requests_df = spark.range(60).selectExpr(
        "id AS request_id", "greatest(id - 50, 0) AS user_id"
    )
    entries_df = spark.range(30).selectExpr("id % 10 AS user_id", "id AS item_id")
    joined_df = join_lists(requests_df, entries_df, ["user_id"], 3)
    plan = get_physical_plan(joined_df)
    assert "_salt" in plan and plan.count("Arguments: hashpartitioning") == 2
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        requests_df.join(entries_df, "user_id").select(joined_df.columns)
    )


def test_ranked_lists_include_only_requested_detail_fields(spark):
    audience_exprs = [f"'a' AS {name}" for name in AUDIENCE_KEY]
    requests_df = spark.range(1).selectExpr(
        *audience_exprs, "3 AS recall_size", "array('4') AS excluded"
    )
    candidate_exprs = [
        "string(id) AS item_id",
        "array('tag') AS channels",
        "double(id div 2) AS recall_score",
        "0 AS hot_rank",
    ]
    scored_df = score_by_recall(
        spark.range(6).selectExpr(*audience_exprs, *candidate_exprs)
    )
    full, minimal = (
        rank_candidates(requests_df, scored_df, **options).first().answer
        for options in ({}, {"details": ()})
    )
    assert (
        [entry.item_id for entry in minimal]
        == [entry.item_id for entry in full]
        == ["5", "3", "2"]
    )
    assert list(minimal[0].asDict()) == ["merit", "item_id", "hot_rank"]


def test_scored_candidates_are_shuffled_once_without_derived_scores(
    spark, awkward_data, tiny_tasks
):
    shuffle_columns = get_post_merge_shuffle_columns(
        recommend.recommend_ranked(spark, awkward_data)
    )
    assert shuffle_columns == [
        {"item_id", "channels", "recall_score", "hot_rank", "ctr", "cvr"}
    ]


def test_recall_diagnostics_counts_candidates_without_reshuffling(
    spark, awkward_data, tiny_tasks
):
    diagnostics_df = recall.recall_diagnostics(spark, awkward_data)
    assert get_post_merge_shuffle_columns(diagnostics_df) == []
    assert_same_rows(
        diagnostics_df, run_sql(awkward_data, recall_sql.RECALL_DIAGNOSTICS)
    )


def test_request_join_does_not_reshuffle_merged_candidates(spark, awkward_data):
    assert (
        get_post_merge_shuffle_columns(recall.recall_merge(spark, awkward_data)) == []
    )


def test_recommend_without_model_shuffles_only_channel_scores(
    spark, awkward_data, tiny_tasks
):
    recommendations_df = recommend.recommend_without_model(spark, awkward_data)
    assert get_post_merge_shuffle_columns(recommendations_df) == []
    assert not any(
        columns >= {"item_id", "preference"}
        for columns in get_shuffle_columns(recommendations_df)
    )


def test_list_replacement_does_not_checkpoint_exploded_rows(
    spark, awkward_data, checkpointed
):
    assert not feed.candidate_lists_replace(spark, awkward_data).isEmpty()
    assert checkpointed and not any(
        columns >= {"list_key", "item_id"} for columns in checkpointed
    )
