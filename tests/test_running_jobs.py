from types import SimpleNamespace

import pytest

from shelfrank import cli
from shelfrank.plans import indexes, profiles
from shelfrank.runtime import get_shared_dir
from shelfrank.settings import DAY_MS
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.shops import NOW


def test_cli_runs_job(spark, shop_with, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = shop_with(behavior_log=[{"item_id": "a"}, {"item_id": "b"}])
    cli.main(
        ["hot_items", data_dir, "--size", "1", "--result-dir", f"{tmp_path}/result"]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        ("b", 1.0, 1)
    ]


def test_keyword_arguments_become_cli_options():
    parse_args = cli.build_parser().parse_args
    search_args = parse_args(["account_search", "data", "--status", "", "--page", "2"])
    assert (search_args.status, search_args.page, search_args.role) == (None, 2, "USER")
    fallback_args = parse_args(["fallback_candidates", "data", "--no-use-hot"])
    assert (fallback_args.use_previous, fallback_args.use_hot) == (True, False)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_sample_data):
    plan = get_physical_plan(indexes.hot_items(spark, tiny_sample_data))
    assert f"GreaterThanOrEqual(event_ms,{NOW - 7 * DAY_MS})" in plan
    assert (
        "ReadSchema: struct<item_id:string,behavior_type:int,event_ms:bigint>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_user_sequences_apply_window_limit_before_shuffle(spark, tiny_sample_data):
    plan = get_physical_plan(profiles.user_sequences(spark, tiny_sample_data))
    assert "row_number(), 50, Partial" in plan
