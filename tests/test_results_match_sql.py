"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.cli import discover_jobs
from shelfrank.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_CONF
from shelfrank.runtime import materialize, materialize_as_parquet
from tests.compare import assert_same_rows, get_physical_plan, collect_rows, run_sql


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in discover_jobs().items() if _get_reference_sql(job)}
SETUPS = {
    "sample shop": ("sample_data", DEFAULT_HOT_KEY_ROWS),
    "edge cases, keys split": ("awkward_data", 12),
}


def assert_scalable_plan(plan: str) -> None:
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Check the plan at every checkpoint and Parquet write, since the final plan omits the steps before them."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            assert_scalable_plan(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        patcher.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="module", params=SETUPS)
def runs(request, spark, checked_steps):
    """Yield the data directory and a future per selected job. Small jobs are mostly idle, so they run concurrently."""
    data_fixture, hot_key_rows = SETUPS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, hot_key_rows)

    def run_job(name: str) -> tuple[list[dict], str]:
        result_df = JOBS[name](session, data_dir)
        return collect_rows(result_df), get_physical_plan(result_df)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result_matches_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            params["name"]: pool.submit(run_job, params["name"])
            for params in selected
            if params["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql(runs, name):
    data_dir, futures = runs
    rows, plan = futures[name].result()
    assert rows
    assert_same_rows(rows, run_sql(data_dir, _get_reference_sql(JOBS[name])))
    assert_scalable_plan(plan)


@pytest.mark.parametrize(
    "cut_lineage", [materialize, lambda df: materialize_as_parquet(df, "pairs")]
)
def test_cross_join_is_detected_before_lineage_truncation(
    spark, checked_steps, cut_lineage
):
    with pytest.raises(AssertionError):
        cut_lineage(spark.range(2).crossJoin(spark.range(2).toDF("other")))
