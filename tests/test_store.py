import re
from pathlib import Path

from pyspark.sql.functions import col, isnull, lit

from shelfrank.plans import indexes
from shelfrank.runtime import empty_dataframe
from shelfrank.settings import DAY_MS
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import (
    AppendTable,
    KeyedTable,
    PatchedTable,
    SharedAppendTable,
    SnapshotTable,
)
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.shops import NOW, make_dataframe

SCHEMA = "key string, value int"


def simulate_incomplete_write(table_path: str, batch_id: int) -> None:
    batch_dir = Path(table_path, f"{batch_id:010d}-stopped")
    batch_dir.mkdir(parents=True)
    (batch_dir / "part-0.parquet").write_text("a cut-off file, made up for the test")


def test_snapshot_can_be_overwritten_from_its_own_data(spark, store):
    table = SnapshotTable(store, make_dataframe(spark, [("a", 1)], SCHEMA))
    for _ in range(2):
        table.replace(table.read().withColumn("value", col("value").cast("long") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 3)]
    assert table.read().dtypes == table.initial.dtypes
    assert len(table.outdated()) == 1


def test_incomplete_write_is_ignored(spark, store):
    table = SnapshotTable(store, empty_dataframe(spark, SCHEMA))
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    simulate_incomplete_write(store, 1)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert collect_sorted_tuples(table.replace(make_dataframe(spark, [], SCHEMA))) == []


def test_append_is_idempotent_per_batch_id(spark, store):
    table = AppendTable(store, make_dataframe(spark, [("old", 0)], SCHEMA))
    simulate_incomplete_write(store, 4)
    for value in (1, 2):
        table.append(make_dataframe(spark, [("new", value)], SCHEMA), 4)
    assert collect_sorted_tuples(table.read()) == [("new", 1), ("old", 0)]


def test_shared_table_batch_ids_are_scoped_per_writer(spark, store):
    table = SharedAppendTable(store, make_dataframe(spark, [("old", 0)], SCHEMA))
    for writer in ("a", "b"):
        table.part(writer).append(make_dataframe(spark, [(writer, 1)], SCHEMA), 0)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 1), ("old", 0)]


def test_compaction_preserves_upserts_deletes_and_expiry(spark, store):
    table = KeyedTable(
        store,
        empty_dataframe(spark, SCHEMA),
        ["key"],
        lambda df: df.filter("value < 9"),
        rewrite_every=3,
    )
    batches = [
        [("a", 1), ("b", 1), ("stale", 9)],
        [("a", 2)],
        [("b", None)],
        [("c", 1)],
        [("b", 5), ("c", None)],
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            make_dataframe(spark, changes, SCHEMA), batch_id, delete=isnull("value")
        )
    table.upsert(make_dataframe(spark, [("a", 7)], SCHEMA), 4)
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 5)]
    assert collect_sorted_tuples(table.read(before=3)) == [("a", 2)]
    assert collect_sorted_tuples(spark.read.parquet(f"{store}/{3:010d}-*"), "key") == [
        ("a",),
        ("c",),
    ]
    assert len(table.outdated()) == 3


def test_recent_log_prunes_older_partitions(spark, shop_with, store):
    shop = Shop(
        spark,
        shop_with(
            behavior_log=[{"event_ms": NOW - days * DAY_MS} for days in (1, 7, 8)]
        ),
        store,
    )
    for df in (shop.log.initial, shop.log.initial.limit(0), shop.log.initial):
        shop.log.part("import").append(df)
    assert (shop.log.read().count(), shop.recent_log(NOW).count()) == (9, 6)
    plan = get_physical_plan(indexes.hot_items(spark, shop.data_dir, store))
    assert re.search(
        rf"PartitionFilters: .*epoch_day#\d+L >= {NOW // DAY_MS - 7}", plan
    )


def test_read_days_prunes_other_partitions(spark, store):
    schema = "key string, at_ms bigint"
    table = AppendTable(
        store, make_dataframe(spark, [("initial", -1), ("initial", 0)], schema), "at_ms"
    )
    table.append(
        make_dataframe(spark, [("added", day * DAY_MS) for day in range(5)], schema)
    )
    df = table.read_days([-1, 3])
    assert collect_sorted_tuples(df) == [("added", 3 * DAY_MS), ("initial", -1)]
    assert re.search(
        r"PartitionFilters: .*epoch_day#\d+L IN \(-1,3\)", get_physical_plan(df)
    )


def test_streaming_write_does_not_list_previous_batches(spark, store, monkeypatch):
    df = make_dataframe(spark, [("a", 1)], SCHEMA)
    append_table = AppendTable(f"{store}/a", df)
    keyed_table = KeyedTable(f"{store}/k", empty_dataframe(spark, SCHEMA), ["key"])
    keyed_table.upsert(df, 0)
    for table in (append_table, keyed_table):
        monkeypatch.setattr(table, "_folders", None)
    append_table.append(df, 7)
    keyed_table.upsert(df.withColumn("key", lit("b")), 1)
    assert collect_sorted_tuples(keyed_table.read(before=2)) == [("a", 1), ("b", 1)]


def test_patches_replace_all_rows_per_key_and_compact_into_snapshot(spark, store):
    initial = [("a", 1), ("a", 2), ("b", 1), ("other", 1), ("stale", 9)]
    table = PatchedTable(
        store, make_dataframe(spark, initial, SCHEMA), ["key"], rewrite_every=3
    )

    def patch_and_read(rows: list[tuple], *keys: str) -> list[tuple]:
        affected_keys_df = make_dataframe(spark, [(key, None) for key in keys], SCHEMA)
        table.patch(
            make_dataframe(spark, rows, SCHEMA),
            affected_keys_df,
            lambda df: df.filter("value < 9"),
        )
        return collect_sorted_tuples(table.read())

    assert patch_and_read([("a", 3), ("a", 4)], "a", "b") == [
        ("a", 3),
        ("a", 4),
        ("other", 1),
        ("stale", 9),
    ]
    simulate_incomplete_write(table.patches.path, 1)
    assert patch_and_read([("b", 5)], "a", "b") == [
        ("b", 5),
        ("other", 1),
        ("stale", 9),
    ]
    assert table.snapshot.numbers() == []
    assert (
        patch_and_read([("a", 6)], "a")
        == collect_sorted_tuples(table.snapshot.read())
        == [("a", 6), ("b", 5), ("other", 1)]
    )
    assert patch_and_read([], "b") == [("a", 6), ("other", 1)]
    table.replace(make_dataframe(spark, [("b", 7)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("b", 7)]
    assert len(table.outdated()) == 4
