import pytest

from shelfrank.plans import feed, imports
from shelfrank.sources.csv_files import read_lines
from shelfrank.sources.shop import Shop
from tests.compare import read_stored_table, collect_sorted_tuples
from tests.shops import make_csv_line_rows, write_tables

# Synthetic test data; some rows are intentionally malformed.
EVENTS = [
    "u1,7,1,,,2025-06-15 13",
    "u1,7,1,,,2025-06-15 13",
    'u2,8,4,s0,"a,""b""",1749987361',
    "u3,7,x,,,1",
    "u3,7",
]
ITEMS = ["7,s0,5", "8,,", "8,s1,6", "9,"]
EXPECTED_RECONCILIATION = [
    ("behavior_log", 1, 3, 4, 2),
    ("item_tags", 0, 3, 3, 0),
    ("raw_behavior", 0, 3, 3, 2),
    ("raw_item", 0, 2, 2, 1),
    ("shop_items", 1, 1, 2, 1),
]


@pytest.fixture
def data(spark, shop_with):
    lines = make_csv_line_rows("b.csv", "behavior", *EVENTS) + make_csv_line_rows(
        "i.csv", "item", *ITEMS
    )
    return shop_with(
        import_lines=lines,
        shop_items=[{"item_id": "7", "brand": "x"}],
        behavior_log=[{"event_id": 3}],
    )


def test_rerun_completes_interrupted_import(spark, data, store, monkeypatch):
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(imports, "as_next_events", lambda *_: 1 / 0)
        imports.raw_import_run(spark, data, store)
    assert (
        collect_sorted_tuples(imports.raw_import_run(spark, data, store))
        == EXPECTED_RECONCILIATION
    )
    assert (
        collect_sorted_tuples(imports.raw_import_run(spark, data, store))
        == EXPECTED_RECONCILIATION
    )

    shop = Shop(spark, data, store)
    assert collect_sorted_tuples(shop.log.read(), "event_id", "source") == [
        (3, None),
        (4, "import"),
        (5, "import"),
        (6, "import"),
    ]
    assert collect_sorted_tuples(
        shop.catalog.read(), "item_id", "title", "item_geohash"
    ) == [
        ("7", "thing", None),
        ("8", "商品 8", None),
    ]
    rejected_df = read_stored_table(spark, f"{store}/quarantine/behavior_lines")
    assert collect_sorted_tuples(rejected_df, "line_text", "reason") == [
        ("u3,7", "short_row"),
        ("u3,7,x,,,1", "bad_behavior"),
    ]


def test_imports_only_new_files(spark, data, shop_with, store):
    assert collect_sorted_tuples(
        imports.import_behavior_files(spark, data, store), "line_id"
    ) == [(2,), (3,), (4,)]
    shop_with(import_lines=make_csv_line_rows("later.csv", "behavior", EVENTS[0]))
    assert imports.import_behavior_files(spark, data, store).count() == 4
    event_ids = collect_sorted_tuples(Shop(spark, data, store).log.read(), "event_id")
    assert len(event_ids) == len(set(event_ids)) == 5


def test_changed_file_with_same_name_is_fully_imported_once(spark, store, tmp_path):
    for run_index, items in enumerate(["ab", "cde", "cde"]):
        lines = make_csv_line_rows(
            "b.csv", "behavior", *[f"u,{item},1,,,1" for item in items]
        )
        data_dir = write_tables(tmp_path / str(run_index), import_lines=lines)
        imports.import_behavior_files(spark, data_dir, store)
    assert collect_sorted_tuples(
        Shop(spark, data_dir, store).log.read(), "item_id"
    ) == [(item,) for item in "abcde"]


def test_skipped_or_empty_steps_add_no_rows(spark, shop_with, caplog):
    data_dir = shop_with(
        import_lines=make_csv_line_rows("b.csv", "behavior", *EVENTS),
        shop_items=[{"item_id": "7", "brand": "x"}],
    )
    reconciliation_df = imports.raw_import_run(
        spark, data_dir, skip_behavior=True, skip_tags=True
    )
    assert set(collect_sorted_tuples(reconciliation_df, "rows_added")) == {(0,)}
    assert "no item files" in caplog.text


def test_csv_files_can_be_imported_directly(spark, data, tmp_path):
    (tmp_path / "b.csv").write_text("\r\n".join(["header", *EVENTS]))
    (tmp_path / "i.csv").write_text("\n".join(["header", *ITEMS, ""]))
    files = {"behavior_files": f"{tmp_path}/b.csv", "item_files": f"{tmp_path}/i.csv"}
    assert (
        collect_sorted_tuples(imports.raw_import_run(spark, data, **files))
        == EXPECTED_RECONCILIATION
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(f"{name}{line_no}" for line_no in range(1, 401))
        )
    lines = collect_sorted_tuples(
        read_lines(spark, {"item": str(tmp_path)}), "line_id", "line_no", "line_text"
    )
    assert lines == [
        (400 * file_index + line_no, line_no, f"{name}{line_no}")
        for file_index, name in enumerate("ab")
        for line_no in range(1, 401)
    ]


def test_tag_upsert_is_idempotent(spark, awkward_data, store):
    first_run = collect_sorted_tuples(
        imports.item_tags_upsert(spark, awkward_data, store).drop("outcome")
    )
    assert (
        collect_sorted_tuples(
            imports.item_tags_upsert(spark, awkward_data, store).drop("outcome")
        )
        == first_run
    )
    assert (
        collect_sorted_tuples(Shop(spark, awkward_data, store).tags.read()) == first_run
    )


def test_exports_all_rows_for_sampled_users(spark, shop_with, store, tmp_path):
    users = ["", '"q,""x"""', " padded ", *[f"u{n}" for n in range(12)]]
    lines = [
        user + suffix
        for user in users
        for suffix in (",short", ',7, 1,,"a,b",1', ",7,1,,,1,extra,")
    ]
    data_dir = shop_with(
        import_lines=make_csv_line_rows("b.csv", "behavior", *lines, "")
    )

    sampled = collect_sorted_tuples(
        imports.user_sample_export(spark, data_dir, users=5), "user_id"
    )
    assert len(sampled) == 15 and len(set(sampled)) == 5
    assert (
        collect_sorted_tuples(
            imports.user_sample_export(spark, data_dir, users=5), "user_id"
        )
        == sampled
    )

    assert imports.user_sample_export(spark, data_dir, store).count() == len(lines)
    parts = [
        part.read_text().splitlines()
        for part in tmp_path.glob("store/user_samples/*/part-*")
    ]
    assert {part[0] for part in parts} == {"the,header"}
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines)


def test_sampling_without_input_raises(spark, shop_with):
    with pytest.raises(FileNotFoundError):
        imports.user_sample_export(
            spark, shop_with(import_lines=make_csv_line_rows("i.csv", "item", *ITEMS))
        )


def test_batch_lookup_preserves_id_order(spark, shop_with):
    catalog = [{"item_id": "1"}, {"item_id": "2"}, {"item_id": "3", "status": 0}]
    data_dir = shop_with(
        shop_items=catalog,
        item_lookups=[{"item_ids": " 2, ,1\0,3,\xa01,2"}, {"item_ids": None}],
    )
    actual = collect_sorted_tuples(
        feed.item_batch_lookup(spark, data_dir),
        "lookup_id",
        "list_rank",
        "display_rank",
        "item_id",
    )
    assert actual == [(1, 1, 1, "2"), (1, 2, 2, "1"), (1, 5, 3, "2")]
