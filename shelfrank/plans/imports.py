"""Jobs that import raw CSV files into the catalog, item tags and behavior log."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from shelfrank.operators.catalog import insert_missing_items, derive_tags, upsert_tags
from shelfrank.operators.ingest import (
    ACCEPTED,
    FILE_KEY,
    as_next_events,
    parse_csv_records,
    compute_file_digests,
    get_first_header,
    is_accepted,
    validate_behavior_lines,
    validate_item_lines,
    count_outcomes_per_file,
    sample_users,
    to_log_rows,
)
from shelfrank.operators.merges import first_per_key
from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import materialize, ensure_scan_parallelism
from shelfrank.settings import DEFAULT_AS_OF, SHOP_TIME_ZONE
from shelfrank.sources.csv_files import read_lines, write_lines
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import AppendTable, SharedAppendTable, SnapshotTable

logger = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no"]
_RAW_ITEM_SCHEMA = "item_id string, item_geohash string, item_category string"
_RAW_BEHAVIOR_SCHEMA = """line_id bigint, user_id string, item_id string, behavior_type int, user_geohash string,
                          item_category string, event_ms bigint, file_name string, file_digest string, line_no bigint"""


def import_reject_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Count each raw file's lines by validation outcome, to check the files before importing them."""
    lines = _lines(Shop(spark, data_dir, store_dir))
    validated = validate_behavior_lines(lines, zone).unionByName(
        validate_item_lines(lines), allowMissingColumns=True
    )
    return count_outcomes_per_file(validated)


def import_behavior_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    zone: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Append the valid behavior lines to the raw table and the log, and return all imported rows.

    Invalid lines are quarantined with a rejection reason. Files are deduplicated by name and a digest of their
    valid lines: previously imported files are skipped, while changed content under the same name is imported in full.
    """
    shop = Shop(spark, data_dir, store_dir)
    _import_behavior(shop, _lines(shop), as_of, zone)
    return to_log_rows(_raw_behavior_table(shop).read()).drop(
        *_LINE_KEY, "file_digest", "request_id"
    )


def import_item_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert new items from the item files into the catalog, and return the catalog with an ``is_new`` flag.

    Items are deduplicated by id, keeping the first line. Existing catalog items are never updated.
    """
    shop = Shop(spark, data_dir, store_dir)
    existing_items = shop.catalog.read().select("item_id", lit(False).alias("is_new"))
    _import_items(shop, _lines(shop), as_of)
    catalog = shop.catalog.read().drop("created_at", "updated_at")
    return catalog.join(existing_items, "item_id", "left").fillna(True, ["is_new"])


def item_tags_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each item's category, brand and price bucket tags, and return all tags with their ``outcome``."""
    return _upsert_tags(Shop(spark, data_dir, store_dir))


def raw_import_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    item_files: str | None = None,
    behavior_files: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    zone: str = SHOP_TIME_ZONE,
    skip_items: bool = False,
    skip_behavior: bool = False,
    skip_tags: bool = False,
) -> DataFrame:
    """Import items, then behavior, then derive tags, and return a row count reconciliation per target table.

    Reads the ``import_lines`` table, or CSV files if their paths are given. Every step is idempotent, so an
    interrupted run can be safely restarted. Row counts use the source tables as their baseline.
    """
    shop = Shop(spark, data_dir, store_dir)
    paths = {
        kind: path
        for kind, path in (("item", item_files), ("behavior", behavior_files))
        if path
    }
    lines = read_lines(spark, paths) if paths else _lines(shop)

    def should_import(kind: str, skip: bool) -> bool:
        if not skip and lines.filter(col("file_kind") == kind).isEmpty():
            logger.warning("there are no %s files to import", kind)
            return False
        return not skip

    rejected_item_count = (
        _import_items(shop, lines, as_of) if should_import("item", skip_items) else 0
    )
    rejected_event_count = (
        _import_behavior(shop, lines, as_of, zone)
        if should_import("behavior", skip_behavior)
        else 0
    )
    if not skip_tags:
        _upsert_tags(shop)

    reconciliations = [
        _reconcile_row_counts("raw_item", _raw_items_table(shop), rejected_item_count),
        _reconcile_row_counts("shop_items", shop.catalog, rejected_item_count),
        _reconcile_row_counts(
            "raw_behavior", _raw_behavior_table(shop), rejected_event_count
        ),
        _reconcile_row_counts("behavior_log", shop.log, rejected_event_count),
        _reconcile_row_counts("item_tags", shop.tags, 0),
    ]
    return reduce(DataFrame.unionByName, reconciliations)


def user_sample_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    users: int = 5_000,
    seed: int = 42,
) -> DataFrame:
    """Export the full histories of randomly sampled users to CSV, as a small but realistic test dataset."""
    shop = Shop(spark, data_dir, store_dir)
    lines = shop.source("import_lines")
    records = parse_csv_records(
        lines.filter(col("line_text") != ""), "behavior"
    ).select("line_id", "user_id", "line_text")
    if records.isEmpty():
        raise FileNotFoundError(
            f"there are no behavior lines to sample in {shop.data_dir}"
        )
    sampled_records = materialize(sample_users(records, users, seed))
    output_dir = shop.path(f"user_samples/{uuid.uuid4().hex}")
    write_lines(sampled_records, get_first_header(lines, "behavior"), output_dir)
    logger.info("the sample is in %s", output_dir)
    return sampled_records.drop("line_text")


def _lines(shop: Shop) -> DataFrame:
    return ensure_scan_parallelism(shop.source("import_lines"), "line_id")


def _raw_items_table(shop: Shop) -> AppendTable:
    return shop.append_table("raw_item", _RAW_ITEM_SCHEMA)


def _raw_behavior_table(shop: Shop) -> AppendTable:
    return shop.append_table("raw_behavior", _RAW_BEHAVIOR_SCHEMA)


def _reconcile_row_counts(
    name: str,
    table: AppendTable | SharedAppendTable | SnapshotTable,
    lines_skipped: int,
) -> DataFrame:
    before = table.initial.select(lit(True).alias("before"))
    after = table.read().select(lit(False))
    rows_before = count_if("before")
    rows_after = count_if(~col("before"))
    return before.union(after).agg(
        lit(name).alias("target_table"),
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
        lit(lines_skipped).cast("long").alias("lines_skipped"),
    )


def _quarantine_rejects(
    shop: Shop, judged: DataFrame, kind: str
) -> tuple[DataFrame, int]:
    """Quarantine rejected lines and log outcome counts; return the accepted records and the rejected count."""
    judged = materialize(
        judged.withColumn("line_text", when(~is_accepted(), col("line_text")))
    )
    rejected = judged.filter(~is_accepted()).select(
        "line_id", *_LINE_KEY, "line_text", col("outcome").alias("reason")
    )
    shop.save(f"quarantine/{kind}_lines", rejected.hint("rebalance"))
    counts = dict(judged.groupBy("outcome").count().collect())
    accepted_count = counts.pop(ACCEPTED, 0)
    logger.info(
        "%s lines: %d accepted, %d skipped %s",
        kind,
        accepted_count,
        sum(counts.values()),
        counts,
    )
    return judged.filter(is_accepted()), sum(counts.values())


def _import_items(shop: Shop, lines: DataFrame, as_of: int) -> int:
    accepted, rejected_count = _quarantine_rejects(
        shop, validate_item_lines(lines), "item"
    )
    raw_table = _raw_items_table(shop)
    catalog = shop.catalog
    deduplicated = first_per_key(
        accepted.select("line_id", *raw_table.initial.columns), ["item_id"], ["line_id"]
    )
    raw_table.append(deduplicated.join(raw_table.read(), "item_id", "left_anti"))
    catalog.replace(insert_missing_items(catalog.read(), raw_table.read(), as_of))
    return rejected_count


def _import_behavior(shop: Shop, lines: DataFrame, as_of: int, zone: str) -> int:
    validated = validate_behavior_lines(lines, zone).withColumn(
        "line_hash", xxhash64("line_no", "line_text")
    )
    accepted, rejected_count = _quarantine_rejects(shop, validated, "behavior")
    raw_table = _raw_behavior_table(shop)
    import_log = shop.log.part("import")
    ledger = shop.append_table(
        "behavior_deliveries", "file_name string, file_digest string"
    )

    def propagate_pending_batches() -> None:
        """Append pending raw batches to the log, then the ledger, reusing batch ids so interrupted runs recover."""
        for batch_id in sorted(set(raw_table.numbers()) - set(ledger.numbers())):
            batch = raw_table.batches(batch_id)
            import_log.append(
                as_next_events(to_log_rows(batch), "line_id", shop.log.read(), as_of),
                batch_id,
            )
            ledger.append(batch.select(*FILE_KEY).distinct(), batch_id)

    propagate_pending_batches()
    new_files = materialize(
        compute_file_digests(accepted).join(ledger.read(), FILE_KEY, "left_anti")
    )
    raw_table.append(lookup_join(accepted, new_files, ["file_name"]))
    propagate_pending_batches()
    return rejected_count


def _upsert_tags(shop: Shop) -> DataFrame:
    tags_table = shop.tags
    merged = materialize(
        upsert_tags(tags_table.read(), derive_tags(shop.catalog.read()))
    )
    tags_table.replace(merged)
    return merged
