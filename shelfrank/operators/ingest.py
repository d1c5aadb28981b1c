"""Validate raw CSV lines and convert the accepted ones to log rows.

``lines`` is a table of ``line_id, file_name, file_kind, line_no, line_text``, in which line 1 of each
file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    size,
    when,
)

from shelfrank.functions.csv_fields import csv_fields
from shelfrank.functions.hashing import seeded_hash
from shelfrank.functions.text import as_integer, empty_to_null, strip
from shelfrank.functions.times import parse_event_time, utc_timestamp
from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import with_columns_no_pushdown
from shelfrank.settings import DEFAULT_SCENE, SHOP_TIME_ZONE
from shelfrank.sources.schemas import CSV_FIELDS

ACCEPTED = "accepted"
FILE_KEY = ["file_name", "file_digest"]


def parse_csv_records(lines: DataFrame, file_kind: str) -> DataFrame:
    """Parse the non-header lines of ``file_kind`` into its declared fields. ``is_short`` flags missing fields."""
    field_names = CSV_FIELDS[file_kind]
    records = lines.filter((col("file_kind") == file_kind) & (col("line_no") != 1))
    parsed = with_columns_no_pushdown(records, {"fields": csv_fields(col("line_text"))})
    fields = [
        get("fields", index).alias(name) for index, name in enumerate(field_names)
    ]
    return parsed.select(
        *lines.columns, *fields, (size("fields") < len(field_names)).alias("is_short")
    )


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute a digest per file from its line count and ``line_hash`` values."""
    digest = concat_ws("-", count("*"), F.hex(bit_xor("line_hash")))
    return lines.groupBy("file_name").agg(digest.alias("file_digest"))


def get_first_header(lines: DataFrame, file_kind: str) -> str:
    """Return the header of the first ``file_kind`` file, falling back to the declared field names."""
    headers = lines.filter((col("file_kind") == file_kind) & (col("line_no") == 1))
    return headers.agg(min_by("line_text", "line_id")).first()[0] or ",".join(
        CSV_FIELDS[file_kind]
    )


def validate_behavior_lines(
    lines: DataFrame, time_zone: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Return typed behavior records with an ``outcome``: accepted, or the first rejection reason."""
    typed_columns = {
        "behavior_type": as_integer(strip(col("behavior_type"))),
        "event_ms": parse_event_time(strip(col("time")), time_zone),
        "user_geohash": empty_to_null(col("user_geohash")),
        "item_category": empty_to_null(col("item_category")),
    }
    parsed = with_columns_no_pushdown(
        parse_csv_records(lines, "behavior"), typed_columns
    )
    outcome = (
        when(col("is_short"), "short_row")
        .when(col("behavior_type").isNull(), "bad_behavior")
        .when(col("event_ms").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return parsed.withColumn("outcome", outcome).drop("is_short", "time")


def validate_item_lines(lines: DataFrame) -> DataFrame:
    """Return item records with an ``outcome``: accepted, or the first rejection reason."""
    outcome = when(col("is_short"), "short_row").when(
        col("item_id") == "", "empty_item_id"
    )
    validated = parse_csv_records(lines, "item").withColumns(
        {
            "item_geohash": empty_to_null(col("item_geohash")),
            "item_category": empty_to_null(col("item_category")),
            "outcome": outcome.otherwise(ACCEPTED),
        }
    )
    return validated.drop("is_short")


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def count_outcomes_per_file(validated: DataFrame) -> DataFrame:
    return validated.groupBy("file_name", "file_kind", "outcome").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def to_log_rows(raw_events: DataFrame) -> DataFrame:
    """Add the log's ``request_id``, ``scene`` and ``source`` columns to imported behavior rows."""
    null_request_id = lit(None).cast("string")
    return raw_events.withColumns(
        {
            "request_id": null_request_id,
            "scene": lit(DEFAULT_SCENE),
            "source": lit("import"),
        }
    )


def as_next_events(
    df: DataFrame, row_id_col: str, log: DataFrame, created_ms: int
) -> DataFrame:
    """Add ``created_at`` and an ``event_id`` above the maximum in ``log``, preserving ``row_id_col`` order."""
    max_event_id = log.agg(coalesce(F.max("event_id"), lit(0))).scalar()
    event_id = col(row_id_col) - df.agg(F.min(row_id_col)).scalar() + max_event_id + 1
    return df.withColumns(
        {"event_id": event_id, "created_at": utc_timestamp(lit(created_ms))}
    )


def sample_users(df: DataFrame, num_users: int, seed: int) -> DataFrame:
    """Sample ``num_users`` users uniformly, regardless of activity, and return all their rows."""
    user_ids = (
        df.select("user_id")
        .distinct()
        .orderBy(seeded_hash("user sample", seed, "user_id"), "user_id")
    )
    return lookup_join(
        df, user_ids.limit(num_users), ["user_id"], "left_semi", most_rows=num_users
    ).select(*df.columns)
