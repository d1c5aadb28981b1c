"""Parse tracking messages for the collector, the event log and features, in batch or streaming mode.

The collector rejects posts with a missing ID or behavior. The log keeps every JSON object, even incomplete
ones, to avoid data loss. Features are built from valid events only.

``messages`` has ``message_id, received_at, body`` and, for the collector, ``client_ip, user_agent``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from shelfrank.functions.json_fields import (
    parse_json_fields,
    scalar_text,
    set_json_fields,
)
from shelfrank.functions.text import as_integer, empty_to_null, whole_part
from shelfrank.functions.times import epoch_ms
from shelfrank.runtime import with_columns_no_pushdown
from shelfrank.settings import DEFAULT_SCENE, EXPOSURE

OK = "ok"
BAD_JSON = "skip:bad_json"
MISSING = "skip:missing"

_REQUIRED_FIELDS = ("userId", "itemId", "behaviorType")


def _parse_messages(messages: DataFrame, *optional_fields: str) -> DataFrame:
    """Parse the JSON body into the ``post`` struct and add a string column for each field."""
    field_names = [*_REQUIRED_FIELDS, "timestamp", *optional_fields]
    parsed = with_columns_no_pushdown(
        messages, {"post": parse_json_fields(col("body"), field_names)}
    )
    return parsed.withColumns(
        {name: scalar_text(col(f"post.{name}")) for name in field_names}
    )


def _event_ms() -> Column:
    return coalesce(whole_part(col("timestamp")), epoch_ms(col("received_at")))


def ingest_posted_events(messages: DataFrame) -> DataFrame:
    """Add ``accepted`` and, for accepted posts, the ``key`` and JSON ``value`` to forward.

    The value is the original payload plus the client IP and user agent, with a missing timestamp or scene filled in.
    """
    value = set_json_fields(
        col("body"),
        {
            "timestamp": when(isnull("post.timestamp"), epoch_ms(col("received_at"))),
            "scene": when(isnull("post.scene"), DEFAULT_SCENE),
            "clientIp": col("client_ip"),
            "userAgent": coalesce("user_agent", lit("")),
        },
    )
    has_user, has_item, has_behavior = map(isnotnull, _REQUIRED_FIELDS)
    validated = _parse_messages(messages, "scene").withColumn(
        "accepted", has_user & has_item & has_behavior
    )
    is_accepted = col("accepted")
    return validated.select(
        *messages.columns,
        is_accepted,
        when(is_accepted, col("userId")).alias("key"),
        when(is_accepted, value).alias("value"),
    )


def parse_forwarded_messages(forwarded: DataFrame) -> DataFrame:
    """Parse the JSON of forwarded ``key, value`` messages without applying defaults."""
    return _parse_messages(
        forwarded.withColumnRenamed("value", "body"), "scene", "clientIp", "userAgent"
    ).select(
        "message_id",
        col("key").alias("message_key"),
        col("itemId").alias("item_id"),
        col("behaviorType").alias("behavior_text"),
        whole_part(col("timestamp")).alias("event_ms"),
        "scene",
        col("clientIp").alias("client_ip"),
        col("userAgent").alias("user_agent"),
    )


def decode_for_log(messages: DataFrame) -> DataFrame:
    """Decode leniently into log columns. Unless the body is a JSON object, it is not ``readable`` and goes to ``payload``."""
    return _parse_messages(messages, "requestId", "scene", "source").select(
        "message_id",
        coalesce(col("userId"), lit("")).alias("user_id"),
        coalesce(col("itemId"), lit("")).alias("item_id"),
        coalesce(as_integer(col("behaviorType")), lit(EXPOSURE)).alias("behavior_type"),
        _event_ms().alias("event_ms"),
        col("requestId").alias("request_id"),
        "scene",
        coalesce(col("source"), lit("kafka")).alias("source"),
        isnotnull("post").alias("readable"),
        when(isnull("post"), col("body")).alias("payload"),
    )


def decode_for_features(
    messages: DataFrame, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Decode strictly and add a ``status``. Skipped messages are null except for ``status`` and the ``keep`` columns."""
    fields = {
        "user_id": empty_to_null(col("userId")),
        "item_id": empty_to_null(col("itemId")),
        "behavior_type": as_integer(col("behaviorType")),
        "event_ms": _event_ms(),
        "geohash": coalesce(
            empty_to_null(col("userGeohash")), empty_to_null(col("geohash"))
        ),
        "item_category": empty_to_null(col("itemCategory")),
    }
    is_valid = isnotnull("user_id") & isnotnull("item_id") & (col("behavior_type") >= 0)
    status = when(isnull("post"), BAD_JSON).when(is_valid, OK).otherwise(MISSING)
    decoded = with_columns_no_pushdown(
        _parse_messages(messages, "userGeohash", "geohash", "itemCategory"), fields
    )
    return decoded.select(
        *keep,
        status.alias("status"),
        *[when(is_valid, col(name)).alias(name) for name in fields],
    )


def to_feature_events(decoded: DataFrame) -> DataFrame:
    """Convert valid messages to the log event schema, so the same operators work on both."""
    return (
        decoded.filter(col("status") == OK)
        .drop("status")
        .withColumnRenamed("message_id", "event_id")
    )
