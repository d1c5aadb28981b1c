"""Search and update operations for the account table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    max_by,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.arrays import coalesce_empty_array
from shelfrank.functions.text import blank_to_null, contains_normalized
from shelfrank.operators.ranks import top_n

PROFILE_FIELDS = (
    "nickname",
    "avatar_url",
    "phone",
    "email",
    "gender",
    "age_level",
    "default_geohash",
)
_NON_BLANK_FIELDS = ("phone", "email")


def sorted_roles() -> Column:
    return sort_array(array_compact(coalesce_empty_array("role_codes")))


def search_accounts(
    accounts: DataFrame,
    keyword: str | None = None,
    status: int | None = None,
    role: str | None = None,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of the accounts matching all given filters, newest first, with ``rank`` and ``total``."""
    if page < 1 or page_size < 1:
        raise ValueError("page and size count from 1")
    if status is not None:
        accounts = accounts.filter(col("status") == status)
    if role:
        accounts = accounts.filter(array_contains("role_codes", role))
    if keyword:
        in_username, in_nickname, in_phone = (
            contains_normalized(col(c), keyword)
            for c in ("username", "nickname", "phone")
        )
        accounts = accounts.filter(in_username | in_nickname | in_phone)
    ranked = top_n(accounts, [desc("created_at"), desc("user_id")], page * page_size)
    total = accounts.agg(count("*")).scalar()
    return ranked.filter(col("rank") > (page - 1) * page_size).withColumn(
        "total", total
    )


def _get_latest_values(edits: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Return an ``edit`` struct per user with the latest non-null value of each field."""
    order = struct("edited_at", "edit_id")
    fields = [
        max_by(value, when(value.isNotNull(), order)).alias(name)
        for name, value in values.items()
    ]
    return edits.groupBy("user_id").agg(struct(*fields).alias("edit"))


def patch_profiles(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply partial edits field by field, ignoring nulls and blank phone or email values."""
    values = {
        name: blank_to_null(col(name)) if name in _NON_BLANK_FIELDS else col(name)
        for name in PROFILE_FIELDS
    }
    joined = accounts.join(_get_latest_values(edits, values), "user_id", "left")
    return joined.withColumns(
        {name: coalesce(f"edit.{name}", name) for name in PROFILE_FIELDS}
    ).drop("edit")


def replace_roles(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite ``role_codes`` with the latest non-null edit, and flag those accounts as ``replaced``."""
    joined = accounts.join(
        _get_latest_values(edits, {"role_codes": col("role_codes")}), "user_id", "left"
    )
    return joined.withColumns(
        {
            "role_codes": coalesce("edit.role_codes", "role_codes"),
            "replaced": isnotnull("edit.role_codes"),
        }
    ).drop("edit")


def count_orphan_edits(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``edit_count`` for each user that has edits but no account."""
    edit_counts = edits.groupBy("user_id").agg(
        count_distinct("edit_id").alias("edit_count")
    )
    return edit_counts.join(accounts, "user_id", "left_anti")
