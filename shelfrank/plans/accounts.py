"""Account administration and lockout detection from the login log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.accounts import (
    PROFILE_FIELDS,
    count_orphan_edits,
    patch_profiles,
    replace_roles,
    search_accounts,
    sorted_roles,
)
from shelfrank.operators.lockouts import (
    explode_attempts_by_key,
    lockouts,
    with_window_state,
)
from shelfrank.runtime import materialize
from shelfrank.sources.shop import Shop

logger = logging.getLogger(__name__)


def account_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    keyword: str | None = "ka",
    status: int | None = 1,
    role: str | None = "USER",
    page: int = 1,
    size: int = 20,
) -> DataFrame:
    """Return one page of matching accounts, newest first, with their roles and the total match count.

    The keyword is matched against username, nickname and phone, ignoring case and accents. Filters
    set to None are skipped.
    """
    matches = search_accounts(
        Shop(spark, data_dir, store_dir).accounts.read(),
        keyword,
        status,
        role,
        page,
        size,
    )
    return matches.select(
        "user_id",
        "username",
        "nickname",
        "phone",
        sorted_roles().alias("roles"),
        "rank",
        "total",
    )


def account_profile_patch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the pending profile edits to the account table, and return all profiles.

    Each field takes its value from the latest edit that sets it. Edits for unknown users are reported and skipped.
    """
    shop = Shop(spark, data_dir, store_dir)
    edits = shop.source("account_edits")
    accounts = shop.accounts.replace(patch_profiles(shop.accounts.read(), edits))
    if unknown_user_count := shop.save(
        "quarantine/account_edits", count_orphan_edits(accounts, edits)
    ).count():
        logger.warning(
            "%d users have edits but no account; they are listed in quarantine/account_edits",
            unknown_user_count,
        )
    return accounts.select("user_id", "username", *PROFILE_FIELDS)


def account_roles_replace(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the pending role lists to the account table, and return every account's roles."""
    shop = Shop(spark, data_dir, store_dir)
    accounts = materialize(
        replace_roles(shop.accounts.read(), shop.source("account_edits"))
    )
    shop.accounts.replace(accounts)
    return accounts.select(
        "user_id", "username", "status", sorted_roles().alias("roles"), "replaced"
    )


def login_lockouts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the lockout periods for each IP address (30 failures in 5 minutes) and username (5 in 15 minutes)."""
    attempts = explode_attempts_by_key(
        Shop(spark, data_dir, store_dir).source("login_log")
    )
    return lockouts(with_window_state(attempts, only_at_risk=True))
