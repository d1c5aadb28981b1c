"""All accounts and login attempts in this module are synthetic test data."""

import random

import pytest

from shelfrank.operators.lockouts import (
    ATTEMPT_SCHEMA,
    LockoutRule,
    explode_attempts_by_key,
    lockouts,
    with_window_state,
)
from shelfrank.operators.skew import HOT_KEY_ROWS_CONF
from shelfrank.plans import accounts
from shelfrank.sources.shop import Shop
from tests.compare import read_stored_table, collect_sorted_tuples
from tests.shops import at, make_dataframe

RULES = {"ip": LockoutRule(5, 60_000), "user": LockoutRule(3, 60_000)}


def test_account_search_supports_optional_filters_and_pagination(spark, shop_with):
    account_rows = [
        {"user_id": str(n), "status": n % 2, "nickname": "a_%" if n == 3 else "abc"}
        for n in range(12)
    ]
    data_dir = shop_with(accounts=account_rows)
    no_filters = {"keyword": None, "status": None, "role": None}
    pages = [
        accounts.account_search(spark, data_dir, **no_filters, page=page, size=5)
        for page in (1, 2, 3, 4)
    ]
    actual = [
        row
        for page_df in pages
        for row in collect_sorted_tuples(page_df, "rank", "user_id", "total")
    ]
    assert actual == [
        (rank, user_id, 12)
        for rank, user_id in enumerate(sorted(map(str, range(12)), reverse=True), 1)
    ]
    assert collect_sorted_tuples(
        accounts.account_search(spark, data_dir, keyword="A_%", role=None), "user_id"
    ) == [("3",)]


def test_account_edits_are_persisted_and_idempotent(spark, shop_with, store, caplog):
    data_dir = shop_with(
        accounts=[
            {"user_id": "a", "phone": "1", "role_codes": ["USER"]},
            {"user_id": "b", "role_codes": ["USER"]},
        ],
        account_edits=[
            {"user_id": "a", "nickname": "new", "phone": " ", "role_codes": []},
            {"user_id": "nobody"},
        ],
    )
    for _ in range(2):
        accounts.account_profile_patch(spark, data_dir, store)
        accounts.account_roles_replace(spark, data_dir, store)
        updated = collect_sorted_tuples(
            Shop(spark, data_dir, store).accounts.read(),
            "user_id",
            "nickname",
            "phone",
            "role_codes",
        )
        assert updated == [("a", "new", "1", []), ("b", None, None, ["USER"])]
    assert collect_sorted_tuples(
        read_stored_table(spark, f"{store}/quarantine/account_edits")
    ) == [("nobody", 1)]
    assert "1 users have edits but no account" in caplog.text


@pytest.mark.parametrize(
    ("attempts", "expected"),
    [
        ({0: 0, 10: 0}, []),
        ({0: 0, 10: 0, 50: 0}, [("user", 50, 60)]),
        ({0: 0, 10: 0, 60: 0}, []),
        ({0: 0, 1: 0, 2: 1, 3: 0, 4: 0}, []),
        ({0: 0, 1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0}, [("ip", 5, 60), ("user", 5, 63)]),
    ],
)
def test_lockout_thresholds_are_inclusive_and_success_resets_only_user_counter(
    spark, shop_with, attempts, expected
):
    login_rows = [
        {"created_at": at(1000 * second), "success": success, "client_ip": "192.0.2.1"}
        for second, success in attempts.items()
    ]
    logins_df = Shop(spark, shop_with(login_log=login_rows)).source("login_log")
    lockouts_df = lockouts(
        with_window_state(explode_attempts_by_key(logins_df), RULES), RULES
    )
    assert (
        collect_sorted_tuples(
            lockouts_df.selectExpr(
                "key_kind", "locked_from_ms / 1000", "locked_until_ms / 1000"
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_task", [3, 40, 10**6])
@pytest.mark.parametrize(
    ("span_ms", "step_ms", "success_rate"),
    [(3_000_000, 1, 0.05), (400_000, 20_000, 0.003)],
)
def test_window_state_carries_across_hot_key_partitions(
    spark, configure, rows_per_task, span_ms, step_ms, success_rate
):
    configure(HOT_KEY_ROWS_CONF, rows_per_task)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = random.Random(span_ms)
    attempts = [
        (
            "user",
            rng.choice("aab"),
            rng.randrange(0, span_ms, step_ms),
            login_id,
            rng.random() > success_rate,
        )
        for login_id in range(900)
    ]
    expected, windows = [], {}
    for _, key, attempt_ms, login_id, failed in sorted(attempts):
        window = windows.get(key, [])
        windows[key] = (
            []
            if not failed
            else (
                [*window, attempt_ms]
                if window and attempt_ms < window[0] + 60_000
                else [attempt_ms]
            )
        )
        expected.append((login_id, len(windows[key])))
    states_df = with_window_state(
        make_dataframe(spark, attempts, ATTEMPT_SCHEMA), RULES
    )
    assert collect_sorted_tuples(states_df, "login_id", "failures") == sorted(expected)
