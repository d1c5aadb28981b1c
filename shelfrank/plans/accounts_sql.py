"""DuckDB SQL reference queries for account administration and lockouts."""


def _roles_sql(role_columns: str) -> str:
    return f"list_sort(list_filter(coalesce({role_columns}, []), lambda code: code IS NOT NULL)) AS roles"


def _patched_field_sql(column: str, condition: str = "true") -> str:
    return f"""coalesce((SELECT edit.{column} FROM account_edits edit
                         WHERE edit.user_id = accounts.user_id AND edit.{column} IS NOT NULL AND {condition}
                         ORDER BY edited_at DESC, edit_id DESC LIMIT 1), {column}) AS {column}"""


ACCOUNT_SEARCH = f"""
SELECT user_id, username, nickname, phone, {_roles_sql("role_codes")},
       (row_number() OVER (ORDER BY created_at DESC, user_id DESC))::INT AS rank, count(*) OVER () AS total
FROM accounts
WHERE status = 1 AND list_contains(role_codes, 'USER')
  AND contains(lower(strip_accents(concat_ws(' ', username, nickname, phone))), 'ka')
QUALIFY rank <= 20"""

ACCOUNT_PROFILE_PATCH = f"""
SELECT user_id, username, {_patched_field_sql("nickname")}, {_patched_field_sql("avatar_url")},
       {_patched_field_sql("phone", r"regexp_matches(edit.phone, '[^\s\pZ]')")},
       {_patched_field_sql("email", r"regexp_matches(edit.email, '[^\s\pZ]')")},
       {_patched_field_sql("gender")}, {_patched_field_sql("age_level")}, {_patched_field_sql("default_geohash")}
FROM accounts"""

ACCOUNT_ROLES_REPLACE = f"""
WITH latest AS (
    SELECT user_id, role_codes AS new_codes FROM account_edits WHERE role_codes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT user_id, username, status, {_roles_sql("new_codes, role_codes")}, new_codes IS NOT NULL AS replaced
FROM accounts LEFT JOIN latest USING (user_id)"""

LOGIN_LOCKOUTS = """
WITH RECURSIVE attempts AS (
    SELECT *, epoch_ms(created_at) AS ms, success = 0 AND fail_reason IS DISTINCT FROM 'user_disabled' AS failed,
           count(*) FILTER (success = 1) OVER (PARTITION BY username ORDER BY created_at, login_id) AS successes
    FROM login_log),
keyed (key_kind, key_value, streak, login_id, ms, threshold, span) AS (
    SELECT 'ip', client_ip, 0, login_id, ms, 30, 300000 FROM attempts WHERE failed AND client_ip IS NOT NULL
    UNION ALL SELECT 'user', username, successes, login_id, ms, 5, 900000 FROM attempts WHERE failed),
failures AS (
    SELECT *, row_number() OVER (PARTITION BY key_kind, key_value, streak ORDER BY ms, login_id) AS number
    FROM keyed),
linked AS MATERIALIZED (
    SELECT *, (SELECT min(number) FROM failures later
               WHERE later.key_kind = opening.key_kind AND later.key_value = opening.key_value
                 AND later.streak = opening.streak AND later.ms >= opening.ms + opening.span) AS next_number
    FROM failures opening),
openings AS (
    SELECT * FROM linked WHERE number = 1
    UNION ALL
    SELECT linked.* FROM openings JOIN linked USING (key_kind, key_value, streak)
    WHERE linked.number = openings.next_number)
SELECT key_kind, failures.login_id, key_value, failures.ms AS locked_from_ms,
       openings.ms + openings.span AS locked_until_ms
FROM openings JOIN failures USING (key_kind, key_value, streak)
WHERE failures.number = openings.number + openings.threshold - 1 AND failures.ms < openings.ms + openings.span"""
