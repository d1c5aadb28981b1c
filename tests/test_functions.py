import csv
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, degrees, isnotnull, lit

from shelfrank.functions.csv_fields import csv_fields
from shelfrank.functions.geo import geohash_center, is_geohash
from shelfrank.functions.hashing import vocabulary_index
from shelfrank.functions.json_fields import (
    parse_json_fields,
    scalar_text,
    set_json_fields,
)
from shelfrank.functions.text import as_integer, whole_part
from shelfrank.functions.times import (
    epoch_ms,
    parse_event_time,
    period_index,
    utc_timestamp,
)
from tests.by_hand import hash_to_index
from tests.shops import make_dataframe

batch_test_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
tricky_text = st.text('":=\\,{}[]-1.e é\n', max_size=6)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.floats(-1e30, 1e30)
    | tricky_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("ab") | tricky_text, inner, max_size=3),
    max_leaves=4,
)
json_objects = st.lists(
    st.dictionaries(st.sampled_from("ab") | tricky_text, json_values, max_size=4),
    min_size=40,
    max_size=40,
)


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_dataframe(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def extract_member_a(spark, texts: list[str]) -> list:
    """Return member ``a`` of each input as text, or False if the input is not a JSON object."""
    parsed_df = make_dataframe(
        spark, list(enumerate(texts)), "place int, text string"
    ).withColumn("post", parse_json_fields(col("text"), ["a"]))
    rows = sorted(
        parsed_df.select(
            "place", isnotnull("post"), scalar_text(col("post.a"))
        ).collect()
    )
    return [is_object and text for _, is_object, text in rows]


@batch_test_settings
@given(
    st.lists(st.text(), min_size=30, max_size=30),
    st.sampled_from([2, 8, 100_000, 2_000_000, 2**31]),
)
def test_vocabulary_index_uses_full_digest(spark, texts, size):
    texts = [*texts, None, "", "<UNK>", "<unk>"]
    assert apply_column_function(
        spark, lambda text: vocabulary_index(text, size), texts
    ) == [hash_to_index(text, size) for text in texts]


def test_vocabulary_index_matches_known_values(spark):
    assert apply_column_function(
        spark, lambda text: vocabulary_index(text, 1_000_000), ["u_123", "u_42"]
    ) == [755187, 215577]
    assert apply_column_function(
        spark, lambda gender: vocabulary_index(gender, 8), [0, 1], "int"
    ) == [1, 3]


@batch_test_settings
@given(st.lists(st.text('a,", é', min_size=1, max_size=9), min_size=60, max_size=60))
def test_csv_fields_matches_stdlib_reader(spark, lines):
    assert apply_column_function(spark, csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


@batch_test_settings
@given(json_objects, st.sampled_from([None, 1]))
def test_json_parsing_preserves_scalar_text(spark, objects, indent):
    texts = [json.dumps(value, indent=indent) for value in objects]
    members = [
        json.loads(text, parse_int=str, parse_float=str).get("a") for text in texts
    ]
    assert extract_member_a(spark, texts) == [
        member if isinstance(member, str) else None for member in members
    ]


@batch_test_settings
@given(json_objects)
def test_set_json_fields_preserves_other_fields(spark, objects):
    def update_fields(text):
        return set_json_fields(text, {"a": lit("new"), "b": lit(None).cast("string")})

    updated = apply_column_function(
        spark, update_fields, [json.dumps(value) for value in objects]
    )
    assert [json.loads(text) for text in updated] == [
        {**value, "a": "new"} for value in objects
    ]
    assert all(
        len(json.loads(text, object_pairs_hook=list)) == len(json.loads(text))
        for text in updated
    )


def test_json_parsing_requires_single_valid_object(spark):
    # Synthetic, intentionally invalid inputs.
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a":',
        "{'a':1}",
        '{"a":01}',
    ]
    invalid += ['{"a":NaN}', '{"a":1,}', '{"a":"x\n}', '{},{"_end":"end"}]}']
    assert extract_member_a(spark, invalid) == [False] * len(invalid)
    assert extract_member_a(
        spark, [" {}\n", '{"a":1.50}', '{"\\u0061":"x"}', '{"A":1}']
    ) == [None, "1.50", "x", None]


def test_long_json_and_csv_inputs_are_fully_parsed(spark):
    body = json.dumps({"list": ["x"] * 50_000, "text": '\\"' * 200_000, "a": 7})
    assert extract_member_a(spark, [body]) == ["7"]
    assert apply_column_function(
        spark, lambda line: csv_fields(line)[1], ['"' + 'x""' * 200_000 + '",last']
    ) == ["last"]


def test_numeric_parsing_is_strict(spark):
    assert apply_column_function(
        spark, as_integer, ["-3", "+3", "1.0", " 1", "1\n", "2147483648", "٣"]
    ) == [-3, 3, *[None] * 5]
    numbers = [
        "5.99999999999999999999",
        "-5.5",
        "1.5e3",
        "9223372036854775807",
        "1e30",
        "NaN",
        " 5",
        "5d",
    ]
    assert apply_column_function(spark, whole_part, numbers) == [
        5,
        -5,
        1500,
        2**63 - 1,
        *[None] * 4,
    ]


def test_event_time_parsing(spark):
    assert (
        apply_column_function(
            spark, parse_event_time, ["2014-12-18 09", "1418864400", "1418864400000"]
        )
        == [1418864400000] * 3
    )
    invalid = [
        "2014-12-18 09:30",
        "2014-02-30 01",
        "2014-12-18 24",
        "2014-12-18",
        "",
        "1.5",
        "-99999999999999999",
    ]
    assert apply_column_function(spark, parse_event_time, invalid) == [None] * len(
        invalid
    )


def test_timestamp_round_trip_ignores_session_time_zone(spark):
    dst_gap_ms = 1_741_487_400_123
    times = [dst_gap_ms, 0, -1]
    assert (
        apply_column_function(
            spark, lambda ms: epoch_ms(utc_timestamp(ms)), times, "bigint"
        )
        == times
    )


def test_period_index_matches_floor_division(spark):
    times = [-11, -10, -1, 0, 9, 10, 2**63 - 1]
    assert apply_column_function(
        spark, lambda ms: period_index(ms, 10), times, "bigint"
    ) == [ms // 10 for ms in times]


def test_geohash_validation_and_decoding(spark):
    assert apply_column_function(
        spark, is_geohash, ["s", "z" * 12, "z" * 13, "", "S0", "sa", "s\n"]
    ) == [True, True, *[False] * 5]
    centers = apply_column_function(
        spark,
        lambda geohash: array(*map(degrees, geohash_center(geohash).values())),
        ["ezs42", "s"],
    )
    assert centers == [
        pytest.approx([42.605, -5.603], abs=1e-3),
        pytest.approx([22.5, 22.5]),
    ]
