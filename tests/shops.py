"""Helpers for building small shop datasets. All users, addresses, messages and malformed records are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.models.features import CATEGORICAL
from shelfrank.models.networks import SHAPES
from shelfrank.settings import DAY_MS, HOUR_MS
from shelfrank.settings import DEFAULT_AS_OF as NOW
from shelfrank.sources.schemas import SOURCE_SCHEMAS


def at(epoch_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


_DEFAULTS = {
    "behavior_log": {
        "user_id": "u",
        "item_id": "i",
        "behavior_type": 1,
        "event_ms": NOW - 1,
        "created_at": at(NOW),
    },
    "track_messages": {"received_at": at(NOW), "client_ip": "192.0.2.1"},
    "import_lines": {},
    "shop_items": {
        "title": "thing",
        "status": 1,
        "created_at": at(0),
        "updated_at": at(0),
    },
    "item_tags": {"weight": 1.0, "updated_at": at(0)},
    "accounts": {"username": "someone", "gender": 0, "status": 1, "created_at": at(0)},
    "account_edits": {"edited_at": at(NOW)},
    "login_log": {"username": "someone", "success": 0},
    "feed_requests": {"user_id": "u", "requested_at": at(NOW)},
    "serving_lists": {
        "list_key": "",
        "list_subkey": "",
        "score": 1.0,
        "expires_ms": NOW + 1,
    },
    "tower_vectors": {"model_version": "old"},
    "model_weights": {"model_version": "given"},
    "item_lookups": {"requested_at": at(NOW)},
}


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given source table and create any other missing tables as empty.

    Integer IDs default to row numbers.
    """
    for name, ddl in SOURCE_SCHEMAS.items():
        schema, path = (
            to_arrow_schema(StructType.fromDDL(ddl)),
            data_dir / f"{name}.parquet",
        )
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            first_id = 1 + sum(
                pq.read_metadata(file).num_rows for file in path.iterdir()
            )
            numbered_rows = enumerate(tables.get(name, ()), first_id)
            rows = [
                {schema.names[0]: row_id, **_DEFAULTS[name], **row}
                for row_id, row in numbered_rows
            ]
            # Write to a staging file, then rename atomically so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "next")
            (data_dir / "next").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_csv_line_rows(file_name: str, file_kind: str, *lines: str) -> list[dict]:
    numbered_lines = enumerate(["the,header", *lines], 1)
    return [
        {
            "file_name": file_name,
            "file_kind": file_kind,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in numbered_lines
    ]


def post(
    user_id: str,
    item_id: str,
    behavior_type: int,
    event_ms: int,
    **extra_fields: object,
) -> dict:
    return {
        "body": json.dumps(
            {
                "userId": user_id,
                "itemId": item_id,
                "behaviorType": behavior_type,
                "timestamp": event_ms,
                **extra_fields,
            }
        )
    }


def make_serving_list(
    kind: str, key: str, subkey: str, *item_ids: str, **columns: object
) -> list[dict]:
    """Build serving list rows for the given items, assigning scores in descending order."""
    base_row = {"list_kind": kind, "list_key": key, "list_subkey": subkey, **columns}
    return [
        {**base_row, "item_id": item_id, "score": float(len(item_ids) - position)}
        for position, item_id in enumerate(item_ids)
    ]


@cache
def random_model() -> list[dict]:
    """Generate a complete table of random model weights with a vocabulary size of 23 per embedding."""
    rng = np.random.default_rng(5)
    tensors = {
        "config.mean": rng.uniform(0, 2, (1, 8)),
        "config.std": np.array([[2, 0, 4, 1, 8, 3, 0.5, 0]]),
    }
    for network, shapes in SHAPES.items():
        tensors |= {
            f"{network}.emb.{name}": rng.normal(0, 0.5, (23, 16))
            for name in CATEGORICAL
        }
        for name, shape in shapes.items():
            tensors[f"{network}.{name}"] = rng.normal(
                0, 0.03 if "cross" in name else 0.12, shape
            )
    rows = [
        (name, *row)
        for name, matrix in tensors.items()
        for row in enumerate(matrix.tolist())
    ]
    return [
        {"tensor": name, "row_no": row_no, "row_values": values}
        for name, row_no, values in reversed(rows)
    ]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Generate all source tables with edge cases: hot keys, ties, duplicates, blanks, nulls and boundary timestamps."""
    rng = random.Random(1)
    choice = rng.choice
    users = [
        "",
        "<UNK>",
        "Ann",
        "ann",
        "ann ",
        "é",
        "é",
        *[f"u{n}" for n in range(15)],
    ]
    items = ["", "<UNK>", "7 ", "商品", "￿", "😀", *map(str, range(70))]
    categories = [None, "", " ", "a:b", *map(str, range(13))]
    geohashes = [
        None,
        "",
        "S000",
        "s00a",
        "s",
        "s00000",
        "s00001",
        "kpbpbp",
        "7zzzzz",
        "xbpbpb",
        "800000",
        "zzzzzz",
    ]
    flag_values = [None, True, True, False]

    def sample_user_id() -> str:
        return "guest" if rng.random() < 0.35 else choice(users)

    def sample_item_id() -> str:
        return "7" if rng.random() < 0.3 else choice(items)

    def sample_timestamp() -> int:
        age_ms = (
            choice([-1, 0, 0, 0, 1, 1, 2, 6, 7, 8, 14, 21, 30, 37, 60]) * DAY_MS
            + choice([0, 0, 1, 5]) * HOUR_MS
        )
        return (
            choice([0, -5, NOW // 1000])
            if rng.random() < 0.02
            else NOW - age_ms + choice([-1, 0, 0, 1])
        )

    def make_message() -> dict:
        fields = {
            "userId": choice([sample_user_id()] * 12 + [None, 17, True]),
            "itemId": choice([sample_item_id()] * 12 + [9, 1.5, ["1"]]),
            "behaviorType": choice(
                [0, 1, 1, 1, 2, 3, 4] * 3 + ["1", 9, -1, "tap", 1.5, " 1", 2**31, None]
            ),
            "timestamp": choice(
                [sample_timestamp()] * 9
                + [str(sample_timestamp()), sample_timestamp() + 0.75, "soon", None, {}]
            ),
            "requestId": choice(["r1", "", None]),
            "scene": choice(["home", "", None, 3]),
            "source": choice(["app", None]),
            "userGeohash": choice(geohashes),
            "geohash": choice(geohashes),
            "itemCategory": choice(categories),
            "clientIp": "forged",
            "context": {"userId": "nested", "note": 'say ":1"\n'},
        }
        body = json.dumps(
            {k: v for k, v in fields.items() if rng.random() < 0.96},
            indent=choice([None, 1]),
        )
        malformed_bodies = [
            None,
            "",
            "{}",
            "[1]",
            "null",
            body[:-1],
            f"{body} x",
            f"{body},{body}",
            f"[{body}]",
        ]
        return {
            "body": choice([body] * 60 + malformed_bodies),
            "received_at": at(sample_timestamp()),
            "user_agent": choice([None, "app"]),
        }

    def make_behavior_line() -> str:
        behavior_type = choice(
            ["1", "4", " 3 ", "-2", "1", "2", "1.0", "", "2147483648"]
        )
        event_time = choice(
            [
                "2025-06-15 13",
                " 2025-6-1 0 ",
                "1749987361",
                "1749987361481",
                "2025-02-30 01",
                "2025-06-15 24",
            ]
        )
        fields = [
            sample_user_id(),
            f'"{sample_item_id()}"',
            behavior_type,
            choice(["", "s00"]),
            choice(["", "5", '"a,""b"""']),
            event_time,
            "extra",
        ]
        return ",".join(fields[: choice([0, 1, 5, 6, 6, 6, 6, 6, 7])])

    def make_profile() -> dict:
        return {
            "nickname": choice([None, None, "", "KÄthe", "kári", "k_a%", "other"]),
            "phone": choice([None, None, "", " \t", " 555 "]),
            "email": choice([None, "", "a@shop.example"]),
            "age_level": choice([None, "", "22_29"]),
            "role_codes": choice(
                [None, None, [], ["USER"], ["USER", None, "ADMIN", "USER"], ["user"]]
            ),
        }

    def make_request(index: int) -> dict:
        channel_flags = {
            f"enable_{name}": choice(flag_values) for name in ("vector", "lbs", "tag")
        }
        dimensions = choice([None, None, [], ["brand", None], ["style", "heat_band"]])
        radius_km = choice([None, 0.0, -1.0, 1.5, 900.0, 30_000.0])
        return {
            "request_id": f"q{index}",
            "user_id": choice(
                [sample_user_id(), sample_user_id(), sample_user_id(), "stranger"]
            ),
            "scene": choice([None, "home", "search"]),
            "trigger_type": choice([None, "first_load"]),
            "requested_at": at(NOW - choice([1, 2])),
            "recall_size": choice([None, None, 0, -3, 1, 5, 2000, 2001]),
            "exclude_item_ids": choice(
                [None, [], [None, "7", "7"], rng.sample(items, 20), items]
            ),
            "recall_options": choice(
                [None]
                + [{**channel_flags, "max_km": radius_km, "tag_dimensions": dimensions}]
                * 3
            ),
            "page_cursor": choice([None, -5, 0, 3, 20, 2**31 - 1]),
            "page_size": choice([None, 0, -1, 4, 2**31 - 1]),
        }

    def make_list_entries(kind: str, key: str, subkey: str) -> list[dict]:
        return [
            {
                "list_kind": kind,
                "list_key": key,
                "list_subkey": subkey,
                "item_id": item_id,
                "score": choice(
                    [0.0] if key == "ann" else [-1.0, 0.0, 0.25, 0.25, 3.0]
                ),
                "times_served": choice([None, 0, 9, 10]),
                "expires_ms": NOW + choice([0, 1, DAY_MS, DAY_MS]),
            }
            for item_id in rng.sample(
                items, len(items) if key in ("guest", "") else choice([1, 8, 30])
            )
        ]

    def make_embedding() -> list[float]:
        return choice(
            [[0.0] * 64, [0.5] * 64] + [[rng.gauss(0, 1) for _ in range(64)]] * 6
        )

    tags = {
        (sample_item_id(), "item_category", choice(categories[1:])) for _ in range(150)
    }
    tags |= {
        (
            sample_item_id(),
            choice(["brand", "style", "heat_band", "price_bucket"]),
            choice(["x", "X", "a:b"]),
        )
        for _ in range(150)
    }
    list_keys = [
        ("hot", "", ""),
        ("hot", "other", ""),
        ("tag", "brand", "x"),
        ("tag", "brand", "retired"),
    ]
    list_keys += [
        ("geo", "s0000", ""),
        ("geo", "gone", ""),
        ("cache", "u1", "other"),
        ("unheard_of", "", ""),
    ]
    list_keys += [("cache", user_id, "") for user_id in ["guest", *users[::2]]]
    list_keys += [
        ("candidates", user_id, scene)
        for user_id in ["guest", *users[::3]]
        for scene in ("home", "search")
    ]
    edits = [
        {
            "edit_id": n,
            "user_id": sample_user_id(),
            "edited_at": at(choice([1, 2, 3])),
            **make_profile(),
        }
        for n in range(80)
    ]
    requests = [make_request(index) for index in range(70)]
    return {
        "behavior_log": [
            {
                "event_id": event_id,
                "user_id": sample_user_id(),
                "item_id": sample_item_id(),
                "behavior_type": choice([0, 0, 0, 0, 1, 1, 1, 2, 3, 4, 9, -1]),
                "event_ms": sample_timestamp(),
                "request_id": choice([None, "", "r1", "r1", "r2", "r3"]),
                "scene": choice([None, "", "home"]),
            }
            for event_id in rng.sample(range(-100, 5000), 1200)
        ],
        "track_messages": [
            {"message_id": message_id, **make_message()}
            for message_id in rng.sample(range(5000), 1000)
        ],
        "import_lines": [
            *make_csv_line_rows(
                "b1.csv", "behavior", *[make_behavior_line() for _ in range(150)]
            ),
            *make_csv_line_rows("b2.csv", "behavior"),
            *make_csv_line_rows(
                "i.csv",
                "item",
                "7,,",
                "7,",
                "",
                ",s,1",
                "n1,,",
                "n1,s,5",
                '"n,2","s","a,""b""",x',
                " n1,s,",
            ),
            *make_csv_line_rows("other.csv", "other", "1,2,3"),
        ],
        "shop_items": [
            {
                "item_id": item_id,
                "item_category": choice(categories),
                "item_geohash": choice(geohashes),
                "brand": choice([None, "", "x", "X"]),
                "price_bucket": choice([None, "", "x"]),
                "price": choice([None, Decimal("1.50")]),
                "status": choice([1, 1, 1, 1, 0, 2]),
                "updated_at": at(abs(sample_timestamp())) + timedelta(microseconds=999),
            }
            for item_id in items[:-8]
        ],
        "item_tags": [
            dict(
                zip(("item_id", "tag_type", "tag_value"), tag),
                weight=choice([0.0, 0.5, 1.0]),
            )
            for tag in sorted(tags)
        ],
        "accounts": [
            {
                "user_id": user_id,
                "username": f"{choice(['Ka', 'b'])}{user_id}",
                "gender": choice([0, 1]),
                "status": choice([1, 1, 1, 0]),
            }
            | make_profile()
            for user_id in [*users[2:], *[f"idle{n}" for n in range(30)]]
        ],
        "account_edits": edits + edits[:9],
        "login_log": [
            {
                "login_id": login_id,
                "username": choice(["root", "root", "Root", "ann", "bob"]),
                "client_ip": choice([None, "192.0.2.1", "192.0.2.1", "192.0.2.1", ""]),
                "success": choice([0] * 9 + [1, 2]),
                "fail_reason": choice(
                    [None, "bad_password", "bad_password", "user_disabled"]
                ),
                "created_at": at(NOW - rng.randrange(60) * 50_000),
            }
            for login_id in rng.sample(range(5000), 800)
        ],
        "feed_requests": requests + requests[:5],
        "serving_lists": [
            entry for key in list_keys for entry in make_list_entries(*key)
        ],
        "tower_vectors": [
            {"owner_id": item_id, "owner_kind": "item", "embedding": make_embedding()}
            for item_id in items[3:]
        ]
        + [
            {"owner_id": user_id, "owner_kind": "user", "embedding": make_embedding()}
            for user_id in ["guest", *users[:12]]
        ],
        "model_weights": random_model(),
        "item_lookups": [
            {
                "item_ids": choice(
                    [
                        None,
                        ",".join(
                            choice(["", "", " ", "\0\t", "\xa0", '"'])
                            + sample_item_id()
                            for _ in range(size)
                        ),
                    ]
                )
            }
            for size in range(40)
        ],
    }
