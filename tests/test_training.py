import logging
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, explode, sin
from shelfrank.models import lookup, scoring
from shelfrank.models.features import FeatureEncoder, FeatureSettings
from shelfrank.models.model import Model
from shelfrank.models.networks import RANK, DenseWeights
from shelfrank.operators.skew import HOT_KEY_ROWS_CONF
from shelfrank.plans import vectors
from tests.by_hand import (
    ITEM_FEATURES,
    USER_FEATURES,
    ReferenceModel,
    cross_entropy,
    hash_to_index,
    sigmoid,
    read_source_rows,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples

VERSION = "20250616_0000"


def reference_adam_losses(data_dir: str, steps: int) -> list[float]:
    """Return the initial retrieval loss and the loss after each Adam step, computed locally on unsharded tensors."""
    tensors = {
        name: tensor
        for name, tensor in ReferenceModel(data_dir).tensors.items()
        if name.startswith("recall")
    }
    events = [
        event
        for event in read_source_rows(data_dir, "behavior_log")
        if 0 <= event["behavior_type"] <= 4
    ]
    labels = np.array([event["behavior_type"] > 0 for event in events])

    def build_lookup(feature: str, column: str) -> tuple[str, list[int]]:
        name = f"recall.emb.{feature}"
        return name, [
            hash_to_index(event.get(column), len(tensors[name])) for event in events
        ]

    def add_bias_column(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, 1)), constant_values=1)

    lookups = {
        "user": [build_lookup(name, name) for name in USER_FEATURES]
        + [build_lookup("item_id", "no history")] * 3,
        "item": [build_lookup(name, name) for name in ITEM_FEATURES],
    }
    exp_avg = dict.fromkeys(tensors, 0)
    exp_avg_sq = dict.fromkeys(tensors, 0)
    losses = []
    for step in range(1, steps + 2):
        x, hidden, norm, normalized = {}, {}, {}, {}
        for tower, tower_lookups in lookups.items():
            x[tower] = add_bias_column(
                np.hstack(
                    [
                        *[tensors[name][indices] for name, indices in tower_lookups],
                        np.zeros((len(events), 4)),
                    ]
                )
            )
            hidden[tower] = add_bias_column(
                (x[tower] @ tensors[f"recall.{tower}.l1"].T).clip(0)
            )
            output = hidden[tower] @ tensors[f"recall.{tower}.l2"].T
            norm[tower] = np.linalg.norm(output, axis=1, keepdims=True)
            normalized[tower] = output / norm[tower]
        cosine = (normalized["user"] * normalized["item"]).sum(axis=1, keepdims=True)
        losses.append(cross_entropy(labels, sigmoid(cosine[:, 0])))

        gradients = {name: np.zeros_like(tensor) for name, tensor in tensors.items()}
        for tower, other_tower in (("user", "item"), ("item", "user")):
            delta = (
                (sigmoid(cosine) - labels[:, None])
                / len(events)
                * (normalized[other_tower] - cosine * normalized[tower])
                / norm[tower]
            )
            gradients[f"recall.{tower}.l2"] = delta.T @ hidden[tower]
            delta = (delta @ tensors[f"recall.{tower}.l2"] * (hidden[tower] > 0))[
                :, :-1
            ]
            gradients[f"recall.{tower}.l1"] = delta.T @ x[tower]
            delta = delta @ tensors[f"recall.{tower}.l1"]
            for position, (name, indices) in enumerate(lookups[tower]):
                np.add.at(
                    gradients[name],
                    indices,
                    delta[:, 16 * position : 16 * position + 16],
                )
        for name, gradient in gradients.items():
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * gradient,
                0.999 * exp_avg_sq[name] + 0.001 * gradient**2,
            )
            tensors[name] -= (
                0.001
                * exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
    return losses


def test_scoring_groups_adjacent_rows_into_bounded_blocks(
    spark, configure, monkeypatch
):
    pairs = spark.range(0, 4000, numPartitions=2).selectExpr(
        "string(id div 100) AS user_id", "string(id) AS item_id"
    )
    slots = pairs.select(
        explode(
            FeatureEncoder(pairs, FeatureSettings()).ranker_inputs()["slots"]
        ).alias("slot")
    )
    embeddings = slots.distinct().withColumn(
        "row_values", array_repeat(sin("slot"), 16)
    )
    model = Model("v", FeatureSettings(), DenseWeights.fresh(RANK, 0), embeddings)
    broadcast_scores = collect_rows(scoring.score_with_ranker(pairs, model))
    block_inputs = []

    configure(scoring.BROADCAST_EMBEDDING_ROWS, 0)
    monkeypatch.setattr(lookup, "BLOCK_ROWS", 500)
    monkeypatch.setattr(
        scoring,
        "map_blocks",
        lambda *args: block_inputs.append(args[0]) or lookup.map_blocks(*args),
    )
    assert_same_rows(scoring.score_with_ranker(pairs, model), broadcast_scores)
    assert [
        size
        for _, size in collect_sorted_tuples(block_inputs[0].groupBy("block").count())
    ] == [500] * 8
    assert block_inputs[0].select("block", "user_id").distinct().count() == 40


def test_blocks_are_processed_in_batches_with_their_own_embeddings(spark, configure):
    def lookup_embeddings(
        examples: pa.Table, embedding_rows: lookup.EmbeddingRows
    ) -> pa.Table:
        ids = examples["id"].to_numpy()
        batch_stats = {
            "batch": [len(ids)] * len(ids),
            "value_bytes": [embedding_rows.values.itemsize] * len(ids),
        }
        return pa.table(
            {"id": ids, "value": embedding_rows.take(ids % 7)[:, 0], **batch_stats}
        )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    blocks = spark.range(90).selectExpr("id", "array(0, 1, 3)[id % 3] AS block")
    values_expr = "array_repeat(float(id + 1), 16) AS row_values"
    block_embeddings = spark.range(14).selectExpr(
        "int(id div 7) * 2 AS block", "6 - id % 7 AS slot", values_expr
    )
    schema = "id bigint, value double, batch bigint, value_bytes bigint"
    actual = collect_sorted_tuples(
        lookup.map_blocks_with_embeddings(
            blocks, 1, block_embeddings, lookup_embeddings, schema
        )
    )
    assert [row[:2] for row in actual] == [
        (i, 0 if i % 3 else 7 - i % 7) for i in range(90)
    ]
    assert all(
        batch_size <= 5 and value_bytes == 4 for *_, batch_size, value_bytes in actual
    )


@pytest.mark.parametrize(
    "broadcast_rows, hot_rows", [(0, 10**6), (20, 100), (10**6, 100)]
)
def test_duplicate_pairs_share_one_prediction(
    spark, configure, broadcast_rows, hot_rows
):
    user_expr = "if(id < 700, 'busy', string(id % 23))"
    item_expr = "if(id < 300, 'liked', string(id % 11))"
    pairs = spark.range(1500).selectExpr(
        "id", f"{user_expr} AS user_id", f"{item_expr} AS item_id"
    )
    slots = pairs.select(
        explode(
            FeatureEncoder(pairs, FeatureSettings()).ranker_inputs()["slots"]
        ).alias("slot")
    )
    embeddings = slots.distinct().withColumn(
        "row_values", array_repeat(sin("slot"), 16)
    )
    model = Model("v", FeatureSettings(), DenseWeights.fresh(RANK, 0), embeddings)
    scored_per_row = collect_rows(scoring.score_with_ranker(pairs, model))

    configure(scoring.BROADCAST_EMBEDDING_ROWS, broadcast_rows)
    configure(HOT_KEY_ROWS_CONF, hot_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    scored_per_pair = collect_rows(
        scoring.score_with_ranker(pairs, model, once_per=["user_id", "item_id"])
    )
    assert_same_rows(scored_per_pair, scored_per_row)
    assert (
        len(
            {
                (row["user_id"], row["item_id"], row["ctr"], row["cvr"])
                for row in scored_per_pair
            }
        )
        == 1 + 11 + 23 * 11
    )
