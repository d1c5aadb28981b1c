"""Row-by-row reference implementations of the model formulas, independent of the library code."""

import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

USER_FEATURES = ("user_id", "gender", "age_level")
ITEM_FEATURES = ("item_id", "item_category", "brand", "price_bucket")
SEQUENCES = ("click_seq", "cart_seq", "purchase_seq")


def read_source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def hash_to_index(value: object, num_buckets: int) -> int:
    if value in (None, "", "<UNK>"):
        return 0
    return (
        int.from_bytes(hashlib.md5(str(value).encode()).digest()) % (num_buckets - 1)
        + 1
    )


def cross_entropy(labels, probabilities) -> float:
    return float(
        -np.log(
            np.where(
                np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
            )
        ).mean()
    )


def sigmoid(logits):
    return 1 / (1 + np.exp(-np.asarray(logits)))


def roc_auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


class ReferenceModel:
    def __init__(self, data_dir: str):
        rows_by_tensor = defaultdict(dict)
        for row in read_source_rows(data_dir, "model_weights"):
            rows_by_tensor[row["tensor"]][row["row_no"]] = row["row_values"]
        self.tensors = {
            name: np.array([rows[i] for i in sorted(rows)])
            for name, rows in rows_by_tensor.items()
        }

    def row(self, network: str, feature: str, value: object) -> np.ndarray:
        embedding_table = self.tensors[f"{network}.emb.{feature}"]
        return embedding_table[hash_to_index(value, len(embedding_table))]

    def linear(self, name: str, x: np.ndarray) -> np.ndarray:
        return self.tensors[name] @ np.append(x, 1)

    def tower(self, side: str, embeddings: list[np.ndarray]) -> np.ndarray:
        hidden = self.linear(
            f"recall.{side}.l1", np.concatenate([*embeddings, np.zeros(4)])
        ).clip(0)
        output = self.linear(f"recall.{side}.l2", hidden)
        return output / np.linalg.norm(output)

    def item_vector(self, item: dict) -> np.ndarray:
        return self.tower(
            "item", [self.row("recall", name, item.get(name)) for name in ITEM_FEATURES]
        )

    def user_vector(self, user: dict) -> np.ndarray:
        embeddings = [
            self.row("recall", name, user.get(name)) for name in USER_FEATURES
        ]
        for name in SEQUENCES:
            padded_items = (user.get(name, []) + [None] * 20)[:20]
            embeddings.append(
                np.mean(
                    [self.row("recall", "item_id", item) for item in padded_items],
                    axis=0,
                )
            )
        return self.tower("user", embeddings)

    def predictions(self, pair: dict, dense_features=(0.0,) * 11) -> dict[str, float]:
        x = np.concatenate(
            [
                *[
                    self.row("rank", name, pair.get(name))
                    for name in USER_FEATURES + ITEM_FEATURES
                ],
                dense_features,
            ]
        )
        expert_outputs = []
        for expert_index in range(4):
            h = x
            for layer in ("cross1", "cross2"):
                w, b = self.tensors[f"rank.expert{expert_index}.{layer}"]
                h = x * (w @ h) + b + h
            expert_outputs.append(
                self.linear(f"rank.expert{expert_index}.fc", h).clip(0)
            )
        task_scores = {}
        for task in ("ctr", "cvr"):
            gate_logits = self.linear(f"rank.{task}.gate", x)
            h = np.average(
                expert_outputs, axis=0, weights=np.exp(gate_logits - gate_logits.max())
            )
            for layer in ("l1", "l2"):
                h = self.linear(f"rank.{task}.{layer}", h).clip(0)
            task_scores[task] = float(
                sigmoid(self.linear(f"rank.{task}.l3", h).clip(-700, 700))[0]
            )
        return {
            **task_scores,
            "rank_score": 0.7 * task_scores["ctr"] + 0.3 * task_scores["cvr"],
        }


def with_ranks(
    rows: list[dict], partition_keys: list[str], score_col: str
) -> list[dict]:
    """Rank rows within each partition by score (rounded to nine decimals), then item ID, both descending."""
    row_counts = defaultdict(int)
    ranked_rows = []
    for row in sorted(
        rows, key=lambda row: (round(row[score_col], 9), row["item_id"]), reverse=True
    ):
        partition = tuple(row[key] for key in partition_keys)
        row_counts[partition] += 1
        ranked_rows.append({**row, "rank": row_counts[partition]})
    return ranked_rows
