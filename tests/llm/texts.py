"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.layout import create_local_dataframe
from tests.compare import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "1234 ... !?", "﻿😀 é́ İ\x00x", "a" * 50_000]


def words(seed: object, num_words: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(seed, num_words, alphabet))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace random words, using a vocabulary small enough that independent edits sometimes coincide."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["xx", "yy", "zz"])
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(2, "doc_id")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by doc_id."""
    return [row[column] for row in collect_sorted_rows(df.select("doc_id", column))]


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    return sorted(collect_rows(df), key=lambda row: row["doc_id"])


def read_sample_documents(data_dir: str) -> list[dict]:
    return (
        pq.read_table(Path(data_dir, "documents.parquet")).sort_by("doc_id").to_pylist()
    )


def reference_connected_components(
    sets: list[set], threshold_percent: int = 75
) -> list[int]:
    """Label each set with the lowest index in its connected component.

    Two non-empty sets share an edge if their Jaccard similarity is at least the threshold.
    """
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                left
                and labels[i] != labels[j]
                and 100 * len(left & right) >= threshold_percent * len(left | right)
            ):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
